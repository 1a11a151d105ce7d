"""Source-table extracts: dimension specs, column conforming and incremental selection.

Each daily extract of a source table (clients, accounts, cards) arrives with the source's column
names plus ``create_dt`` (source only), ``update_dt`` (last change, NULL if never changed) and
``batch_date`` (business date of the extract). A :class:`Dimension` says how an extract maps to the
warehouse dimension: which column is the key, how columns are renamed, which attributes are kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import START_DT, ntz, strip_ws


@dataclass(frozen=True)
class Dimension:
    """How one source extract becomes a warehouse dimension."""

    table_name: str  # name of the input, as in the watermark table and the key snapshots
    key: str  # warehouse key column
    source_key: str  # key column in the extract
    attributes: tuple[str, ...]  # warehouse attribute columns, in order
    renames: dict[str, str] = field(default_factory=dict)  # extract column -> warehouse column
    trimmed: tuple[str, ...] = ()  # attributes compared and stored without surrounding blanks

    def source_column(self, warehouse_name: str) -> str:
        for src, dst in self.renames.items():
            if dst == warehouse_name:
                return src
        return warehouse_name


CLIENTS = Dimension(
    table_name="client_feed",
    key="client_id",
    source_key="client_id",
    attributes=(
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)
ACCOUNTS = Dimension(
    table_name="account_feed",
    key="account_num",
    source_key="account",
    attributes=("valid_to", "client"),
    renames={"account": "account_num"},
)
CARDS = Dimension(
    table_name="card_feed",
    key="card_num",
    source_key="card_num",
    attributes=("account_num",),
    renames={"account": "account_num"},
    trimmed=("account_num",),
)
DIMENSIONS = {d.table_name: d for d in (CLIENTS, ACCOUNTS, CARDS)}

# Columns that exist only in the source systems or the extract envelope.
SOURCE_ONLY = ("create_dt", "batch_date")


def conform_columns(feed: DataFrame, dim: Dimension) -> DataFrame:
    """Renames extract columns to warehouse names and drops source-only columns; values unchanged."""
    out = feed.drop(*SOURCE_ONLY)
    for src, dst in dim.renames.items():
        out = out.withColumnRenamed(src, dst)
    expected = [dim.key, *dim.attributes, "update_dt"]
    missing = [c for c in expected if c not in out.columns]
    if missing:
        raise ValueError(f"{dim.table_name}: extract lacks columns {missing}")
    return out.select(*expected)


def default_update_dt(c: F.Column) -> F.Column:
    """A missing change time becomes the start sentinel 1900-01-01 00:00:00."""
    return F.coalesce(c, ntz(START_DT))


def stage_feed(feed: DataFrame, dim: Dimension) -> DataFrame:
    """Extract rows as history events: trimmed key, attributes, ``start`` and ``batch_date``.

    Rows with a NULL (or blank) key are rejected here.
    """
    key = strip_ws(F.col(dim.source_key))
    cols = [key.alias(dim.key)]
    for a in dim.attributes:
        c = F.col(dim.source_column(a))
        cols.append((strip_ws(c) if a in dim.trimmed else c).alias(a))
    cols += [default_update_dt(F.col("update_dt")).alias("start"), F.col("batch_date")]
    staged = feed.select(*cols)
    return staged.where(F.col(dim.key).isNotNull() & (F.col(dim.key) != ""))


def stage_snapshots(source_keys: DataFrame, dim: Dimension) -> DataFrame:
    """The key snapshots of one source table: ``key, snapshot_date`` with trimmed keys."""
    return (
        source_keys.where(F.col("table_name") == dim.table_name)
        .select(strip_ws(F.col("source_key")).alias(dim.key), "snapshot_date")
        .where(F.col(dim.key).isNotNull() & (F.col(dim.key) != ""))
    )


def watermark_cutoffs(load_meta: DataFrame) -> DataFrame:
    """Stored watermark per input: ``table_name, cutoff``."""
    return load_meta.groupBy("table_name").agg(F.max("max_update_dt").alias("cutoff"))


def extract_incremental(feed: DataFrame, dim: Dimension, cutoffs: DataFrame) -> DataFrame:
    """Rows a run must stage: changed strictly after the input's watermark, or never updated.

    ``cutoffs`` is small (one row per input), so the join is planned as a broadcast. Over a JDBC
    source the same filter, given as a literal cutoff, is pushed into the database query.
    """
    rows = feed.withColumn("table_name", F.lit(dim.table_name))
    joined = rows.join(F.broadcast(cutoffs), "table_name", "left")
    kept = joined.where(
        F.col("update_dt").isNull() | F.col("cutoff").isNull() | (F.col("update_dt") > F.col("cutoff"))
    )
    return kept.drop("cutoff")
