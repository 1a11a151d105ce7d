"""Dimension-history jobs over one input folder.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import OPEN_END, ntz, strip_ws
from cardwatch.operators import history as hist
from cardwatch.operators import quality
from cardwatch.plans.daily import DIMENSION_TABLES, TERMINALS_HISTORY, advance
from cardwatch.plans.ingest import watermark_advance
from cardwatch.plans.model import (
    FeedModel,
    dimension_events,
    dimension_history,
    dimension_snapshots,
    terminal_events,
    terminal_history,
)
from cardwatch.plans.warehouse import Warehouse, stored
from cardwatch.session import scratch_folder
from cardwatch.sources.feeds import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, Dimension
from cardwatch.sources.sheets import TERMINAL_ATTRIBUTES, stage_terminals
from cardwatch.tables import Inputs

DEFAULT_MERGE_DATE = date(2024, 3, 15)
DEFAULT_SNAPSHOT_TS = datetime(2024, 3, 15)
INITIAL_LOAD_START = datetime(1900, 12, 31)
DEFAULT_CHANGES_SINCE = date(2024, 3, 1)
TERMINALS = "terminal_sheet"


def accounts_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The history of accounts, stored as a new table version of the warehouse ``root``."""
    return stored(spark, "accounts_history", dimension_history(Inputs(spark, folder), ACCOUNTS), root)


def clients_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The history of clients, stored as a new table version of the warehouse ``root``."""
    return stored(spark, "clients_history", dimension_history(Inputs(spark, folder), CLIENTS), root)


def cards_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The history of cards, stored as a new table version of the warehouse ``root``."""
    return stored(spark, "cards_history", dimension_history(Inputs(spark, folder), CARDS), root)


def terminals_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The history of terminals, stored as a new table version of the warehouse ``root``."""
    return stored(spark, "terminals_history", terminal_history(Inputs(spark, folder).terminal_sheet), root)


def scd2_tracked_columns(spark: SparkSession, folder: str, tracked: tuple[str, ...] = ("valid_to",)) -> DataFrame:
    """Account history in which only ``tracked`` attributes open versions."""
    return dimension_history(Inputs(spark, folder), ACCOUNTS, tracked=tracked)


def scd2_initial_load(spark: SparkSession, folder: str, start: datetime = INITIAL_LOAD_START) -> DataFrame:
    """The earliest terminal snapshot as open versions from a fixed early date."""
    staged = stage_terminals(Inputs(spark, folder).terminal_sheet)
    first = staged.select(F.min("update_dt")).scalar()
    return staged.where(F.col("update_dt") == first).select(
        "terminal_id",
        *TERMINAL_ATTRIBUTES,
        ntz(start).alias("effective_from"),
        ntz(OPEN_END).alias("effective_to"),
        F.lit("N").alias("deleted_flg"),
    )


def _all_dimension_inputs(inputs: Inputs, dims: list[Dimension]):
    """Events and snapshots of several dimensions in one frame, keyed by ``(_table, dim_key)``."""
    events = None
    snaps = None
    for dim in dims:
        e = dimension_events(inputs, dim).select(
            F.lit(dim.table_name).alias(hist.GROUP),
            F.col(dim.key).alias("dim_key"),
            "start",
            "batch_date",
            F.to_json(F.struct(*dim.attributes)).alias("attrs"),
        )
        s = dimension_snapshots(inputs, dim).select(
            F.lit(dim.table_name).alias(hist.GROUP), F.col(dim.key).alias("dim_key"), "snapshot_date"
        )
        events = e if events is None else events.unionByName(e)
        snaps = s if snaps is None else snaps.unionByName(s)
    return events, snaps


def soft_deletions(inputs: Inputs, dims: list[Dimension]) -> DataFrame:
    """Deletion events of several dimensions: ``table_name, dim_key, snapshot_date, tomb_start``."""
    events, snaps = _all_dimension_inputs(inputs, dims)
    dels = hist.deletions(events, snaps, "dim_key")
    return dels.withColumnRenamed(hist.GROUP, "table_name")


def scd2_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the live keys the source no longer holds, with their tombstone start."""
    dels = soft_deletions(Inputs(spark, folder), [CLIENTS, ACCOUNTS, CARDS])
    return dels.select("table_name", "dim_key", "snapshot_date", F.col("tomb_start").alias("tombstone_from"))


def scd2_all_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All dimension histories named by dimension rows of the watermark table, in one frame.

    Each is stored as a table version of its own in the warehouse ``root``; they and the watermarks that
    they reach are published together.

    The dimension list is read from ``load_meta`` on the driver: it is a handful of names, and each
    names a different table to build.
    """
    inputs = Inputs(spark, folder)
    names = [
        r.table_name
        for r in inputs.load_meta.where(F.col("schema_name").isin("info", "file")).select("table_name").distinct().collect()
    ]
    wh = Warehouse(spark, root or scratch_folder(spark, "warehouse"))
    wh.begin()
    built = []
    for name in sorted(names):
        if name in DIMENSIONS:
            table, key = DIMENSION_TABLES[name][0], DIMENSIONS[name].key
            wh.replace(table, dimension_history(inputs, DIMENSIONS[name]))
        elif name == TERMINALS:
            table, key = TERMINALS_HISTORY, "terminal_id"
            wh.replace(table, terminal_history(inputs.terminal_sheet))
        else:
            continue
        built.append((name, table, key))
    for row in watermark_advance(spark, folder).collect():  # a row for each input
        if row.table_name in [name for name, _, _ in built]:
            advance(wh, row.table_name, row.max_update_dt)
    wh.publish()
    parts = [
        wh.read(table).select(F.lit(name).alias("table_name"), F.col(key).alias("dim_key"), *hist.HISTORY_TAIL)
        for name, table, key in built
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scd2_merge_one_batch(
    spark: SparkSession, folder: str, business_date: date = DEFAULT_MERGE_DATE, root: str | None = None
) -> DataFrame:
    """One day's account extract and snapshot merged into the history of all earlier days.

    The merged history is a new table version of the warehouse ``root``.
    """
    inputs = Inputs(spark, folder)
    prior = dimension_history(inputs, ACCOUNTS, business_date, before=True)
    events, snaps = dimension_events(inputs, ACCOUNTS), dimension_snapshots(inputs, ACCOUNTS)
    day = F.lit(business_date).cast("date")
    merged = hist.merge_batches(
        prior,
        archive=events.where(F.col("batch_date") < day),
        new_events=events.where(F.col("batch_date") == day),
        snapshots=snaps.where(F.col("snapshot_date") <= day),
        new_snapshots=snaps.where(F.col("snapshot_date") == day),
        key=ACCOUNTS.key,
        attributes=ACCOUNTS.attributes,
    )
    return stored(spark, "accounts_history", merged, root)


def current_clients(spark: SparkSession, folder: str) -> DataFrame:
    return hist.current_rows(dimension_history(Inputs(spark, folder), CLIENTS))


def snapshot_at(spark: SparkSession, folder: str, ts: datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """Card-to-account assignment in force at one instant."""
    return hist.snapshot_at(dimension_history(Inputs(spark, folder), CARDS), ts)


def _state_before_batches(inputs: Inputs, dim: Dimension) -> DataFrame:
    """Every extract row with its key's open version in the history built from earlier days."""
    events = dimension_events(inputs, dim)
    snaps = dimension_snapshots(inputs, dim)
    dels = hist.deletions(events, snaps, dim.key)
    feed = getattr(inputs, dim.table_name)
    probes = feed.select(
        strip_ws(F.col(dim.source_key)).alias(dim.key),
        F.col("batch_date").alias("probe_date"),
        *[F.col(c).alias(f"_src_{c}") for c in feed.columns],
    ).where(F.col(dim.key).isNotNull() & (F.col(dim.key) != ""))
    return hist.state_before(events, dels, probes, dim.key, dim.attributes)


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Account extract rows that differ from the version open just before their batch."""
    s = _state_before_batches(Inputs(spark, folder), ACCOUNTS)
    differs = ~F.struct(F.col("_src_valid_to").alias("valid_to"), F.col("_src_client").alias("client")).eqNullSafe(
        F.struct(F.col("_open.valid_to").alias("valid_to"), F.col("_open.client").alias("client"))
    )
    return s.where(F.col("_has_open") & differs).select(
        F.col("_src_batch_date").alias("batch_date"),
        F.col(ACCOUNTS.key).alias("account_num"),
        F.col("_src_valid_to").alias("valid_to"),
        F.col("_src_client").alias("client"),
        F.col("_src_update_dt").alias("update_dt"),
    )


def join_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Card extract rows whose key had no live open version before their batch."""
    s = _state_before_batches(Inputs(spark, folder), CARDS)
    return s.where(~F.col("_live")).select(
        F.col("_src_batch_date").alias("batch_date"),
        F.col(CARDS.key).alias("card_num"),
        strip_ws(F.col("_src_account")).alias("account"),
        F.col("_src_update_dt").alias("update_dt"),
    )


def join_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension and snapshot date, live keys (judged from earlier days) absent from it."""
    inputs = Inputs(spark, folder)
    events, snaps = _all_dimension_inputs(inputs, [CLIENTS, ACCOUNTS, CARDS])
    dels = hist.deletions(events, snaps, "dim_key")
    missing = hist.absences(events, snaps, "dim_key", inclusive=False).withColumn("probe_date", F.col("snapshot_date"))
    state = hist.state_before(events, dels, missing, "dim_key", ["attrs"])
    return state.where(F.col("_live")).select(
        F.col(hist.GROUP).alias("table_name"), "snapshot_date", "dim_key"
    )


def upsert_by_key(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current-state copy of the clients table, applying extracts in batch order; a new table version each time."""
    feed = Inputs(spark, folder).client_feed
    updates = feed.withColumn(CLIENTS.key, strip_ws(F.col(CLIENTS.source_key))).where(F.col(CLIENTS.key).isNotNull())
    cols = [CLIENTS.key, *CLIENTS.attributes, "update_dt"]
    latest = quality.upsert_by_key(None, updates, CLIENTS.key, cols, order=["batch_date", "update_dt"])
    return stored(spark, "clients", latest, root)


def _histories(m: FeedModel) -> dict[str, tuple[DataFrame, str, tuple[str, ...]]]:
    return {
        CLIENTS.table_name: (m.clients, CLIENTS.key, CLIENTS.attributes),
        ACCOUNTS.table_name: (m.accounts, ACCOUNTS.key, ACCOUNTS.attributes),
        CARDS.table_name: (m.cards, CARDS.key, CARDS.attributes),
        TERMINALS: (m.terminals, "terminal_id", TERMINAL_ATTRIBUTES),
    }


def dimension_change_counts(spark: SparkSession, folder: str, since: date = DEFAULT_CHANGES_SINCE) -> DataFrame:
    """New versions and deletions per dimension and day."""
    m = FeedModel(spark, folder)
    parts = [
        h.select(F.lit(name).alias("table_name"), "effective_from", "deleted_flg")
        for name, (h, _, _) in _histories(m).items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (
        u.where(F.col("effective_from") >= ntz(since))
        .groupBy("table_name", F.to_date("effective_from").alias("change_day"))
        .agg(
            F.count(F.when(F.col("deleted_flg") == "N", 1)).alias("versions"),
            F.count(F.when(F.col("deleted_flg") == "Y", 1)).alias("deletions"),
        )
    )


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps, gaps, open-version counts, inverted intervals and repeats in the four histories."""
    m = FeedModel(spark, folder)
    parts = [quality.integrity_problems(h, key, attrs, name) for name, (h, key, attrs) in _histories(m).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def terminal_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of a terminal whose city differs from the previous version's."""
    h = terminal_history(Inputs(spark, folder).terminal_sheet)
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    prev = F.lag("terminal_city").over(w)
    first = F.lag("effective_from").over(w).isNull()
    return (
        h.select("*", prev.alias("old_city"), first.alias("_first"))
        .where(~F.col("_first") & ~F.col("terminal_city").eqNullSafe(F.col("old_city")))
        .select(
            "terminal_id",
            F.col("effective_from").alias("changed_at"),
            "old_city",
            F.col("terminal_city").alias("new_city"),
            F.col("terminal_address").alias("new_address"),
        )
    )


def passport_renewals(spark: SparkSession, folder: str) -> DataFrame:
    """Live client versions whose passport number differs from the previous live version's."""
    h = dimension_history(Inputs(spark, folder), CLIENTS).where(F.col("deleted_flg") == "N")
    w = Window.partitionBy("client_id").orderBy("effective_from")
    return (
        h.select(
            "*",
            F.lag("passport_num").over(w).alias("old_passport"),
            F.lag("effective_from").over(w).isNull().alias("_first"),
        )
        .where(~F.col("_first") & ~F.col("passport_num").eqNullSafe(F.col("old_passport")))
        .select(
            "client_id",
            F.col("effective_from").alias("changed_at"),
            "old_passport",
            F.col("passport_num").alias("new_passport"),
            F.col("passport_valid_to").alias("new_valid_to"),
        )
    )


def client_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Current clients grouped into components linked by a shared phone or passport."""
    from cardwatch.operators.graph import linked_components

    clients = hist.current_rows(dimension_history(Inputs(spark, folder), CLIENTS))
    links = clients.select(
        "client_id",
        F.array(
            F.when(strip_ws(F.col("phone")) != "", F.concat(F.lit("phone:"), strip_ws(F.col("phone")))),
            F.when(strip_ws(F.col("passport_num")) != "", F.concat(F.lit("passport:"), strip_ws(F.col("passport_num")))),
        ).alias("values"),
    )
    return linked_components(links, "client_id", "values")


# SQL (DuckDB, input tables registered as views under their names) stating what some of
# these jobs return; the tests compare the jobs with them.

TERMINAL_VERSIONS_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT regexp_extract(file_path, '[^/]+$') AS file_name,
           CAST(try_strptime(regexp_extract(regexp_extract(file_path, '[^/]+$'), '_(\\d{8})\\.[^./]+$', 1), '%d%m%Y')
                AS TIMESTAMP) AS start,
           nullif(regexp_replace(terminal_id, '^\\s+|\\s+$', '', 'g'), '') AS terminal_id,
           nullif(regexp_replace(terminal_type, '^\\s+|\\s+$', '', 'g'), '') AS terminal_type,
           nullif(regexp_replace(terminal_city, '^\\s+|\\s+$', '', 'g'), '') AS terminal_city,
           nullif(regexp_replace(terminal_address, '^\\s+|\\s+$', '', 'g'), '') AS terminal_address, row_no
    FROM terminal_sheet WHERE regexp_full_match(regexp_extract(file_path, '[^/]+$'), 'terminals_\\d{8}\\.xlsx'))
  WHERE terminal_id IS NOT NULL AND start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, terminal_id ORDER BY row_no DESC) = 1),
e AS (
  SELECT *, row_number() OVER w AS rn,
         lag(terminal_type) OVER w AS p_type, lag(terminal_city) OVER w AS p_city,
         lag(terminal_address) OVER w AS p_addr
  FROM s WINDOW w AS (PARTITION BY terminal_id ORDER BY start)),
k AS (
  SELECT * FROM e
  WHERE rn = 1 OR p_type IS DISTINCT FROM terminal_type OR p_city IS DISTINCT FROM terminal_city
     OR p_addr IS DISTINCT FROM terminal_address)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, start AS effective_from,
       coalesce(lead(start) OVER (PARTITION BY terminal_id ORDER BY start) - INTERVAL 1 SECOND,
                TIMESTAMP '9999-12-31 00:00:00') AS effective_to, 'N' AS deleted_flg
FROM k
"""

INITIAL_TERMINALS_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT CAST(try_strptime(regexp_extract(regexp_extract(file_path, '[^/]+$'), '_(\\d{8})\\.[^./]+$', 1), '%d%m%Y')
                AS DATE) AS file_date, regexp_extract(file_path, '[^/]+$') AS file_name,
           nullif(regexp_replace(terminal_id, '^\\s+|\\s+$', '', 'g'), '') AS terminal_id,
           nullif(regexp_replace(terminal_type, '^\\s+|\\s+$', '', 'g'), '') AS terminal_type,
           nullif(regexp_replace(terminal_city, '^\\s+|\\s+$', '', 'g'), '') AS terminal_city,
           nullif(regexp_replace(terminal_address, '^\\s+|\\s+$', '', 'g'), '') AS terminal_address, row_no
    FROM terminal_sheet WHERE regexp_full_match(regexp_extract(file_path, '[^/]+$'), 'terminals_\\d{8}\\.xlsx'))
  WHERE terminal_id IS NOT NULL AND file_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, terminal_id ORDER BY row_no DESC) = 1)
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       TIMESTAMP '1900-12-31 00:00:00' AS effective_from, TIMESTAMP '9999-12-31 00:00:00' AS effective_to,
       'N' AS deleted_flg
FROM s WHERE file_date = (SELECT min(file_date) FROM s)
"""
