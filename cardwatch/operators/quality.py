"""Data-quality and maintenance operators: current-state upserts and history integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import OPEN_END, ntz


def upsert_by_key(target: DataFrame | None, updates: DataFrame, key: str, columns: list[str], order: list[str]) -> DataFrame:
    """Current state after applying ``updates``: each key's last row by ``order`` (NULLs earliest)
    replaces the stored row of that key; other stored rows are kept.

    The result is a new table to write, never an update in place. Applying the same updates again
    gives the same table.
    """
    payload = F.struct(*[c for c in columns if c != key])
    rank = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in order])
    winners = updates.groupBy(key).agg(F.max_by(payload, rank).alias("_r")).select(key, "_r.*")
    if target is None:
        return winners
    return target.select(*columns).join(winners.select(key), key, "left_anti").unionByName(winners.select(*columns))


def integrity_problems(history: DataFrame, key: str, attributes, table_name: str) -> DataFrame:
    """``(table_name, dim_key, problem)`` for every broken rule of a history.

    Problems: ``overlap`` (two versions share an instant), ``gap`` (a second between a version's end
    and the next start is uncovered), ``open`` (not exactly one open version), ``inverted`` (start
    after end) and ``repeat`` (consecutive versions equal in attributes and flag).
    """
    w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    sig = F.struct(*attributes, "deleted_flg")
    marked = history.select(
        F.col(key).alias("dim_key"),
        "effective_from",
        "effective_to",
        F.max("effective_to").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max_to"),
        F.lag("effective_to").over(w).alias("_prev_to"),
        F.lag(sig).over(w).alias("_prev_sig"),
        sig.alias("_sig"),
    )
    checks = F.array(
        F.when(F.col("_prev_max_to") >= F.col("effective_from"), F.lit("overlap")),
        F.when(F.col("effective_from") > F.col("_prev_to") + F.expr("INTERVAL 1 SECOND"), F.lit("gap")),
        F.when(F.col("effective_from") > F.col("effective_to"), F.lit("inverted")),
        F.when(F.col("_prev_sig").isNotNull() & F.col("_sig").eqNullSafe(F.col("_prev_sig")), F.lit("repeat")),
    )
    row_problems = marked.select("dim_key", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("problem"))
    open_problems = (
        history.groupBy(F.col(key).alias("dim_key"))
        .agg(F.count(F.when(F.col("effective_to") == ntz(OPEN_END), 1)).alias("_open"))
        .where(F.col("_open") != 1)
        .select("dim_key", F.lit("open").alias("problem"))
    )
    return (
        row_problems.unionByName(open_problems)
        .distinct()
        .select(F.lit(table_name).alias("table_name"), F.col("dim_key").cast("string"), "problem")
    )
