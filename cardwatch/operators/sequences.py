"""Per-key sequence windows that stay balanced when one key carries a large share of the rows.

A window partitioned by card or account alone puts every row of a busy key into one task. These
helpers partition by key *and* time bucket instead, copying into each bucket the few earlier rows
its window needs (a time lookback, or the last ``n`` rows of earlier buckets), so every task holds
at most one bucket of one key plus that margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import epoch_seconds

OWN = "_own"
BUCKET = "_bucket"
SECS = "_secs"


def with_lookback(df: DataFrame, key: str, ts: str, lookback_seconds: int, bucket_seconds: int) -> DataFrame:
    """Rows tagged with ``(key, _bucket)``; rows within ``lookback_seconds`` of the next bucket are
    copied into it with ``_own = false``. Adds ``_secs``, the epoch second of ``ts``."""
    if bucket_seconds < lookback_seconds:
        raise ValueError("bucket_seconds must be at least lookback_seconds")
    secs = df.withColumn(SECS, epoch_seconds(F.col(ts)))
    bucket = F.floor(F.col(SECS) / bucket_seconds)
    own = F.struct(bucket.alias(BUCKET), F.lit(True).alias(OWN))
    copy = F.struct((bucket + 1).alias(BUCKET), F.lit(False).alias(OWN))
    is_near_next = F.col(SECS) >= (bucket + 1) * bucket_seconds - lookback_seconds
    # Rows are multiplied in place, so that what they come from is computed once.
    return secs.select("*", F.inline(F.when(is_near_next, F.array(own, copy)).otherwise(F.array(own))))


def up_to(key: str) -> Window:
    """Rows of the same key and bucket with epoch second up to that of the row (peers included).

    Such a frame only grows, so it is read once. One that also moves its start is aggregated anew for every
    second, which takes the square of a busy key's rows; the functions below do without.
    """
    return Window.partitionBy(key, BUCKET).orderBy(SECS).rangeBetween(Window.unboundedPreceding, 0)


def band(df: DataFrame, key: str, ts: str, lookback_seconds: int) -> DataFrame:
    """Adds ``band_rows`` and ``band_first``: how many rows of the key lie in ``[t - lookback, t]``, and the least ``ts`` of them.

    ``df`` comes from :func:`with_lookback`. Each row is counted at its own second and taken off once the lookback
    has passed; then the band begins at the row after it.
    """
    following = df.withColumn("_next", F.lead(ts).over(Window.partitionBy(key, BUCKET).orderBy(ts)))
    enters = F.struct(F.col(SECS).alias("at"), F.lit(1).alias("n"), F.lit(None).cast(df.schema[ts].dataType).alias("begins"))
    leaves = F.struct((F.col(SECS) + lookback_seconds + 1).alias("at"), F.lit(-1).alias("n"), F.col("_next").alias("begins"))
    steps = F.when(F.col("_next").isNull(), F.array(enters)).otherwise(F.array(enters, leaves))
    events = following.withColumn("_step", F.explode(steps)).withColumn(SECS, F.col("_step.at"))
    w = up_to(key)
    counted = events.withColumn("band_rows", F.sum("_step.n").over(w))
    counted = counted.withColumn("band_first", F.coalesce(F.max("_step.begins").over(w), F.min(ts).over(w)))
    return counted.where("_step.n = 1").drop("_next", "_step")


def with_several(df: DataFrame, key: str, value: str, lookback_seconds: int, name: str) -> DataFrame:
    """Adds ``name``: whether rows of the key in ``[t - lookback, t]`` have more than one ``value``, nulls aside.

    They do if the latest row whose value differs from that of the row after it is recent enough.
    """
    before = Window.partitionBy(key, BUCKET).orderBy(SECS, value).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(SECS).alias("at"), F.col(value).alias("value")))
    last = df.withColumn("_last", F.last(known, ignorenulls=True).over(before))
    other = last.withColumn("_other", F.when(F.col("_last.value") != F.col(value), F.col("_last.at")))
    recent = F.max("_other").over(up_to(key)) >= F.col(SECS) - lookback_seconds
    return other.withColumn(name, F.coalesce(recent, F.lit(False))).drop("_last", "_other")


def with_values(df: DataFrame, key: str, value: str, lookback_seconds: int, name: str) -> DataFrame:
    """Adds ``name``: the sorted distinct values, nulls aside, of the key's rows in ``[t - lookback, t]``.

    Rows of one value that follow each other within the lookback are one stay. A bucket has few stays of a
    value, however many rows, and those that haven't ended by ``t`` are the values wanted.
    """
    same = Window.partitionBy(key, BUCKET, value)
    onward, back = same.orderBy(SECS), same.orderBy(F.col(SECS).desc())
    gap_before = F.col(SECS) - F.lag(SECS).over(onward) > lookback_seconds
    gap_after = F.lead(SECS).over(onward) - F.col(SECS) > lookback_seconds
    ends = df.withColumn("_opens", F.coalesce(gap_before, F.lit(True)) & F.col(value).isNotNull())
    ends = ends.withColumn("_end", F.when(F.coalesce(gap_after, F.lit(True)), F.col(SECS)))
    until = F.min("_end").over(back.rangeBetween(Window.unboundedPreceding, 0)) + lookback_seconds
    stays = ends.withColumn("_stay", F.struct(F.col(value).alias("value"), until.alias("until")))
    stays = stays.withColumn("_stays", F.collect_list(F.when(F.col("_opens"), F.col("_stay"))).over(up_to(key)))
    current = F.transform(F.filter("_stays", lambda s: s["until"] >= F.col(SECS)), lambda s: s["value"])
    return stays.withColumn(name, F.sort_array(current)).drop("_opens", "_end", "_stay", "_stays")


def ordered_window(key: str, order: list[str]) -> Window:
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def exact_lags(
    df: DataFrame,
    key: str,
    order: list[str],
    values: dict[str, Column],
    n: int,
    bucket: Column,
) -> DataFrame:
    """``lag(value, k)`` for k = 1..n over all rows of a key ordered by ``order``, whatever the gap.

    Rows are processed per ``(key, bucket)``. The last ``n`` rows of each bucket (its tail) are
    copied into the following buckets that need them: a tail row serves every bucket that starts
    within the next ``n`` tail rows of the key. Adds ``<name>_<k>`` columns for each value.
    """
    base = df.withColumn(BUCKET, bucket)
    payload = F.struct(*[v.alias(name) for name, v in values.items()])
    base = base.withColumn("_v", payload)
    desc = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = base.withColumn("_r", F.row_number().over(desc)).where(F.col("_r") <= n)
    tails = tails.select(key, BUCKET, *order, "_v")
    across = Window.partitionBy(key).orderBy(BUCKET, *order)
    nexts = tails.select(
        key, BUCKET, *order, "_v", F.array(*[F.lead(BUCKET, k).over(across) for k in range(1, n + 1)]).alias("_next")
    )
    targets = F.array_distinct(F.filter("_next", lambda b: b.isNotNull() & (b != F.col(BUCKET))))
    carry = nexts.select(key, F.explode(targets).alias(BUCKET), *order, "_v").withColumn(OWN, F.lit(False))
    own_rows = base.withColumn(OWN, F.lit(True))
    cols = own_rows.columns
    carry_full = carry.select(
        *[F.col(c) if c in carry.columns else F.lit(None).cast(own_rows.schema[c].dataType).alias(c) for c in cols]
    )
    both = own_rows.unionByName(carry_full)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    out = both
    for k in range(1, n + 1):
        out = out.withColumn(f"_lag{k}", F.lag("_v", k).over(w))
    out = out.where(F.col(OWN))
    for k in range(1, n + 1):
        for name in values:
            out = out.withColumn(f"{name}_{k}", F.col(f"_lag{k}")[name])
    return out.drop("_v", OWN, BUCKET, *[f"_lag{k}" for k in range(1, n + 1)])
