"""Type-2 history (SCD2) with soft deletes, built declaratively.

Vocabulary:

- An *event* is a staged extract row ``(key, start, batch_date, attributes...)``; ``start`` is the
  row's change time (or 1900-01-01 when it never changed) and ``batch_date`` the extract it came in.
- A *snapshot* ``(key, snapshot_date)`` lists the keys the source held on a date.
- A *deletion* is added for a key missing from a snapshot dated D when the key has events with
  ``batch_date <= D`` and is live at D judged from them (its latest event is not a deletion). It
  starts at D 00:00:00, or one second after the key's latest event start if that is later.
- Per key, events in start order form versions. At equal start a feed row beats a deletion and a
  later batch beats an earlier one. An event equal to the previous one in its tracked attributes
  and flag adds nothing, so repeats and replays change nothing. A version ends one second before
  the next starts; the last one is open (9999-12-31 00:00:00). Deletions carry ``deleted_flg = 'Y'``
  and repeat the attributes of the version they close.

All work is partitioned by key, so the events of one key meet in one task. The only per-key collections are
bounded by the number of batch and snapshot dates, never by the number of rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import OPEN_END, ntz

GROUP = "_table"  # internal column separating several dimensions processed together
HISTORY_TAIL = ("effective_from", "effective_to", "deleted_flg")


def _unbounded_to_current(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _group_cols(df: DataFrame, key: str) -> list[str]:
    return [GROUP, key] if GROUP in df.columns else [key]


# ---------------------------------------------------------------------------------------------
# Absences and deletions
# ---------------------------------------------------------------------------------------------


def _snapshot_dates(snapshots: DataFrame) -> Column:
    """Each dimension's sorted snapshot dates, looked up by its group value.

    One scalar subquery builds a small map (one entry per dimension, one date per snapshot day),
    so no join is needed to hand the dates to every key.
    """
    per_group = snapshots.groupBy(GROUP).agg(F.array_sort(F.collect_set("snapshot_date")).alias("_d"))
    lookup = per_group.select(F.map_from_entries(F.collect_list(F.struct(GROUP, "_d")))).scalar()
    return F.coalesce(lookup[F.col(GROUP)], F.array().cast("array<date>"))


def absences(
    events: DataFrame, snapshots: DataFrame, key: str, inclusive: bool = True, snapshot_dates: DataFrame | None = None
) -> DataFrame:
    """``(key, snapshot_date)`` for every snapshot that misses a key with events by that date.

    A key counts from its first ``batch_date`` on: snapshots dated on or after it when
    ``inclusive``, strictly after it otherwise. Keys only ever seen in snapshots are ignored.
    Per key the work is bounded by the number of snapshot dates. ``snapshot_dates`` lists every
    snapshot date when ``snapshots`` holds only some keys' rows.
    """
    added = GROUP not in events.columns
    if added:
        events = events.withColumn(GROUP, F.lit(""))
        snapshots = snapshots.withColumn(GROUP, F.lit(""))
        if snapshot_dates is not None:
            snapshot_dates = snapshot_dates.withColumn(GROUP, F.lit(""))
    grp = [GROUP, key]
    first = events.groupBy(*grp).agg(F.min("batch_date").alias("_first"))
    present = snapshots.groupBy(*grp).agg(F.collect_set("snapshot_date").alias("_present"))
    dates = _snapshot_dates(snapshot_dates if snapshot_dates is not None else snapshots)
    cand = first.join(present, grp, "left").withColumn("_dates", dates)
    after = (lambda d: d >= F.col("_first")) if inclusive else (lambda d: d > F.col("_first"))
    missing = F.array_except(F.filter("_dates", after), F.coalesce("_present", F.array().cast("array<date>")))
    out = cand.select(*grp, F.explode(missing).alias("snapshot_date"))
    return out.drop(GROUP) if added else out


_FOLD = """
aggregate(
  _probes,
  named_struct('last', CAST(NULL AS TIMESTAMP_NTZ),
               'out', CAST(array() AS ARRAY<STRUCT<snapshot_date: DATE, tomb_start: TIMESTAMP_NTZ>>)),
  (acc, x) -> IF(
    acc.last IS NULL OR x.latest >= acc.last,
    named_struct(
      'last', greatest(CAST(x.snapshot_date AS TIMESTAMP_NTZ), x.latest + INTERVAL 1 SECOND),
      'out', concat(acc.out, array(named_struct(
        'snapshot_date', x.snapshot_date,
        'tomb_start', greatest(CAST(x.snapshot_date AS TIMESTAMP_NTZ), x.latest + INTERVAL 1 SECOND))))),
    acc),
  acc -> acc.out)
"""

# Per key: the missing snapshots (dated on or after the first batch), each with the latest event
# start among batches dated on or before it.
_PROBES = """
transform(
  array_sort(array_except(filter(_dates, d -> d >= array_min(transform(_batches, b -> b.batch_date))), _present)),
  d -> named_struct(
    'snapshot_date', d,
    'latest', array_max(transform(filter(_batches, b -> b.batch_date <= d), b -> b.bmax))))
"""


def deletions(events: DataFrame, snapshots: DataFrame, key: str, snapshot_dates: DataFrame | None = None) -> DataFrame:
    """Deletion events ``(key, snapshot_date, tomb_start)`` added by the key snapshots.

    A key missing from consecutive snapshots is deleted once, at the first; it can be deleted
    again only after an event at or after its deletion (a return). Deciding this needs the
    previous decision, so each key's missing snapshots are folded in date order with
    ``aggregate``. Events are first combined per key and batch date (map-side), so the per-key
    arrays hold one entry per batch date and per snapshot date, never one per row.
    ``snapshot_dates`` lists every snapshot date when ``snapshots`` holds only some keys' rows.
    """
    added = GROUP not in events.columns
    if added:
        events = events.withColumn(GROUP, F.lit(""))
        snapshots = snapshots.withColumn(GROUP, F.lit(""))
        if snapshot_dates is not None:
            snapshot_dates = snapshot_dates.withColumn(GROUP, F.lit(""))
    grp = [GROUP, key]
    batch_type = "struct<batch_date: date, bmax: timestamp_ntz>"
    per_batch = events.groupBy(*grp, "batch_date").agg(F.max("start").alias("bmax"))
    rows = per_batch.select(*grp, F.struct("batch_date", "bmax").alias("_b"), F.lit(None).cast("date").alias("_p")).unionByName(
        snapshots.select(*grp, F.lit(None).cast(batch_type).alias("_b"), F.col("snapshot_date").alias("_p"))
    )
    per_key = (
        rows.groupBy(*grp)
        .agg(F.collect_list("_b").alias("_batches"), F.collect_set("_p").alias("_present"))
        .where(F.size("_batches") > 0)
    )
    dates = _snapshot_dates(snapshot_dates if snapshot_dates is not None else snapshots)
    probed = per_key.withColumn("_dates", dates).select(*grp, F.expr(_PROBES).alias("_probes"))
    out = probed.select(*grp, F.explode(F.expr(_FOLD)).alias("d")).select(*grp, "d.snapshot_date", "d.tomb_start")
    return out.drop(GROUP) if added else out


# ---------------------------------------------------------------------------------------------
# Versions
# ---------------------------------------------------------------------------------------------


def versions(
    events: DataFrame,
    key: str,
    attributes: list[str] | tuple[str, ...],
    dels: DataFrame | None = None,
    tracked: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Turns events (and deletions) into one row per version.

    ``tracked`` limits the attributes whose change opens a version; the version shows the
    attributes of the event that opened it.
    """
    attrs = list(attributes)
    tracked = list(tracked) if tracked is not None else attrs
    grp = _group_cols(events, key)
    feed = events.select(
        *grp,
        "start",
        F.lit(True).alias("_is_feed"),
        F.col("batch_date"),
        F.struct(*attrs).alias("_a"),
        F.lit("N").alias("_flag"),
    )
    allev = feed
    if dels is not None:
        null_attrs = F.struct(*[F.lit(None).cast(events.schema[a].dataType).alias(a) for a in attrs])
        allev = feed.unionByName(
            dels.select(
                *grp,
                F.col("tomb_start").alias("start"),
                F.lit(False).alias("_is_feed"),
                F.lit(None).cast("date").alias("batch_date"),
                null_attrs.alias("_a"),
                F.lit("Y").alias("_flag"),
            )
        )
    # One event per key and start: feed over deletion, later batch over earlier, then attributes.
    # Done inside the key's window (one shuffle for the whole build): the first row of each start.
    by_priority = Window.partitionBy(*grp).orderBy(
        "start", F.col("_is_feed").desc(), F.col("batch_date").desc_nulls_last(), F.col("_a").desc()
    )
    picked = (
        allev.select("*", F.lag("start").over(by_priority).alias("_prev_start"))
        .where(F.col("_prev_start").isNull() | (F.col("_prev_start") != F.col("start")))
        .select(*grp, "start", "_a", "_flag")
    )
    w = Window.partitionBy(*grp).orderBy("start")
    tracked_now = F.struct(*[F.col("_a")[a].alias(a) for a in tracked])
    prev_flag = F.lag("_flag").over(w)
    prev_tracked = F.last(F.when(F.col("_flag") == "N", tracked_now), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = picked.withColumn("_prev_flag", prev_flag).withColumn("_prev_tracked", prev_tracked)
    keep = (
        F.when(F.col("_flag") == "Y", F.coalesce(F.col("_prev_flag") != "Y", F.lit(True)))
        .when(F.col("_prev_flag").isNull() | (F.col("_prev_flag") == "Y"), F.lit(True))
        .otherwise(~tracked_now.eqNullSafe(F.col("_prev_tracked")))
    )
    kept = marked.where(keep)
    filled = F.when(
        F.col("_flag") == "Y",
        F.last(F.when(F.col("_flag") == "N", F.col("_a")), ignorenulls=True).over(_unbounded_to_current(w)),
    ).otherwise(F.col("_a"))
    nxt = F.lead("start").over(w)
    out = kept.select(
        *grp,
        filled.alias("_a"),
        F.col("start").alias("effective_from"),
        F.coalesce(nxt - F.expr("INTERVAL 1 SECOND"), ntz(OPEN_END)).alias("effective_to"),
        F.col("_flag").alias("deleted_flg"),
    )
    return out.select(*grp, *[F.col("_a")[a].alias(a) for a in attrs], *HISTORY_TAIL)


def build_history(
    events: DataFrame,
    key: str,
    attributes: list[str] | tuple[str, ...],
    snapshots: DataFrame | None = None,
    tracked: list[str] | tuple[str, ...] | None = None,
    upto: date | None = None,
    snapshot_dates: DataFrame | None = None,
) -> DataFrame:
    """Full history from all events and snapshots (up to and including ``upto`` when given)."""
    if upto is not None:
        events = events.where(F.col("batch_date") <= F.lit(upto))
        if snapshots is not None:
            snapshots = snapshots.where(F.col("snapshot_date") <= F.lit(upto))
    dels = deletions(events, snapshots, key, snapshot_dates) if snapshots is not None else None
    return versions(events, key, attributes, dels, tracked)


# ---------------------------------------------------------------------------------------------
# State as of a date, without building a history per date
# ---------------------------------------------------------------------------------------------


def state_before(
    events: DataFrame,
    dels: DataFrame | None,
    probes: DataFrame,
    key: str,
    attributes: list[str] | tuple[str, ...],
    date_col: str = "probe_date",
) -> DataFrame:
    """For each probe row, the key's open version in the history built from data dated before it.

    Data before date B means events with ``batch_date < B`` and deletions of snapshots dated
    before B. Adds ``_has_open`` (the key has a version), ``_live`` (that version is not a
    deletion) and ``_open`` (its attributes, as a struct). All probe columns are kept.
    """
    attrs = list(attributes)
    grp = _group_cols(events, key)
    payload_cols = [c for c in probes.columns if c not in grp]
    feed = events.groupBy(*grp, "batch_date").agg(
        F.max(F.struct("start", "batch_date", F.struct(*attrs).alias("a"))).alias("_f")
    )
    f_type = feed.schema["_f"].dataType
    p_type = probes.select(F.struct(*payload_cols).alias("p")).schema["p"].dataType
    parts = [
        feed.select(
            *grp,
            F.col("batch_date").alias("_d"),
            F.lit(1).alias("_o"),
            "_f",
            F.lit(None).cast("timestamp_ntz").alias("_t"),
            F.lit(None).cast(p_type).alias("_p"),
        ),
        probes.select(
            *grp,
            F.col(date_col).alias("_d"),
            F.lit(0).alias("_o"),
            F.lit(None).cast(f_type).alias("_f"),
            F.lit(None).cast("timestamp_ntz").alias("_t"),
            F.struct(*payload_cols).alias("_p"),
        ),
    ]
    if dels is not None:
        parts.append(
            dels.select(
                *grp,
                F.col("snapshot_date").alias("_d"),
                F.lit(1).alias("_o"),
                F.lit(None).cast(f_type).alias("_f"),
                F.col("tomb_start").alias("_t"),
                F.lit(None).cast(p_type).alias("_p"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = _unbounded_to_current(Window.partitionBy(*grp).orderBy("_d", "_o"))
    s = u.withColumn("_lf", F.max("_f").over(w)).withColumn("_lt", F.max("_t").over(w)).where(F.col("_o") == 0)
    has_open = F.col("_lf").isNotNull()
    live = has_open & (F.col("_lt").isNull() | (F.col("_lf.start") >= F.col("_lt")))
    return s.select(
        *grp,
        "_p.*",
        has_open.alias("_has_open"),
        live.alias("_live"),
        F.col("_lf.a").alias("_open"),
    )


# ---------------------------------------------------------------------------------------------
# Incremental merge of new batches
# ---------------------------------------------------------------------------------------------


def merge_batches(
    history: DataFrame | None,
    archive: DataFrame | None,
    new_events: DataFrame,
    snapshots: DataFrame | None,
    new_snapshots: DataFrame | None,
    key: str,
    attributes: list[str] | tuple[str, ...],
    tracked: list[str] | tuple[str, ...] | None = None,
    also: DataFrame | None = None,
) -> DataFrame:
    """Applies one or more new batches (a catch-up run) to a stored history.

    ``history`` covers the data before the new batches, ``archive`` their events, ``snapshots``
    every snapshot up to the run's date and ``new_snapshots`` those taken since the last run.
    Touched keys (with new events, or live and missing from a new snapshot) are rebuilt exactly
    from their archived and new events; every other version passes through unchanged. ``also`` names
    further keys to rebuild, such as those of withdrawn events; one without events loses its versions.
    """
    if history is None or archive is None:
        return build_history(new_events, key, attributes, snapshots, tracked)
    touched = new_events.select(key) if also is None else new_events.select(key).unionByName(also.select(key))
    if new_snapshots is not None:
        live_keys = current_rows(history).select(key, F.lit(None).cast("date").alias("batch_date"))
        probe = live_keys.unionByName(new_events.select(key, "batch_date"))
        probe = probe.withColumn("batch_date", F.coalesce("batch_date", F.lit("0001-01-01").cast("date")))
        touched = touched.unionByName(absences(probe, new_snapshots, key).select(key))
    touched = touched.distinct()
    events = archive.join(touched, key, "left_semi").unionByName(new_events.join(touched, key, "left_semi"))
    snaps = snapshots.join(touched, key, "left_semi") if snapshots is not None else None
    dates = snapshots.select("snapshot_date").distinct() if snapshots is not None else None
    rebuilt = build_history(events, key, attributes, snaps, tracked, snapshot_dates=dates)
    unchanged = history.join(touched, key, "left_anti")
    return unchanged.select(*rebuilt.columns).unionByName(rebuilt)


# ---------------------------------------------------------------------------------------------
# Reading a history
# ---------------------------------------------------------------------------------------------


def current_rows(history: DataFrame) -> DataFrame:
    """Open, live versions."""
    return history.where((F.col("effective_to") == ntz(OPEN_END)) & (F.col("deleted_flg") == "N"))


def valid_at(ts: Column) -> Column:
    """Versions valid at an instant, both ends inclusive."""
    return (F.col("effective_from") <= ts) & (ts <= F.col("effective_to"))


def snapshot_at(history: DataFrame, ts) -> DataFrame:
    """Versions valid at one instant, tombstones included."""
    return history.where(valid_at(ntz(ts)))
