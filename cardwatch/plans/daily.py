"""The nightly job: one business day end to end, and a replay of consecutive days.

A run for business date D loads everything that arrived by D and is not loaded yet: transaction
files (parsed lines, or rows already parsed upstream), terminal and blacklist spreadsheets dated up
to D, extract rows with ``batch_date <= D`` and key snapshots dated up to D. It appends new
transactions without repeating stored ids, quarantines bad lines, merges the four histories,
appends the blacklist slice, advances the watermarks and replaces the report rows of D. Everything
is written as new table versions and published by one commit record at the end, so a failed run
leaves the previous state, and running D again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import file_date_of, file_name_of
from cardwatch.operators import fraud
from cardwatch.operators import history as hist
from cardwatch.operators.temporal import owner_intervals
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import materialize, scratch_folder
from cardwatch.sources import sheets, transactions
from cardwatch.sources.delivery import DeliveredFiles
from cardwatch.sources.feeds import ACCOUNTS, CARDS, CLIENTS, stage_feed, stage_snapshots
from cardwatch.sources.files import FILE_PATTERNS
from cardwatch.sources.sheets import TERMINAL_ATTRIBUTES
from cardwatch.tables import Inputs

FACT = "transactions"
QUARANTINE = "transaction_quarantine"
BLACKLIST = "passport_blacklist"
REPORT = "rep_fraud"
BLACKLIST_STAGE = "blacklist_stage"
TERMINAL_STAGE = "terminal_stage"
TERMINALS_HISTORY = "terminals_history"
DIMENSION_TABLES = {
    CLIENTS.table_name: ("clients_history", CLIENTS),
    ACCOUNTS.table_name: ("accounts_history", ACCOUNTS),
    CARDS.table_name: ("cards_history", CARDS),
}
DEFAULT_DAY = date(2024, 3, 30)
MONTH = (date(2024, 3, 1), date(2024, 3, 31))
TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def _file_order(row: str = "") -> F.Column:
    """Which of several rows with one id counts: that of the earliest file, and the first in it."""
    return F.struct(*[F.col(row + c) for c in ("file_date", "source", "line_no")])


class Part(NamedTuple):
    """A file or day of an input table."""

    name: str
    day: str  # the business day it belongs to
    latest: datetime | None  # the time up to which it has what the input's watermark follows
    known: bool  # whether it was loaded before, with other rows


def changed_parts(
    wh: Warehouse, inputs: Inputs, table: str, rows: DataFrame, part: F.Column, day: F.Column, d: date, latest: F.Column | None = None
) -> list[Part]:
    """Parts (files or days) of an input, dated up to ``d``, that hold other rows than were loaded.

    A part is known by the number and the hashes of its rows, so rows that arrive late and corrected ones
    count, whatever their number. ``inputs`` sees one state of its tables, so each is read for this once, however
    many days are run on it.
    """
    if table not in inputs.parts:
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).cast("string")
        keyed = rows.where(day.isNotNull()).groupBy(part.cast("string").alias("part"), day.cast("string").alias("day"))
        newest = F.max(day if latest is None else latest).cast("timestamp_ntz")
        prints = keyed.agg(F.concat_ws(":", F.count("*"), total).alias("print"), newest.alias("latest"))
        inputs.parts[table] = prints.collect()  # a row for each file or day
    loaded = wh.meta()["arrived"].setdefault(table, {})
    changed = sorted((r for r in inputs.parts[table] if r.day <= d.isoformat() and loaded.get(r.part) != r.print), key=lambda r: r.part)
    found = [Part(r.part, r.day, r.latest, r.part in loaded) for r in changed]
    loaded.update({r.part: r.print for r in changed})
    return found


def _load_transactions(wh: Warehouse, inputs: Inputs, d: date) -> None:
    """Stores one row for each new transaction id, and for a stored one if an earlier file turns out to have it."""
    # Rows already parsed upstream, delivered in dated files.
    delivered = inputs.card_transactions
    of_file = F.col("file_name")
    names = [p.name for p in changed_parts(wh, inputs, "card_transactions", delivered, of_file, file_date_of(of_file), d)]
    # Raw lines of transaction files.
    name = file_name_of(F.col("file_path"))
    lines = inputs.txn_file_lines.where(name.rlike(FILE_PATTERNS["transactions"]))
    files = changed_parts(wh, inputs, "txn_file_lines", lines, F.col("file_path"), file_date_of(name), d)
    advance(wh, "txn_file_lines", _latest(files))
    if not names and not files and wh.has(FACT):
        return
    parsed = transactions.parse_lines(lines.where(F.col("file_path").isin([p.name for p in files]))).withColumn("file_name", name)
    quarantined = wh.read(QUARANTINE, wh.pending)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason", "file_name")
    if quarantined is not None and any(p.known for p in files):
        bad = bad.join(quarantined, ["file_path", "line_no"], "left_anti")
    if files or quarantined is None:
        wh.append(QUARANTINE, bad, None)
    good = parsed.where(F.col("reason").isNull())
    cols = [*transactions.FACT_COLUMNS, "file_name"]
    candidates = delivered.where(F.col("file_name").isin(names)).select(*cols, F.col("file_name").alias("source"), F.lit(0).cast("bigint").alias("line_no"))
    candidates = candidates.unionByName(good.select(*cols, F.col("file_path").alias("source"), "line_no"))
    candidates = candidates.withColumn("file_date", file_date_of(F.col("file_name"))).withColumn("trans_day", F.to_date("trans_date"))
    first = transactions.first_of_each_id(candidates, _file_order())
    stored = wh.read(FACT, wh.pending)
    if stored is None:
        wh.append(FACT, first, "trans_day")
        return
    first = materialize(wh.spark, first, "new-transactions")
    seen = stored.join(first.select("trans_id"), "trans_id", "left_semi").select("trans_id", F.struct("trans_day", "file_date", "source", "line_no").alias("old"))
    compared = materialize(wh.spark, first.join(seen, "trans_id", "left"), "compared-transactions")
    earlier = compared.where(F.col("old").isNotNull() & (_file_order() < _file_order("old.")))
    days = [r[0] for r in earlier.select(F.explode(F.array("trans_day", "old.trans_day"))).distinct().collect()]
    if days:
        kept = stored.where(F.col("trans_day").isin(days)).join(earlier.select("trans_id"), "trans_id", "left_anti")
        wh.replace_days(FACT, kept.unionByName(earlier.drop("old")), "trans_day", [day.isoformat() for day in days])
    wh.append(FACT, compared.where("old is null").drop("old"), "trans_day")


def load_terminals(wh: Warehouse, inputs: Inputs, d: date) -> None:
    """Stages the terminal files that changed, by date, and rebuilds the history from all that are staged."""
    name = file_name_of(F.col("file_path"))
    sheet = inputs.terminal_sheet.where(name.rlike(FILE_PATTERNS["terminals"]))
    parts = changed_parts(wh, inputs, "terminal_sheet", sheet, file_date_of(name), file_date_of(name), d)
    days = [p.name for p in parts]
    if not days and wh.has(TERMINAL_STAGE):
        return
    staged = sheets.stage_terminals(sheet.where(file_date_of(name).cast("string").isin(days)))
    wh.replace_days(TERMINAL_STAGE, staged.withColumn("file_day", F.to_date("update_dt")), "file_day", days)
    wh.replace(TERMINALS_HISTORY, _terminal_versions(wh.read(TERMINAL_STAGE, wh.pending)))
    advance(wh, "terminal_sheet", _latest(parts))


def _terminal_versions(staged: DataFrame) -> DataFrame:
    events = staged.select("terminal_id", *TERMINAL_ATTRIBUTES, F.col("update_dt").alias("start"), F.col("file_day").alias("batch_date"))
    return hist.versions(events, "terminal_id", TERMINAL_ATTRIBUTES)


def load_blacklist(wh: Warehouse, inputs: Inputs, d: date) -> None:
    """Stages the blacklist files that changed, by date, and stores each entry with the date of the first file that adds it.

    What a file adds depends on whether it is the first, so the small table is built anew from all that are staged.
    """
    rows = sheets.blacklist_rows(inputs.blacklist_sheet)
    parts = changed_parts(wh, inputs, "blacklist_sheet", rows, F.col("file_date"), F.col("file_date"), d)
    days = [p.name for p in parts]
    if not days and wh.has(BLACKLIST):
        return
    wh.replace_days(BLACKLIST_STAGE, rows.where(F.col("file_date").cast("string").isin(days)).distinct(), "file_date", days)
    added = sheets.blacklist_slice(wh.read(BLACKLIST_STAGE, wh.pending))
    wh.replace(BLACKLIST, added.groupBy("passport_num", "entry_dt").agg(F.min("file_date").alias("file_date")))
    advance(wh, "blacklist_sheet", _latest(parts))


def _latest(parts: list[Part]) -> datetime | None:
    return max((p.latest for p in parts if p.latest), default=None)


def advance(wh: Warehouse, table: str, value: datetime | None) -> None:
    if value is None:
        return
    marks = wh.meta().setdefault("watermarks", {})
    old = marks.get(table)
    new = value.strftime(TS_FORMAT)
    marks[table] = max(old, new) if old else new


def _load_dimension(wh: Warehouse, inputs: Inputs, d: date, table: str) -> None:
    """Replaces the stored days of one dimension's extracts and key snapshots that changed, and brings its history up to date.

    Only keys that the changes touch are built anew. A key snapshot that changes, or is older than one that is
    loaded, can move or undo any deletion, so the whole history is built from what is stored.
    """
    hist_name, dim = DIMENSION_TABLES[table]
    feed = getattr(inputs, table)
    keys = inputs.source_keys.where(F.col("table_name") == table)
    newest = max(wh.meta()["arrived"].get(f"{table}_keys", {"": ""}))
    day, snap_day = F.col("batch_date"), F.col("snapshot_date")
    parts = changed_parts(wh, inputs, table, feed, day, day, d, latest=F.col("update_dt"))
    advance(wh, table, _latest(parts))
    days = [p.name for p in parts]
    snap_days = [p.name for p in changed_parts(wh, inputs, f"{table}_keys", keys, snap_day, snap_day, d)]
    if not days and not snap_days and wh.has(hist_name):
        return
    events_name, snaps_name = _staged_names(table)
    history, before = wh.read(hist_name, wh.pending), wh.read(events_name, wh.pending)
    if days or before is None:
        wh.replace_days(events_name, stage_feed(feed.where(_on(day, days)), dim), "batch_date", days)
    if snap_days or not wh.has(snaps_name):
        wh.replace_days(snaps_name, stage_snapshots(keys.where(_on(snap_day, snap_days)), dim), "snapshot_date", snap_days)
    events, snaps = wh.read(events_name, wh.pending), wh.read(snaps_name, wh.pending)
    if history is None or any(day <= newest for day in snap_days):
        wh.replace(hist_name, hist.build_history(events, dim.key, dim.attributes, snaps))
        return
    is_changed = _on(day, days)
    new_snaps = snaps.where(_on(snap_day, snap_days)) if snap_days else None
    withdrawn = before.where(is_changed).select(dim.key) if any(p.known for p in parts) else None
    merged = hist.merge_batches(
        history, events.where(~is_changed), events.where(is_changed), snaps, new_snaps, dim.key, dim.attributes, also=withdrawn
    )
    wh.replace(hist_name, merged)


def _on(day: F.Column, days: list[str]) -> F.Column:
    return day.isin([date.fromisoformat(x) for x in days])


def _staged_names(table: str) -> tuple[str, str]:
    return f"{table}_events", f"{table}_snapshots"


def seed(wh: Warehouse, inputs: Inputs) -> None:
    meta = wh.meta()
    meta.setdefault("arrived", {})
    if "watermarks" not in meta:
        rows = inputs.load_meta.groupBy("schema_name", "table_name").agg(F.max("max_update_dt").alias("m")).collect()
        meta["watermarks"] = {r["table_name"]: r["m"].strftime(TS_FORMAT) for r in rows if r["m"] is not None}
        meta["schemas"] = {r["table_name"]: r["schema_name"] for r in rows}


def _state_at(wh: Warehouse, state: dict, d: date) -> dict[str, DataFrame]:
    """The histories, by input, from what is dated up to ``d``: the stored ones unless something later is loaded."""
    arrived = state["meta"]["arrived"]
    dl = F.lit(d).cast("date")
    found = {}
    for table, (hist_name, dim) in DIMENSION_TABLES.items():
        if max([*arrived.get(table, {}), *arrived.get(f"{table}_keys", {})], default="") <= d.isoformat():
            found[table] = wh.read(hist_name, state)
        else:
            events, snaps = (wh.read(name, state) for name in _staged_names(table))
            found[table] = hist.build_history(events, dim.key, dim.attributes, snaps, upto=dl)
    if max(arrived["terminal_sheet"], default="") <= d.isoformat():
        found["terminal_sheet"] = wh.read(TERMINALS_HISTORY, state)
    else:
        found["terminal_sheet"] = _terminal_versions(wh.read(TERMINAL_STAGE, state).where(F.col("file_day") <= dl))
    return found


def rule_hits(wh: Warehouse, dates: tuple[date, date], upto: date, stamp: datetime, state: dict | None = None) -> DataFrame:
    """Report rows of ``dates`` from what the warehouse holds of files, extracts and snapshots dated up to ``upto``."""
    st = state or wh.state()
    dl = F.lit(upto).cast("date")
    fact = wh.read(FACT, st).where(F.col("trans_day").between(F.lit(dates[0] - timedelta(days=1)), F.lit(dates[1])))
    fact = fact.where(F.col("file_date") <= dl).select(*transactions.FACT_COLUMNS, "file_name")
    tables = _state_at(wh, st, upto)
    clients, accounts, cards = (tables[dim.table_name] for dim in (CLIENTS, ACCOUNTS, CARDS))
    blacklist = wh.read(BLACKLIST, st).where(F.col("file_date") <= dl)
    owners = owner_intervals(cards, accounts, clients)
    return fraud.report(fact, owners, sheets.earliest_entry(blacklist), tables["terminal_sheet"], cards, accounts, clients, stamp, dates)


def day_report(wh: Warehouse, d: date, state: dict | None = None) -> DataFrame:
    """The report rows of D from what is dated up to D (in the pending state when ``state`` is given)."""
    return rule_hits(wh, (d, d), d, datetime.combine(d + timedelta(days=1), datetime.min.time()), state)


def run_day(spark: SparkSession, wh: Warehouse, inputs: Inputs, d: date) -> DataFrame:
    """Loads what arrived for business day ``d`` and before into the warehouse and publishes it; returns the day's report.

    A day that has been published already stays as it is: its report rests on what had arrived by then. Rows
    that arrive later are loaded by the next day that runs, in whatever order days run, and reach the reports
    of past days through :func:`cardwatch.plans.reports.fraud_late_rescan`.
    """
    wh.begin()
    if not _is_reported(wh, d):
        _load_day(wh, inputs, d)
        _publish_day(wh, d)
    return read_report(wh, [d])


def run_days(wh: Warehouse, inputs: Inputs, days: tuple[date, date]) -> Warehouse:
    """:func:`run_day` for each of ``days`` in order; returns the warehouse as the last one leaves it.

    A day's report reads table versions that no longer change, so the next day is loaded meanwhile. Days are
    published in order; if one fails, neither it nor a later one is.
    """
    wh.begin()
    with ThreadPoolExecutor(max_workers=1) as reports:
        before, run, published = wh, wh.following(), None
        for n in range((days[1] - days[0]).days + 1):
            d = days[0] + timedelta(days=n)
            if _is_reported(wh, d):
                continue
            _load_day(run, inputs, d)
            if published:
                published.result()
                run.pending["tables"][REPORT] = deepcopy(before.pending["tables"][REPORT])
            before, run = run, run.following()
            published = reports.submit(_publish_day, before, d)
        if published:
            published.result()
    return before


def _is_reported(wh: Warehouse, d: date) -> bool:
    return d.isoformat() in wh.pending["tables"].get(REPORT, {}).get("days", {})


def _load_day(wh: Warehouse, inputs: Inputs, d: date) -> None:
    seed(wh, inputs)
    # The loads touch different tables, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3 + len(DIMENSION_TABLES)) as pool:
        loads = [pool.submit(f, wh, inputs, d) for f in (_load_transactions, load_terminals, load_blacklist)]
        loads += [pool.submit(_load_dimension, wh, inputs, d, t) for t in DIMENSION_TABLES]
        for f in loads:
            f.result()
    wh.meta()["business_date"] = max(d.isoformat(), wh.meta().get("business_date", ""))


def _publish_day(wh: Warehouse, d: date) -> None:
    report = day_report(wh, d, wh.pending).withColumn("event_day", F.to_date("event_dt"))
    wh.replace_days(REPORT, report, "event_day", [d.isoformat()], sort_col="event_dt")
    wh.publish()


def read_report(wh: Warehouse, days: list[date] | None = None) -> DataFrame:
    rows = wh.read(REPORT)
    if rows is None:
        raise ValueError("the warehouse holds no report yet")
    if days is not None:
        rows = rows.where(F.col("event_day").isin([x.isoformat() for x in days]))
    return rows.select(*fraud.REPORT_COLUMNS)


def watermarks(wh: Warehouse) -> DataFrame:
    meta = wh.state().get("meta", {})
    marks = meta.get("watermarks", {})
    schemas = meta.get("schemas", {})
    rows = [(schemas.get(t), t, datetime.strptime(v, TS_FORMAT)) for t, v in sorted(marks.items())]
    return wh.spark.createDataFrame(rows, "schema_name string, table_name string, max_update_dt timestamp_ntz")


def load_delivered_files(spark: SparkSession, wh: Warehouse, tables: Inputs, folder: str, archive: str, d: date) -> DataFrame:
    """:func:`run_day` on the text files and workbooks that lie in ``folder``; the database extracts come from ``tables``.

    Files that are loaded are moved to ``archive`` once the day is published, with ``.blackup`` after their name. If
    the run fails before that, they are found to be loaded already by the next one, which then moves them. A file that
    arrives during the run waits for the next.
    """
    files = DeliveredFiles(tables, folder, d)
    wh.begin()
    is_new = d.isoformat() not in wh.pending["tables"].get(REPORT, {}).get("days", {})
    report = run_day(spark, wh, files, d)
    if is_new:
        files.move_to(f"{archive.rstrip('/')}/{wh.state()['seq']}")
    return report


def daily_load(spark: SparkSession, folder: str, business_date: date = DEFAULT_DAY, root: str | None = None) -> DataFrame:
    """Runs business date D on a warehouse (a fresh one under the checkpoint folder by default):
    on an empty warehouse the run catches up on everything that arrived by D."""
    wh = Warehouse(spark, root or scratch_folder(spark, "warehouse"))
    return run_day(spark, wh, Inputs(spark, folder), business_date)


def month_replay(
    spark: SparkSession, folder: str, days: tuple[date, date] = MONTH, root: str | None = None
) -> DataFrame:
    """Runs the daily load for every business day in order; returns the report table at the end."""
    wh = Warehouse(spark, root or scratch_folder(spark, "warehouse"))
    return read_report(run_days(wh, Inputs(spark, folder), days))


#: Tables that :func:`warehouse_compaction` reports, by the name it gives them.
COMPACTED = {
    "transactions": FACT,
    "blacklist": BLACKLIST,
    **{name: name for name, _ in DIMENSION_TABLES.values()},
    TERMINALS_HISTORY: TERMINALS_HISTORY,
    "report": REPORT,
}


def warehouse_compaction(spark: SparkSession, folder: str, days: tuple[date, date] = MONTH, root: str | None = None) -> DataFrame:
    """Merges the small files that a daily load of ``days`` leaves, and drops the versions that it superseded.

    Returns ``table_name, row_count, files_before, files_after``; the content of the tables doesn't change.
    """
    wh = run_days(Warehouse(spark, root or scratch_folder(spark, "warehouse")), Inputs(spark, folder), days)
    before = {table: wh.file_count(table) for table in COMPACTED.values()}
    wh.compact()
    wh.drop_superseded()
    rows = [(name, wh.read(table).count(), before[table], wh.file_count(table)) for name, table in COMPACTED.items()]
    return spark.createDataFrame(rows, "table_name string, row_count long, files_before long, files_after long")
