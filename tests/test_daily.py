"""The daily run: report equals a direct computation, reruns change nothing, failures leave no trace."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardwatch.functions import file_date_of, file_name_of
from cardwatch.operators import fraud
from cardwatch.plans import daily
from cardwatch.plans.model import dimension_history, terminal_history
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_folder
from cardwatch.sources import sheets, transactions
from cardwatch.sources.feeds import ACCOUNTS, CARDS, CLIENTS
from cardwatch.operators.temporal import owner_intervals
from cardwatch.tables import Inputs


def direct_report(spark, folder, d: date, day: date | None = None):
    """The report of ``d``, or of ``day`` before it, computed straight from the inputs that arrived by ``d``."""
    inputs = Inputs(spark, folder)
    dl = F.lit(d).cast("date")
    facts = inputs.card_transactions.where(file_date_of(F.col("file_name")) <= dl)
    lines = inputs.txn_file_lines.where(file_date_of(file_name_of(F.col("file_path"))) <= dl)
    new = transactions.new_transactions(lines, None).select(*transactions.FACT_COLUMNS, "file_name")
    txns = transactions.unique_transactions(facts.unionByName(new))
    clients, accounts, cards = (dimension_history(inputs, dim, d) for dim in (CLIENTS, ACCOUNTS, CARDS))
    sheet = inputs.blacklist_sheet.where(file_date_of(file_name_of(F.col("file_path"))) <= dl)
    blacklist = sheets.earliest_entry(sheets.stored_blacklist(sheet))
    terminals = terminal_history(inputs.terminal_sheet, d)
    stamp = datetime.combine(d + timedelta(days=1), datetime.min.time())
    return fraud.report(
        txns, owner_intervals(cards, accounts, clients), blacklist, terminals, cards, accounts, clients, stamp, (day or d, day or d)
    )


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, scratch_folder(spark, "test-warehouse"))


def test_catch_up_then_next_day(spark, sf_small, warehouse):
    inputs = Inputs(spark, sf_small)
    for d in (date(2024, 3, 29), date(2024, 3, 30)):
        got = daily.run_day(spark, warehouse, inputs, d)
        assert rows(got) == rows(direct_report(spark, sf_small, d))
    fact = warehouse.read(daily.FACT)
    assert fact.count() == fact.select("trans_id").distinct().count()


def test_rerun_changes_nothing(spark, sf_small, warehouse):
    inputs = Inputs(spark, sf_small)
    d = date(2024, 3, 30)
    first = rows(daily.run_day(spark, warehouse, inputs, d))
    facts_before = warehouse.read(daily.FACT).count()
    hist_before = rows(warehouse.read("accounts_history"))
    again = Warehouse(spark, warehouse.root)
    assert rows(daily.run_day(spark, again, inputs, d)) == first
    assert again.read(daily.FACT).count() == facts_before
    assert rows(again.read("accounts_history")) == hist_before
    assert rows(again.read(daily.REPORT).drop("event_day")) == first


def test_days_in_a_row_equal_direct_reports(spark, sf_small, warehouse, monkeypatch):
    inputs = Inputs(spark, sf_small)
    days = [date(2024, 3, 28) + timedelta(days=n) for n in range(3)]
    publish = daily._publish_day

    def broken(wh, d):
        if d == days[1]:
            raise RuntimeError("injected failure of a report")
        publish(wh, d)

    with monkeypatch.context() as failing:
        failing.setattr(daily, "_publish_day", broken)
        with pytest.raises(RuntimeError):
            daily.run_days(warehouse, inputs, (days[0], days[2]))
    assert list(Warehouse(spark, warehouse.root).state()["tables"][daily.REPORT]["days"]) == [days[0].isoformat()]
    after = daily.run_days(Warehouse(spark, warehouse.root), inputs, (days[0], days[2]))
    assert after.state()["seq"] == 3
    for d in days:
        assert rows(daily.read_report(after, [d])) == rows(direct_report(spark, sf_small, d))


def test_failed_run_leaves_previous_state(spark, sf_small, warehouse, monkeypatch):
    inputs = Inputs(spark, sf_small)
    daily.run_day(spark, warehouse, inputs, date(2024, 3, 29))
    before_seq = Warehouse(spark, warehouse.root).state()["seq"]
    before_facts = Warehouse(spark, warehouse.root).read(daily.FACT).count()

    def broken(self):
        raise RuntimeError("injected failure before the commit record")

    monkeypatch.setattr(Warehouse, "publish", broken)
    with pytest.raises(RuntimeError):
        daily.run_day(spark, Warehouse(spark, warehouse.root), inputs, date(2024, 3, 30))
    monkeypatch.undo()
    after = Warehouse(spark, warehouse.root)
    assert after.state()["seq"] == before_seq
    assert after.read(daily.FACT).count() == before_facts
    assert rows(daily.run_day(spark, after, inputs, date(2024, 3, 30))) == rows(direct_report(spark, sf_small, date(2024, 3, 30)))


def test_watermarks_advance(spark, sf_small, warehouse):
    daily.run_day(spark, warehouse, Inputs(spark, sf_small), date(2024, 3, 30))
    marks = {r["table_name"]: r["max_update_dt"] for r in daily.watermarks(warehouse).collect()}
    assert marks["terminal_sheet"] == datetime(2024, 3, 30)
    assert marks["txn_file_lines"] == datetime(2024, 3, 30)
    assert marks["account_feed"] > datetime(1900, 1, 1)


def test_late_parts_corrections_and_days_out_of_order(spark, sf_small, warehouse):
    """The first run meets a part of every input and a wrong extract; the second must end with the tables of a full build."""
    whole, part = Inputs(spark, sf_small), Inputs(spark, sf_small)
    for name in ("card_transactions", "txn_file_lines", "client_feed", "card_feed", "source_keys", "terminal_sheet", "blacklist_sheet"):
        table = getattr(whole, name)
        part._opened[name] = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(3)) > 0)
    part._opened["account_feed"] = whole.account_feed.withColumn("client", F.concat(F.lit("wrong"), F.substring("client", 1, 5)))
    daily.run_day(spark, warehouse, part, date(2024, 3, 30))
    assert rows(daily.run_day(spark, warehouse, whole, date(2024, 3, 31))) == rows(direct_report(spark, sf_small, date(2024, 3, 31)))
    full = Warehouse(spark, scratch_folder(spark, "test-warehouse"))
    daily.run_day(spark, full, whole, date(2024, 3, 31))
    for name in (daily.FACT, daily.BLACKLIST, daily.TERMINALS_HISTORY, *(table for table, _ in daily.DIMENSION_TABLES.values())):
        assert rows(warehouse.read(name)) == rows(full.read(name)), name
    assert rows(daily.run_day(spark, full, whole, date(2024, 3, 26))) == rows(direct_report(spark, sf_small, date(2024, 3, 26)))
    assert full.state()["meta"]["business_date"] == "2024-03-31"
