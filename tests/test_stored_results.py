"""Jobs that write tables: what they return is what they stored, and a rerun changes nothing."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import fraud
from cardwatch.plans import analysis, daily, histories
from cardwatch.plans.model import FeedModel, dimension_history
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.feeds import ACCOUNTS
from cardwatch.tables import Inputs


def _rows(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_all_histories_are_published_with_their_watermarks(spark, sf_small):
    root = tempfile.mkdtemp(prefix="cardwatch-stored-")
    every = histories.scd2_all_dimensions(spark, sf_small, root)
    wh = Warehouse(spark, root)
    counts = {r.table_name: r["count"] for r in every.groupBy("table_name").count().collect()}
    stored = {"terminal_sheet": daily.TERMINALS_HISTORY} | {name: table for name, (table, _) in daily.DIMENSION_TABLES.items()}
    assert counts == {name: wh.read(stored[name]).count() for name in counts}
    assert set(wh.state()["meta"]["watermarks"]) == set(counts)


def test_extract_rows_that_come_after_their_day_was_loaded(spark, sf_small):
    inputs = Inputs(spark, sf_small)
    held_back = (F.col("batch_date") == "2024-03-01") & (F.hash("account") % 5 == 0) | (F.col("batch_date") == "2024-03-03")
    early = Inputs(spark, sf_small)
    early._opened["account_feed"] = inputs.account_feed.where(~held_back)
    root = tempfile.mkdtemp(prefix="cardwatch-late-")
    daily.run_day(spark, Warehouse(spark, root), early, date(2024, 3, 8))
    assert inputs.account_feed.where(held_back).count() > 0
    daily.run_day(spark, Warehouse(spark, root), inputs, date(2024, 3, 9))
    full = dimension_history(inputs, ACCOUNTS, date(2024, 3, 9))
    assert _rows(Warehouse(spark, root).read("accounts_history"), full.columns) == _rows(full)


def test_cards_at_risk_are_those_that_a_payment_would_report(spark, sf_small):
    m = FeedModel(spark, sf_small)
    at = datetime(2024, 4, 1)
    payments = m.cards.select("card_num").distinct().select(
        "card_num", F.lit(at).cast("timestamp_ntz").alias("trans_date"), F.lit("SUCCESS").alias("oper_result")
    )
    one, two = (f.select("passport", "fio", "phone") for f in (
        fraud.passport_hits(payments, m.owners, m.blacklist_first, at), fraud.account_hits(payments, m.owners, at)
    ))
    risk = analysis.cards_at_risk(spark, sf_small)
    who = ("passport", "fio", "phone")
    assert _rows(risk.where("passport_expired or blacklisted"), who) == _rows(one)
    assert _rows(risk.where("passport_expired or account_expired"), who) == _rows(two)
    assert risk.count() == risk.select("card_num").distinct().count() > 0
