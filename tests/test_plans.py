"""Physical-plan checks: no cartesian products, partitioned windows, pruning at the scan."""

from __future__ import annotations

import re
from datetime import date

import pytest

from cardwatch.plans import analysis
from cardwatch.plans.model import FeedModel
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def history_of_accounts(spark, folder):
    return FeedModel(spark, folder).accounts


def test_transaction_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(analysis.agg_day_bounds(spark, sf_small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"trans_id", "trans_date"}


def test_report_day_prunes_fact_partitions(spark, sf_small):
    from cardwatch.plans import daily
    from cardwatch.tables import Inputs

    wh = Warehouse(spark, scratch_folder(spark, "plan-warehouse"))
    daily.run_day(spark, wh, Inputs(spark, sf_small), date(2024, 3, 29))
    plan = plan_of(daily.day_report(Warehouse(spark, wh.root), date(2024, 3, 29)))
    assert "PartitionFilters: [isnotnull(trans_day" in plan
    assert "trans_day#" in plan and ">= 2024-03-28" in plan


def test_orphans_meet_their_cards_without_matching_ids(spark, sf_small):
    plan = analysis.orphan_transactions(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join \w+, \(trans_id#", plan)
