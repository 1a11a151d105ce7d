"""Incremental paths give what a full build gives, however the input is cut up."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import histories
from cardwatch.sources.feeds import ACCOUNTS
from cardwatch.streaming.history import HistoryStream
from cardwatch.tables import Inputs


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("day", [date(2024, 3, 15), date(2024, 3, 16)])
def test_one_merged_day_equals_the_full_build(spark, sf_small, day):
    """The first day has a key snapshot, the second has none."""
    full = histories.dimension_history(Inputs(spark, sf_small), ACCOUNTS, day)
    assert _rows(histories.scd2_merge_one_batch(spark, sf_small, day)) == _rows(full)


def test_stream_takes_days_that_come_in_parts_late_and_before_a_snapshot(spark, sf_small):
    inputs = Inputs(spark, sf_small)
    feed = inputs.account_feed
    source = tempfile.mkdtemp(prefix="cardwatch-arrivals-")
    first, second, late = (F.col("batch_date") == "2024-03-01", F.col("batch_date") > "2024-03-05", F.col("batch_date").between("2024-03-02", "2024-03-05"))
    parts = [feed.where(first & (F.abs(F.hash("account")) % 3 == i)) for i in range(3)] + [feed.where(second), feed.where(late)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(source, f"arrival={i}"))
    stream = HistoryStream(spark, tempfile.mkdtemp(prefix="cardwatch-history-"), ACCOUNTS, inputs.source_keys)
    stream.run(f"{source}/arrival=*", feed.schema, tempfile.mkdtemp(prefix="cardwatch-stream-"))
    assert _rows(stream.result()) == _rows(histories.accounts_history(spark, sf_small))
