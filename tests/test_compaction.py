"""Compaction keeps every row, leaves fewer files, and a run that fails leaves the tables readable."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from cardwatch.plans import daily
from cardwatch.plans.warehouse import Warehouse
from cardwatch.session import scratch_folder
from cardwatch.tables import Inputs


def contents(wh):
    return {table: Counter(map(str, wh.read(table).collect())) for table in wh.state()["tables"]}


def test_compaction_changes_no_content(spark, sf_small, monkeypatch):
    wh = Warehouse(spark, scratch_folder(spark, "test-compaction"))
    inputs = Inputs(spark, sf_small)
    for d in (date(2024, 3, 28), date(2024, 3, 29)):
        daily.run_day(spark, wh, inputs, d)
    before, files = contents(wh), {table: wh.file_count(table) for table in daily.COMPACTED.values()}

    def fail():
        raise OSError("storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(wh, "publish", fail)
        with pytest.raises(OSError):
            wh.compact()
    assert contents(Warehouse(spark, wh.root)) == before

    wh.compact()
    assert contents(wh) == before
    wh.drop_superseded()
    again = Warehouse(spark, wh.root)
    assert contents(again) == before
    assert all(again.file_count(table) <= n for table, n in files.items())
    assert again.file_count(daily.FACT) < files[daily.FACT]

    again.drop_superseded()  # it wrote none of the versions, so it deletes none
    assert contents(again) == before
    report = daily.run_day(spark, again, inputs, date(2024, 3, 30))
    whole = daily.run_day(spark, Warehouse(spark, scratch_folder(spark, "test-whole")), inputs, date(2024, 3, 30))
    assert Counter(map(str, report.collect())) == Counter(map(str, whole.collect()))
