"""The histories and the four rules against plain-Python simulations on whole small tables."""

from __future__ import annotations

from collections import Counter

import pytest
from cardwatch.plans.model import FeedModel
from cardwatch.sources.feeds import ACCOUNTS, CARDS, CLIENTS
from tests import bruteforce as bf


def rows(df):
    return [r.asDict() for r in df.collect()]


def feed_rows(spark, folder, dim):
    feed = rows(spark.read.parquet(f"{folder}/{dim.table_name}.parquet"))
    out = []
    for r in feed:
        rec = {dim.key: bf.strip(r[dim.source_key]), "update_dt": r["update_dt"], "batch_date": r["batch_date"]}
        for a in dim.attributes:
            v = r[dim.source_column(a)]
            rec[a] = bf.strip(v) if a in dim.trimmed else v
        out.append(rec)
    return out


def snapshot_rows(spark, folder, dim):
    snaps = rows(spark.read.parquet(f"{folder}/source_keys.parquet").where(f"table_name = '{dim.table_name}'"))
    return [{dim.key: bf.strip(s["source_key"]), "snapshot_date": s["snapshot_date"]} for s in snaps]


def expected_history(spark, folder, dim, tracked=None):
    return bf.history(feed_rows(spark, folder, dim), snapshot_rows(spark, folder, dim), dim.key, list(dim.attributes), tracked)


def as_counter(recs, cols):
    return Counter(tuple(r[c] for c in cols) for r in recs)


@pytest.mark.parametrize("dim", [ACCOUNTS, CARDS, CLIENTS], ids=lambda d: d.table_name)
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_history_matches_simulation(spark, request, which, dim):
    folder = request.getfixturevalue(which)
    got = rows(FeedModel(spark, folder).history(dim.table_name))
    want = expected_history(spark, folder, dim)
    cols = [dim.key, *dim.attributes, "effective_from", "effective_to", "deleted_flg"]
    assert as_counter(got, cols) == as_counter(want, cols)


def terminal_history_rows(spark, folder):
    m = FeedModel(spark, folder)
    return rows(m.terminals)
