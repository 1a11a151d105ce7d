"""Linked-client components and the current-state upsert against plain-Python versions."""

from __future__ import annotations

from datetime import datetime

from cardwatch.operators import history as hist
from cardwatch.plans import histories
from cardwatch.plans.model import FeedModel
from tests import bruteforce as bf


def test_components_match_union_find(spark, sf_odd):
    current = [r.asDict() for r in hist.current_rows(FeedModel(spark, sf_odd).clients).collect()]
    parent = {c["client_id"]: c["client_id"] for c in current}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in current:
        for kind in ("phone", "passport_num"):
            v = bf.strip(c[kind])
            if v:
                key = (kind, v)
                if key in owner:
                    a, b = find(owner[key]), find(c["client_id"])
                    parent[max(a, b)] = min(a, b)
                else:
                    owner[key] = c["client_id"]
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    want = {cid: (min(g), len(g)) for g in groups.values() for cid in g}
    got = {r["client_id"]: (r["component_id"], r["component_size"]) for r in histories.client_link_components(spark, sf_odd).collect()}
    assert got == want


def test_upsert_keeps_last_row_per_key(spark, sf_odd):
    feed = [r.asDict() for r in spark.read.parquet(f"{sf_odd}/client_feed.parquet").collect()]
    best = {}
    for r in feed:
        k = bf.strip(r["client_id"])
        rank = (r["batch_date"], r["update_dt"] is not None, r["update_dt"] or datetime.min)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    got = {r["client_id"]: r for r in histories.upsert_by_key(spark, sf_odd).collect()}
    assert set(got) == set(best)
    for k, (rank, r) in best.items():
        tied = [x for x in feed if bf.strip(x["client_id"]) == k
                and (x["batch_date"], x["update_dt"] is not None, x["update_dt"] or datetime.min) == rank]
        assert any(got[k]["phone"] == x["phone"] and got[k]["update_dt"] == x["update_dt"] for x in tied)
