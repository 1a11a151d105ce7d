"""Window, band and as-of-state jobs against plain-Python simulations on whole small tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cardwatch.operators import sequences as seq
from cardwatch.plans import analysis, histories
from cardwatch.plans.model import FeedModel
from cardwatch.sources.feeds import ACCOUNTS, CARDS
from tests import bruteforce as bf
from tests.test_against_bruteforce import feed_rows, rows, snapshot_rows

WHICH = ["sf_small", "sf_odd"]


@pytest.fixture(scope="module", params=WHICH)
def folder(request):
    return request.getfixturevalue(request.param)


def test_window_lag_is_exact(spark, folder):
    m = FeedModel(spark, folder)
    txns = rows(m.transactions)
    cards = bf.index(rows(m.cards), "card_num")
    by_acc = defaultdict(list)
    for t in txns:
        if t["card_num"] is None:
            continue
        c = bf.live_at(cards, bf.strip(t["card_num"]), t["trans_date"])
        if c is not None:
            by_acc[c["account_num"]].append(t)
    want = {}
    for acc, rs in by_acc.items():
        rs.sort(key=lambda r: (r["trans_date"], r["trans_id"]))
        for i, t in enumerate(rs):
            prev = [rs[i - k] if i - k >= 0 else None for k in (1, 2, 3)]
            want[t["trans_id"]] = (
                acc,
                *[x for p in prev for x in ((p["oper_result"], p["amt"]) if p else (None, None))],
                prev[2]["trans_date"] if prev[2] else None,
            )
    got = {r["trans_id"]: tuple(r[c] for c in list(r.asDict())[1:]) for r in analysis.window_lag(spark, folder).collect()}
    assert got == want


def test_time_band_and_city_count(spark, folder):
    m = FeedModel(spark, folder)
    txns = [t for t in rows(m.transactions) if t["oper_result"] == "SUCCESS" and t["card_num"] is not None]
    terminals = bf.index(rows(m.terminals), "terminal_id")
    by_card = defaultdict(list)
    for t in txns:
        by_card[bf.strip(t["card_num"])].append(t)
    band, cities = {}, {}
    for rs in by_card.values():
        for t in rs:
            inside = [u for u in rs if timedelta(0) <= t["trans_date"] - u["trans_date"] <= timedelta(hours=1)]
            band[t["trans_id"]] = (len(inside), min(u["trans_date"] for u in inside))
            found = set()
            for u in inside:
                h = bf.live_at(terminals, u["terminal"], u["trans_date"]) if u["terminal"] else None
                if h and h["terminal_city"] is not None:
                    found.add(h["terminal_city"])
            cities[t["trans_id"]] = len(found)
    got_band = {r[0]: (r[1], r[2]) for r in analysis.join_time_band(spark, folder).collect()}
    got_cities = {r[0]: r[1] for r in analysis.city_count_per_txn(spark, folder).collect()}
    assert got_band == band
    assert got_cities == cities


def test_orphans(spark, folder):
    m = FeedModel(spark, folder)
    cards = bf.index(rows(m.cards), "card_num")
    accounts = bf.index(rows(m.accounts), "account_num")
    clients = bf.index(rows(m.clients), "client_id")
    want = {}
    for t in rows(m.transactions):
        ts = t["trans_date"]
        c = bf.live_at(cards, bf.strip(t["card_num"]), ts) if t["card_num"] else None
        a = bf.live_at(accounts, c["account_num"], ts) if c else None
        cl = bf.live_at(clients, bf.strip(a["client"]), ts) if a else None
        if cl is None:
            want[t["trans_id"]] = "card" if c is None else ("account" if a is None else "client")
    got = {r["trans_id"]: r["missing"] for r in analysis.orphan_transactions(spark, folder).collect()}
    assert got == want


def _open_before(spark, folder, dim, day):
    """Open version per key of the history over data dated before ``day``."""
    h = bf.history(
        [r for r in feed_rows(spark, folder, dim) if r["batch_date"] < day],
        [s for s in snapshot_rows(spark, folder, dim) if s["snapshot_date"] < day],
        dim.key,
        list(dim.attributes),
    )
    return {r[dim.key]: r for r in h if r["effective_to"] == bf.OPEN}


def test_join_new_keys_and_changed_rows(spark, folder):
    feed = rows(spark.read.parquet(f"{folder}/card_feed.parquet"))
    want_new = Counter()
    for day in sorted({r["batch_date"] for r in feed}):
        opened = _open_before(spark, folder, CARDS, day)
        for r in feed:
            k = bf.strip(r["card_num"])
            if r["batch_date"] == day and k and (k not in opened or opened[k]["deleted_flg"] == "Y"):
                want_new[(day, k, bf.strip(r["account"]), r["update_dt"])] += 1
    got_new = Counter(tuple(r) for r in histories.join_new_keys(spark, folder).collect())
    assert got_new == want_new

    afeed = rows(spark.read.parquet(f"{folder}/account_feed.parquet"))
    want_changed = Counter()
    for day in sorted({r["batch_date"] for r in afeed}):
        opened = _open_before(spark, folder, ACCOUNTS, day)
        for r in afeed:
            k = bf.strip(r["account"])
            if r["batch_date"] == day and k in opened:
                o = opened[k]
                if (o["valid_to"], o["client"]) != (r["valid_to"], r["client"]):
                    want_changed[(day, k, r["valid_to"], r["client"], r["update_dt"])] += 1
    got_changed = Counter(tuple(r) for r in histories.changed_rows(spark, folder).collect())
    assert got_changed == want_changed


def test_missing_keys_and_soft_deletes(spark, folder):
    snaps = rows(spark.read.parquet(f"{folder}/source_keys.parquet"))
    want_missing, want_tombs = set(), set()
    for dim in (ACCOUNTS, CARDS):
        feed = feed_rows(spark, folder, dim)
        keys = snapshot_rows(spark, folder, dim)
        for day in sorted({s["snapshot_date"] for s in snaps if s["table_name"] == dim.table_name}):
            present = {s[dim.key] for s in keys if s["snapshot_date"] == day}
            for k, o in _open_before(spark, folder, dim, day).items():
                if o["deleted_flg"] == "N" and k not in present:
                    want_missing.add((dim.table_name, day, k))
        full = bf.history(feed, keys, dim.key, list(dim.attributes))
        for h in full:
            if h["deleted_flg"] == "Y":
                want_tombs.add((dim.table_name, h[dim.key], h["effective_from"]))
    got_missing = {tuple(r) for r in histories.join_missing_keys(spark, folder).collect() if r[0] != "client_feed"}
    assert got_missing == want_missing
    got_tombs = {
        (r["table_name"], r["dim_key"], r["tombstone_from"])
        for r in histories.scd2_soft_delete(spark, folder).collect()
        if r["table_name"] != "client_feed"
    }
    assert want_tombs <= got_tombs


def test_merge_one_batch_equals_full_build(spark, folder):
    day = histories.DEFAULT_MERGE_DATE
    want = bf.history(
        [r for r in feed_rows(spark, folder, ACCOUNTS) if r["batch_date"] <= day],
        [s for s in snapshot_rows(spark, folder, ACCOUNTS) if s["snapshot_date"] <= day],
        "account_num",
        list(ACCOUNTS.attributes),
    )
    cols = ["account_num", "valid_to", "client", "effective_from", "effective_to", "deleted_flg"]
    got = Counter(tuple(r[c] for c in cols) for r in histories.scd2_merge_one_batch(spark, folder).collect())
    assert got == Counter(tuple(r[c] for c in cols) for r in want)


def test_tracked_columns(spark, folder):
    want = bf.history(
        feed_rows(spark, folder, ACCOUNTS), snapshot_rows(spark, folder, ACCOUNTS), "account_num", ["valid_to", "client"], ["valid_to"]
    )
    cols = ["account_num", "valid_to", "client", "effective_from", "effective_to", "deleted_flg"]
    got = Counter(tuple(r[c] for c in cols) for r in histories.scd2_tracked_columns(spark, folder).collect())
    assert got == Counter(tuple(r[c] for c in cols) for r in want)


def test_history_integrity_holds(spark, folder):
    assert histories.history_integrity_check(spark, folder).count() == 0


def test_lookback_computes_its_input_once(spark):
    rows = spark.range(8).selectExpr("id % 2 AS key", "timestamp_ntz'2024-03-01 05:00:00' + make_dt_interval(0, 0, int(15 * id)) AS at")
    both = seq.with_lookback(rows, "key", "at", 3600, 6 * 3600)
    assert both._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert (both.where(seq.OWN).count(), both.where(f"not {seq.OWN}").count()) == (8, 4)
