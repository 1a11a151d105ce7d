"""Properties of the history build over random extracts and snapshots (hypothesis)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.functions import OPEN_END
from cardwatch.operators import history as hist
from tests import bruteforce as bf

DAYS = [date(2021, 3, d) for d in range(1, 7)]
EVENT_COLS = "k string, v string, start timestamp_ntz, batch_date date"
SNAP_COLS = "k string, snapshot_date date"

event = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["x", "y", None]),
    st.one_of(st.none(), st.integers(0, 6 * 24).map(lambda h: datetime(2021, 3, 1) + timedelta(hours=h))),
    st.sampled_from(DAYS),
)
snapshot_days = st.sets(st.sampled_from(DAYS), max_size=4)
absent = st.sets(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(DAYS)), max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=10), days=snapshot_days, gone=absent)
def test_history_properties(spark, events, days, gone):
    snaps = [(k, d) for d in sorted(days) for k in "abc" if (k, d) not in gone]
    ev = spark.createDataFrame([(k, v, s or datetime(1900, 1, 1), b) for k, v, s, b in events], EVENT_COLS)
    sn = spark.createDataFrame(snaps, SNAP_COLS)
    if days:
        h = hist.build_history(ev, "k", ["v"], sn)
    else:
        h = hist.versions(ev, "k", ["v"])
    rows = sorted((r["k"], r["effective_from"], r["effective_to"], r["v"], r["deleted_flg"]) for r in h.collect())
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for versions in by_key.values():
        assert sum(1 for r in versions if r[2] == OPEN_END) == 1
        for prev, nxt in zip(versions, versions[1:]):
            assert prev[1] <= prev[2]
            assert prev[2] + timedelta(seconds=1) == nxt[1]  # no gap, no overlap
            assert (prev[3], prev[4]) != (nxt[3], nxt[4])  # no repeated version
    want = bf.history(
        [{"k": k, "v": v, "update_dt": s, "batch_date": b} for k, v, s, b in events],
        [{"k": k, "snapshot_date": d} for k, d in snaps] if days else [],
        "k",
        ["v"],
    )
    assert rows == sorted((r["k"], r["effective_from"], r["effective_to"], r["v"], r["deleted_flg"]) for r in want)
    # replaying the same extracts and snapshots changes nothing
    again = hist.build_history(ev.unionByName(ev), "k", ["v"], sn.unionByName(sn)) if days else hist.versions(ev.unionByName(ev), "k", ["v"])
    assert sorted((r["k"], r["effective_from"], r["effective_to"], r["v"], r["deleted_flg"]) for r in again.collect()) == rows
