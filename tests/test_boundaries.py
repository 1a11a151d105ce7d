"""Boundary cases of the four rules, the history merge and the line parser, on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardwatch.functions import OPEN_END
from cardwatch.operators import fraud
from cardwatch.operators import history as hist
from cardwatch.sources import transactions

T = datetime.fromisoformat
D = date.fromisoformat
STAMP = datetime(2021, 3, 2)
OWNER_COLS = (
    "card_num string, account_num string, valid_to date, client_id string, last_name string, first_name string, "
    "patronymic string, passport_num string, passport_valid_to date, phone string, own_from timestamp_ntz, own_to timestamp_ntz"
)
TXN_COLS = (
    "trans_id string, trans_date timestamp_ntz, card_num string, amt decimal(7,2), oper_type string, "
    "oper_result string, terminal string"
)


def txn(spark, rows):
    return spark.createDataFrame(rows, TXN_COLS)


def test_expiry_rules(spark):
    # (id, trans_date, result, passport_valid_to, valid_to, entry_dt, expected rule types)
    cases = [
        ("1", "2021-03-01 00:00:00", "SUCCESS", "2021-03-01", "2030-01-01", None, {"1", "2"}),
        ("2", "2021-02-28 23:59:59", "SUCCESS", "2021-03-01", "2030-01-01", None, set()),
        ("3", "2021-03-01 10:00:00", "REJECT", "2020-01-01", "2020-01-01", "2020-01-01", set()),
        ("4", "2021-03-01 10:00:00", "SUCCESS", None, None, None, set()),
        ("5", "2021-03-01 10:00:00", "SUCCESS", None, "2030-01-01", "2021-03-01", {"1"}),
        ("6", "2021-03-01 10:00:00", "SUCCESS", "2030-01-01", "2030-01-01", "2021-03-02", set()),
        ("7", "2021-03-01 10:00:00", "SUCCESS", "2030-01-01", "2021-03-01", None, {"2"}),
    ]
    txns = txn(spark, [(i, T(ts), f"c{i}", Decimal("1.00"), "PAYMENT", res, "T1") for i, ts, res, *_ in cases])
    owners = spark.createDataFrame(
        [
            (f"c{i}", f"a{i}", D(vt) if vt else None, f"k{i}", "L", "F", "P", f"p{i}", D(pv) if pv else None, "+7",
             T("1900-01-01 00:00:00"), OPEN_END)
            for i, _, _, pv, vt, _, _ in cases
        ],
        OWNER_COLS,
    )
    blacklist = spark.createDataFrame(
        [(f"p{i}", D(e)) for i, *_, e, _ in cases if e], "passport_num string, entry_dt date"
    )
    got = set()
    for df in (fraud.passport_hits(txns, owners, blacklist, STAMP), fraud.account_hits(txns, owners, STAMP)):
        got |= {(r["passport"], r["event_type"]) for r in df.collect()}
    want = {(f"p{i}", t) for i, *_, exp in cases for t in exp}
    assert got == want


def _owners_for(spark, cards):
    return spark.createDataFrame(
        [(c, "a", D("2030-01-01"), "k", "L", "F", "P", f"p-{c}", D("2030-01-01"), "+7", T("1900-01-01 00:00:00"), OPEN_END)
         for c in cards],
        OWNER_COLS,
    )


def test_city_hop(spark):
    # (trans_id, card, trans_date, result, city, expected hit)
    cases = [
        ("1", "a", "2021-03-01 10:00:00", "SUCCESS", "X", 0), ("2", "a", "2021-03-01 11:00:00", "SUCCESS", "Y", 1),
        ("3", "b", "2021-03-01 10:00:00", "SUCCESS", "X", 0), ("4", "b", "2021-03-01 11:00:01", "SUCCESS", "Y", 0),
        ("5", "c", "2021-03-01 10:00:00", "SUCCESS", "X", 1), ("6", "c", "2021-03-01 10:00:00", "SUCCESS", "Y", 1),
        ("7", "d", "2021-03-01 10:00:00", "REJECT", "X", 0), ("8", "d", "2021-03-01 10:10:00", "SUCCESS", "Y", 0),
        ("9", "e", "2021-02-28 23:30:00", "SUCCESS", "X", 0), ("10", "e", "2021-03-01 00:10:00", "SUCCESS", "Y", 1),
        ("11", "f", "2021-03-01 10:00:00", "SUCCESS", "X", 0), ("12", "f", "2021-03-01 10:10:00", "SUCCESS", "Y", 1),
        ("13", "f", "2021-03-01 10:20:00", "SUCCESS", "Y", 1),
        ("14", "g", "2021-03-01 10:00:00", "SUCCESS", "X", 0), ("15", "g", "2021-03-01 10:10:00", "SUCCESS", None, 0),
        ("16", "h", "2021-03-01 10:00:00", "SUCCESS", "X", 0), ("17", "h", "2021-03-01 10:10:00", "SUCCESS", "Y", 1),
        ("18", "h", "2021-03-01 10:20:00", "SUCCESS", None, 1),
    ]
    txns = txn(spark, [(i, T(ts), c, Decimal("1.00"), "PAYMENT", r, f"T{city}") for i, c, ts, r, city, _ in cases])
    terminals = spark.createDataFrame(
        [("TX", "X", T("1900-01-01 00:00:00"), OPEN_END, "N"), ("TY", "Y", T("1900-01-01 00:00:00"), OPEN_END, "N")],
        "terminal_id string, terminal_city string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string",
    )
    hits = fraud.city_hop_hits(txns, terminals, _owners_for(spark, "abcdefgh"), STAMP)
    got = sorted((r["passport"], r["event_dt"]) for r in hits.collect())
    want = sorted((f"p-{c}", T(ts)) for _, c, ts, *_, hit in cases if hit)
    assert got == want
    day = fraud.city_hop_hits(txns, terminals, _owners_for(spark, "abcdefgh"), STAMP, (D("2021-03-01"), D("2021-03-01")))
    assert sorted((r["passport"], r["event_dt"]) for r in day.collect()) == want


def test_amount_probing(spark):
    # (trans_id, account, trans_date, result, amount, expected hit)
    cases = [
        ("1", "a", "2021-03-01 10:00:00", "REJECT", 400, 0), ("2", "a", "2021-03-01 10:05:00", "REJECT", 300, 0),
        ("3", "a", "2021-03-01 10:10:00", "REJECT", 200, 0), ("4", "a", "2021-03-01 10:19:59", "SUCCESS", 100, 1),
        ("5", "b", "2021-03-01 10:00:00", "REJECT", 400, 0), ("6", "b", "2021-03-01 10:05:00", "REJECT", 300, 0),
        ("7", "b", "2021-03-01 10:10:00", "REJECT", 200, 0), ("8", "b", "2021-03-01 10:20:00", "SUCCESS", 100, 0),
        ("9", "c", "2021-03-01 10:00:00", "REJECT", 400, 0), ("10", "c", "2021-03-01 10:01:00", "REJECT", 300, 0),
        ("11", "c", "2021-03-01 10:02:00", "REJECT", 300, 0), ("12", "c", "2021-03-01 10:03:00", "SUCCESS", 100, 0),
        ("13", "d", "2021-03-01 10:00:00", "REJECT", 300, 0), ("14", "d", "2021-03-01 10:01:00", "REJECT", 200, 0),
        ("15", "d", "2021-03-01 10:02:00", "SUCCESS", 100, 0),
        ("16", "e", "2021-02-28 23:50:00", "REJECT", 400, 0), ("17", "e", "2021-02-28 23:55:00", "REJECT", 300, 0),
        ("18", "e", "2021-02-28 23:59:00", "REJECT", 200, 0), ("19", "e", "2021-03-01 00:05:00", "SUCCESS", 100, 1),
        ("20", "e", "2021-03-01 00:06:00", "SUCCESS", 50, 0),
    ]
    txns = txn(spark, [(i, T(ts), f"card-{a}", Decimal(amt), "PAYMENT", r, "T1") for i, a, ts, r, amt, _ in cases])
    hist_cols = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    start = T("1900-01-01 00:00:00")
    cards = spark.createDataFrame([(f"card-{a}", a, start, OPEN_END, "N") for a in "abcde"], f"card_num string, account_num string, {hist_cols}")
    accounts = spark.createDataFrame([(a, f"k{a}", start, OPEN_END, "N") for a in "abcd"], f"account_num string, client string, {hist_cols}")
    clients = spark.createDataFrame(
        [(f"k{a}", f"p{a}", "L", "F", "P", "+7", start, OPEN_END, "N") for a in "abcd"],
        f"client_id string, passport_num string, last_name string, first_name string, patronymic string, phone string, {hist_cols}",
    )
    got = sorted((r["event_dt"], r["passport"]) for r in fraud.probing_hits(txns, cards, accounts, clients, STAMP).collect())
    # account e has no account version: its hit is reported with NULL client columns
    assert got == [(T("2021-03-01 00:05:00"), None), (T("2021-03-01 10:19:59"), "pa")]
    day = fraud.probing_hits(txns, cards, accounts, clients, STAMP, (D("2021-03-01"), D("2021-03-01")))
    assert day.count() == 2


RUNS = [
    ("2021-03-01", "A", "2030-01-01", "C1", None), ("2021-03-01", "B", "2030-01-01", "C2", None),
    ("2021-03-01", "C", None, "C3", None),
    ("2021-03-02", "A", "2031-01-01", "C1", "2021-03-02 10:00:00"), ("2021-03-02", "B", "2030-01-01", "C2", "2021-03-02 11:00:00"),
    ("2021-03-03", "A", None, "C1", "2021-03-03 09:00:00"), ("2021-03-03", "B", "2030-01-01", "C9", "2021-03-03 08:00:00"),
    ("2021-03-03", "C", None, "C3", "2021-03-03 12:00:00"),
]
EXPECTED = {
    ("A", "2030-01-01", "C1", "1900-01-01 00:00:00", "2021-03-02 09:59:59", "N"),
    ("A", "2031-01-01", "C1", "2021-03-02 10:00:00", "2021-03-03 08:59:59", "N"),
    ("A", None, "C1", "2021-03-03 09:00:00", "9999-12-31 00:00:00", "N"),
    ("B", "2030-01-01", "C2", "1900-01-01 00:00:00", "2021-03-03 07:59:59", "N"),
    ("B", "2030-01-01", "C9", "2021-03-03 08:00:00", "9999-12-31 00:00:00", "N"),
    ("C", None, "C3", "1900-01-01 00:00:00", "2021-03-01 23:59:59", "N"),
    ("C", None, "C3", "2021-03-02 00:00:00", "2021-03-03 11:59:59", "Y"),
    ("C", None, "C3", "2021-03-03 12:00:00", "9999-12-31 00:00:00", "N"),
}
EVENT_COLS = "account_num string, valid_to date, client string, start timestamp_ntz, batch_date date"


def _events(spark, rows):
    return spark.createDataFrame(
        [(k, D(v) if v else None, c, T(u) if u else T("1900-01-01 00:00:00"), D(b)) for b, k, v, c, u in rows], EVENT_COLS
    )


def _snapshots(spark, days):
    return spark.createDataFrame(
        [(k, D(d)) for d in days for k in "ABC" if not (d == "2021-03-02" and k == "C")], "account_num string, snapshot_date date"
    )


def _as_set(df):
    return {
        (r["account_num"], str(r["valid_to"]) if r["valid_to"] else None, r["client"], str(r["effective_from"]),
         str(r["effective_to"]), r["deleted_flg"])
        for r in df.collect()
    }


def test_history_three_runs_at_once(spark):
    h = hist.build_history(_events(spark, RUNS), "account_num", ["valid_to", "client"], _snapshots(spark, ["2021-03-01", "2021-03-02", "2021-03-03"]))
    assert _as_set(h) == EXPECTED


def test_history_run_by_run_and_replay(spark):
    days = ["2021-03-01", "2021-03-02", "2021-03-03"]
    history = archive = None
    for i, d in enumerate(days):
        new = _events(spark, [r for r in RUNS if r[0] == d])
        snaps_all = _snapshots(spark, days[: i + 1])
        snaps_new = _snapshots(spark, [d])
        history = hist.merge_batches(history, archive, new, snaps_all, snaps_new, "account_num", ["valid_to", "client"])
        archive = new if archive is None else archive.unionByName(new)
        history = spark.createDataFrame(history.collect(), history.schema)
    assert _as_set(history) == EXPECTED
    replay = hist.merge_batches(
        history, archive, _events(spark, [r for r in RUNS if r[0] == days[-1]]), _snapshots(spark, days),
        _snapshots(spark, days[-1:]), "account_num", ["valid_to", "client"],
    )
    assert _as_set(replay) == EXPECTED


LINE_COLS = "file_path string, line_no bigint, line string"


@pytest.mark.parametrize(
    "line, expected",
    [
        # made-up transaction lines for the parser
        ("1;2021-03-01 00:00:01;1046,40; 4513 0000 0000 0001 ;PAYMENT;SUCCESS;P0001", ("1", Decimal("1046.40"), "4513 0000 0000 0001")),
        ("2;2021-03-01 00:00:01;100000,00;4513 0000 0000 0001;PAYMENT;SUCCESS;P0001", "amt out of range"),
        ("3;2021-03-01 00:00:01;10,00;4513 0000 0000 0001;PAYMENT;SUCCESS", "expected 7 fields"),
        ("4;2021-02-30 00:00:01;10,00;4513 0000 0000 0001;PAYMENT;SUCCESS;P0001", "bad trans_date"),
        ("\t5 ;2021-03-01 23:59:59;7;;PAYMENT;SUCCESS;P0001", ("5", Decimal("7.00"), None)),
        ("5;2021-03-01 23:59:59;;4513;PAYMENT;SUCCESS;P0001", "bad amt"),
        (";2021-03-01 00:00:01;10,00;4513;PAYMENT;SUCCESS;P0001", "empty trans_id"),
        ("6;2021-03-01 00:00:01;10,001;4513;PAYMENT;SUCCESS;P0001", "bad amt"),
        ("7;2021-03-01 00:00:01;10,0;4513;PAYMENT;SUCCESS;P00001234", "terminal too long"),
    ],
)
def test_line_parser(spark, line, expected):
    lines = spark.createDataFrame(
        [("in/transactions_01032021.txt", 1, "header"), ("in/transactions_01032021.txt", 2, line),
         ("in/transactions_01032021.txt", 3, "   "), ("in/transactions_01032021.txt.blackup", 2, line)],
        LINE_COLS,
    )
    parsed = transactions.parse_lines(lines).collect()
    assert len(parsed) == 1
    row = parsed[0]
    if isinstance(expected, str):
        assert row["reason"] == expected
    else:
        assert row["reason"] is None
        assert (row["trans_id"], row["amt"], row["card_num"]) == expected


def test_new_transactions_skip_stored_and_repeats(spark):
    lines = spark.createDataFrame(
        [
            ("a/transactions_02032021.txt", 2, "9;2021-03-02 10:00:00;1,00;c;PAYMENT;SUCCESS;T"),
            ("b/transactions_01032021.txt", 2, "9;2021-03-01 10:00:00;2,00;c;PAYMENT;SUCCESS;T"),
            ("b/transactions_01032021.txt", 3, "8;2021-03-01 10:00:00;3,00;c;PAYMENT;SUCCESS;T"),
            ("b/transactions_01032021.txt", 4, "7;2021-03-01 10:00:00;3,00;c;PAYMENT;SUCCESS;T"),
        ],
        LINE_COLS,
    )
    stored = spark.createDataFrame([("7",)], "trans_id string")
    got = {r["trans_id"]: (r["amt"], r["file_name"]) for r in transactions.new_transactions(lines, stored).collect()}
    assert got == {"9": (Decimal("2.00"), "transactions_01032021.txt"), "8": (Decimal("3.00"), "transactions_01032021.txt")}


def test_read_text_lines_numbers_each_file(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    # made-up file contents for the reader
    (folder / "transactions_01032021.txt").write_text("header\n1;a\n2;b\n\n")
    (folder / "transactions_02032021.txt").write_text("header\n3;c\n")
    got = sorted(
        (r["file_path"].rsplit("/", 1)[-1], r["line_no"], r["line"])
        for r in transactions.read_text_lines(spark, str(folder)).collect()
    )
    assert got == [
        ("transactions_01032021.txt", 1, "header"), ("transactions_01032021.txt", 2, "1;a"),
        ("transactions_01032021.txt", 3, "2;b"), ("transactions_01032021.txt", 4, ""),
        ("transactions_02032021.txt", 1, "header"), ("transactions_02032021.txt", 2, "3;c"),
    ]
