"""Plain-Python simulations of the rules, processing rows one key or transaction at a time.

They process rows one key (or one transaction) at a time, in date order, with no Spark; the
tests compare the Spark jobs with them on small tables.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

START = datetime(1900, 1, 1)
OPEN = datetime(9999, 12, 31)
SECOND = timedelta(seconds=1)


def strip(s):
    return None if s is None else s.strip(" \t\r\n\x0b\x0c")


def midnight(d: date) -> datetime:
    return datetime(d.year, d.month, d.day)


def history(rows, snapshots, key, attrs, tracked=None, upto=None):
    """rows: dicts with key, attrs, update_dt, batch_date (key already trimmed)."""
    tracked = tracked or attrs
    by_key = defaultdict(list)
    for r in rows:
        if r[key] is None or r[key] == "":
            continue
        if upto is not None and r["batch_date"] > upto:
            continue
        by_key[r[key]].append(r)
    snaps = defaultdict(set)
    for s in snapshots:
        if upto is not None and s["snapshot_date"] > upto:
            continue
        snaps[s["snapshot_date"]].add(s[key])
    snap_dates = sorted(snaps)
    out = []
    for k, krows in by_key.items():
        first_batch = min(r["batch_date"] for r in krows)
        last_tomb = None
        dels = []
        for d in snap_dates:
            if d < first_batch or k in snaps[d]:
                continue
            known = [r for r in krows if r["batch_date"] <= d]
            latest = max(r["update_dt"] or START for r in known)
            if last_tomb is None or latest >= last_tomb:
                c = max(midnight(d), latest + SECOND)
                dels.append(c)
                last_tomb = c
        # events: (start, is_feed, batch_date, attrs tuple)
        best = {}
        for r in krows:
            st = r["update_dt"] or START
            cand = (True, r["batch_date"], tuple(r[a] for a in attrs))
            if st not in best or _gt(cand, best[st]):
                best[st] = cand
        for c in dels:
            if c not in best:
                best[c] = (False, None, None)
        seq = sorted(best.items())
        kept = []
        for st, (is_feed, _, vals) in seq:
            flag = "N" if is_feed else "Y"
            if kept:
                pst, pflag, pvals = kept[-1]
                if flag == "Y":
                    if pflag == "Y":
                        continue
                    vals = pvals
                else:
                    if pflag == "N" and _tracked(vals, attrs, tracked) == _tracked(pvals, attrs, tracked):
                        continue
            elif flag == "Y":
                vals = tuple(None for _ in attrs)
            kept.append((st, flag, vals))
        for i, (st, flag, vals) in enumerate(kept):
            end = kept[i + 1][0] - SECOND if i + 1 < len(kept) else OPEN
            rec = {key: k, **dict(zip(attrs, vals)), "effective_from": st, "effective_to": end, "deleted_flg": flag}
            out.append(rec)
    return out


def _tracked(vals, attrs, tracked):
    return tuple(v for a, v in zip(attrs, vals) if a in tracked)


def _gt(a, b):
    """Feed beats deletion, later batch beats earlier, then attributes (NULL smallest)."""
    if a[0] != b[0]:
        return a[0] > b[0]
    if a[1] != b[1]:
        return a[1] > b[1]
    return _key(a[2]) > _key(b[2])


def _key(vals):
    return tuple((v is not None, v) for v in vals)


def valid(h, ts):
    return h["effective_from"] <= ts <= h["effective_to"]


def live_at(hist_by_key, k, ts):
    for h in hist_by_key.get(k, []):
        if h["deleted_flg"] == "N" and valid(h, ts):
            return h
    return None


def index(hist, key):
    out = defaultdict(list)
    for h in hist:
        out[h[key]].append(h)
    return out


def file_date(name):
    import re

    m = re.search(r"_(\d{8})\.[^./]+$", name or "")
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%d%m%Y").date()
    except ValueError:
        return None


def unique_transactions(facts):
    best = {}
    for r in facts:
        k = (file_date(r["file_name"]) or date.min, r["file_name"])
        if r["trans_id"] not in best or k < best[r["trans_id"]][0]:
            best[r["trans_id"]] = (k, r)
    return [v[1] for v in best.values()]


def fio(c):
    parts = [c["last_name"], c["first_name"], c["patronymic"]]
    return None if any(p is None for p in parts) else " ".join(parts)


def owner(cards, accounts, clients, t):
    if t["card_num"] is None:
        return None
    c = live_at(cards, strip(t["card_num"]), t["trans_date"])
    if c is None:
        return None
    a = live_at(accounts, c["account_num"], t["trans_date"])
    if a is None:
        return None
    cl = live_at(clients, strip(a["client"]), t["trans_date"])
    if cl is None:
        return None
    return c, a, cl


def report_row(t, cl, event_type, report_dt):
    return (
        t["trans_date"],
        cl["passport_num"] if cl else None,
        fio(cl) if cl else None,
        cl["phone"] if cl else None,
        event_type,
        report_dt,
    )


def rules(txns, cards, accounts, clients, terminals, blacklist, report_dt, show=None):
    """All four rules over all dates: a list of report tuples, or of what ``show`` makes of each hit and its evidence."""
    out = []
    show = show or (lambda t, cl, rule, why: report_row(t, cl, rule, report_dt))
    first_entry = {}
    for p, e in blacklist:
        first_entry[p] = min(e, first_entry.get(p, e))
    for t in txns:
        if t["oper_result"] != "SUCCESS":
            continue
        o = owner(cards, accounts, clients, t)
        if o is None:
            continue
        c, a, cl = o
        ts = t["trans_date"]
        pexp = cl["passport_valid_to"] is not None and midnight(cl["passport_valid_to"]) <= ts
        aexp = a["valid_to"] is not None and midnight(a["valid_to"]) <= ts
        e = first_entry.get(strip(cl["passport_num"]))
        listed = e is not None and midnight(e) <= ts
        if pexp or listed:
            out.append(show(t, cl, "1", ["blacklisted"] * listed + ["passport_expired"] * pexp))
        if aexp or pexp:
            out.append(show(t, cl, "2", ["account_expired"] * aexp + ["passport_expired"] * pexp))
    # rule 3
    by_card = defaultdict(list)
    for t in txns:
        if t["oper_result"] == "SUCCESS" and t["card_num"] is not None:
            term = live_at(terminals, t["terminal"], t["trans_date"]) if t["terminal"] else None
            by_card[strip(t["card_num"])].append((t, term["terminal_city"] if term else None))
    for rows in by_card.values():
        for t, _ in rows:
            cities = {c for u, c in rows if c is not None and timedelta(0) <= t["trans_date"] - u["trans_date"] <= timedelta(hours=1)}
            if len(cities) > 1:
                o = owner(cards, accounts, clients, t)
                if o is not None:
                    out.append(show(t, o[2], "3", sorted(cities)))
    # rule 4
    by_acc = defaultdict(list)
    for t in txns:
        if t["card_num"] is None:
            continue
        c = live_at(cards, strip(t["card_num"]), t["trans_date"])
        if c is not None:
            by_acc[c["account_num"]].append(t)
    for acc, rows in by_acc.items():
        rows.sort(key=lambda r: (r["trans_date"], r["trans_id"]))
        for i in range(3, len(rows)):
            p3, p2, p1, t = rows[i - 3], rows[i - 2], rows[i - 1], rows[i]
            if t["oper_result"] != "SUCCESS" or any(p["oper_result"] != "REJECT" for p in (p1, p2, p3)):
                continue
            amts = [p3["amt"], p2["amt"], p1["amt"], t["amt"]]
            if any(x is None for x in amts) or not (amts[0] > amts[1] > amts[2] > amts[3]):
                continue
            if not t["trans_date"] < p3["trans_date"] + timedelta(minutes=20):
                continue
            a = live_at(accounts, acc, t["trans_date"])
            cl = live_at(clients, strip(a["client"]), t["trans_date"]) if a else None
            out.append(show(t, cl, "4", [p["trans_id"] for p in (p3, p2, p1)]))
    return out


def original_hits(txns, cards, accounts, clients, terminals, blacklist):
    """``(trans_id, rule)`` when any client version, any live account version and a live card version may match."""
    listed = defaultdict(list)
    for p, e in blacklist:
        listed[p].append(e)
    combos = defaultdict(list)
    for number, versions in cards.items():
        for c in versions:
            for a in accounts.get(c["account_num"], []):
                if c["deleted_flg"] == a["deleted_flg"] == "N":
                    combos[number] += [(c, a, cl) for cl in clients.get(strip(a["client"]), [])]
    out, by_card = set(), defaultdict(list)
    for t in txns:
        if t["oper_result"] == "SUCCESS" and t["card_num"] is not None:
            term = live_at(terminals, t["terminal"], t["trans_date"]) if t["terminal"] else None
            by_card[strip(t["card_num"])].append((t, term["terminal_city"] if term else None))
    for number, rows in by_card.items():
        for t, _ in rows:
            ts = t["trans_date"]
            over = lambda d: d is not None and midnight(d) <= ts
            cities = {c for u, c in rows if c is not None and timedelta(0) <= ts - u["trans_date"] <= timedelta(hours=1)}
            for c, a, cl in combos[number]:
                expired = over(cl["passport_valid_to"])
                if expired or any(over(e) for e in listed[strip(cl["passport_num"])]):
                    out.add((t["trans_id"], "1"))
                if valid(c, ts) and (expired or over(a["valid_to"])):
                    out.add((t["trans_id"], "2"))
                if valid(c, ts) and len(cities) > 1:
                    out.add((t["trans_id"], "3"))
    for day in {t["trans_date"].date() for t in txns}:
        by_account = defaultdict(list)
        for t in txns:
            if midnight(day) - timedelta(minutes=20) <= t["trans_date"] < midnight(day) + timedelta(days=1):
                at = [c for c in cards.get(strip(t["card_num"]), []) if valid(c, midnight(day))]
                if at:
                    by_account[at[0]["account_num"]].append(t)
        for rows in by_account.values():
            rows.sort(key=lambda r: (r["trans_date"], r["trans_id"]))
            for *three, t in zip(rows, rows[1:], rows[2:], rows[3:]):
                amounts = [r["amt"] for r in (*three, t)]
                falling = None not in amounts and all(a > b for a, b in zip(amounts, amounts[1:]))
                rejected = all(r["oper_result"] == "REJECT" for r in three) and t["oper_result"] == "SUCCESS"
                if falling and rejected and t["trans_date"].date() == day and t["trans_date"] < three[0]["trans_date"] + timedelta(minutes=20):
                    out.add((t["trans_id"], "4"))
    return out
