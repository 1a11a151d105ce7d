"""The four fraud rules and the report they feed.

Every rule reports successful transactions as ``(event_dt, passport, fio, phone, event_type,
report_dt)``:

1. the owner's passport was expired (from 00:00 of its ``passport_valid_to``) or blacklisted
   (blacklist entry dated on or before the transaction);
2. the account was expired, or the passport was;
3. the card's successful transactions within the hour up to and including this one were made in
   more than one city (each city taken from the terminal version valid at its transaction);
4. on one account, three rejected transactions in a row and then this success, with strictly
   falling amounts, the success less than twenty minutes after the first of the four.

Owners are the live card, account and client versions valid at the transaction's own time. Rules
3 and 4 read a lookback before the first reported date (one hour, twenty minutes) so runs that
cross midnight are found, but only hits on the requested dates are reported.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import full_name, ntz, strip_ws
from cardwatch.operators import sequences as seq
from cardwatch.operators.temporal import join_event_time, join_owner_chain, live

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
SUCCESS = "SUCCESS"
REJECT = "REJECT"
CITY_LOOKBACK_SECONDS = 3600
PROBE_WINDOW_SECONDS = 1200
# Time buckets that partition the per-card and per-account windows (see operators.sequences).
CITY_BUCKET_SECONDS = 6 * 3600
PROBE_BUCKET_SECONDS = 6 * 3600


def in_dates(ts: F.Column, dates: tuple[date, date] | None, lookback_seconds: int = 0) -> F.Column:
    """``ts`` within ``[first date 00:00 - lookback, last date + 1 day)``; always true for ``None``."""
    if dates is None:
        return F.lit(True)
    lo = datetime.combine(dates[0], datetime.min.time()) - timedelta(seconds=lookback_seconds)
    hi = datetime.combine(dates[1], datetime.min.time()) + timedelta(days=1)
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def project_report(hits: DataFrame, event_type: str | F.Column, report_dt: datetime) -> DataFrame:
    """Report rows from hits that carry ``trans_date`` and the client's columns."""
    return hits.select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"),
        F.col("phone"),
        F.lit(event_type).alias("event_type"),
        ntz(report_dt).alias("report_dt"),
    )


def successful(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("oper_result") == SUCCESS)


def expiry_flags(chained: DataFrame) -> DataFrame:
    """``passport_expired`` and ``account_expired`` at the transaction (a date counts as its
    midnight; a NULL date never matches)."""
    return chained.withColumn(
        "passport_expired", F.coalesce(F.col("passport_valid_to").cast("timestamp_ntz") <= F.col("trans_date"), F.lit(False))
    ).withColumn("account_expired", F.coalesce(F.col("valid_to").cast("timestamp_ntz") <= F.col("trans_date"), F.lit(False)))


def checked_documents(txns: DataFrame, owners: DataFrame, blacklist_first: DataFrame, dates=None) -> DataFrame:
    """Hits of rules 1 and 2, whose number is ``rule``, from one pass over the transactions and their owners.

    ``passport_expired``, ``account_expired`` and ``blacklisted`` tell why. ``blacklist_first`` holds one row
    per passport with its earliest entry date.
    """
    return _owned_hits(successful(txns).where(in_dates(F.col("trans_date"), dates)), owners, blacklist_first)


def checked_owners(txns: DataFrame, owners: DataFrame, blacklist_first: DataFrame, terminals: DataFrame, dates=None) -> DataFrame:
    """Hits of rules 1 to 3: as :func:`checked_documents`, with ``touched``, the cities of the hour before, for rule 3.

    The three share one pass over the transactions and one join to their owners.
    """
    return _owned_hits(city_window(txns, terminals, exact_count=False, dates=dates), owners, blacklist_first, F.when(F.col("hop"), F.lit("3")))


def _owned_hits(s: DataFrame, owners: DataFrame, blacklist_first: DataFrame, *more: F.Column) -> DataFrame:
    chained = expiry_flags(join_owner_chain(s, owners))
    bl = blacklist_first.select(F.col("passport_num").alias("_bp"), F.col("entry_dt").alias("_bl_entry"))
    looked = chained.join(bl, strip_ws(F.col("passport_num")) == F.col("_bp"), "left")
    listed = F.coalesce(F.col("_bl_entry").cast("timestamp_ntz") <= F.col("trans_date"), F.lit(False))
    rules = F.array(
        F.when(F.col("passport_expired") | listed, F.lit("1")), F.when(F.col("account_expired") | F.col("passport_expired"), F.lit("2")), *more
    )
    return looked.withColumn("blacklisted", listed).withColumn("rule", F.explode(F.array_compact(rules)))


def document_hits(
    txns: DataFrame, owners: DataFrame, blacklist_first: DataFrame, report_dt: datetime, dates=None
) -> DataFrame:
    """Rules 1 and 2 together."""
    return project_report(checked_documents(txns, owners, blacklist_first, dates), F.col("rule"), report_dt)


def passport_hits(
    txns: DataFrame, owners: DataFrame, blacklist_first: DataFrame, report_dt: datetime, dates=None
) -> DataFrame:
    """Rule 1 alone."""
    return document_hits(txns, owners, blacklist_first, report_dt, dates).where(F.col("event_type") == "1")


def account_hits(txns: DataFrame, owners: DataFrame, report_dt: datetime, dates=None) -> DataFrame:
    """Rule 2 alone, which needs no blacklist."""
    s = successful(txns).where(in_dates(F.col("trans_date"), dates))
    chained = expiry_flags(join_owner_chain(s, owners))
    return project_report(chained.where(F.col("account_expired") | F.col("passport_expired")), "2", report_dt)


def with_city(txns: DataFrame, terminals: DataFrame) -> DataFrame:
    """Successful card transactions with the city of their terminal's version at that time."""
    s = successful(txns).where(F.col("card_num").isNotNull())
    return join_event_time(s, terminals, F.col("terminal"), "terminal_id", "trans_date", ["terminal_city"], how="left")


def city_window(txns: DataFrame, terminals: DataFrame, exact_count: bool, dates=None) -> DataFrame:
    """Per successful card transaction, the cities its card touched in ``[t - 1 h, t]``.

    With ``exact_count`` adds ``cities`` (distinct non-NULL cities); otherwise ``hop`` (more than
    one) and ``touched``, the cities themselves, which costs nothing where it isn't used.
    """
    s = with_city(txns.where(in_dates(F.col("trans_date"), dates, CITY_LOOKBACK_SECONDS)), terminals)
    s = s.withColumn("_card", strip_ws(F.col("card_num")))
    b = seq.with_lookback(s, "_card", "trans_date", CITY_LOOKBACK_SECONDS, CITY_BUCKET_SECONDS)
    b = seq.with_values(b, "_card", "terminal_city", CITY_LOOKBACK_SECONDS, "touched")
    if exact_count:
        b = b.withColumn("cities", F.size("touched").cast("bigint")).drop("touched")
    else:
        b = seq.with_several(b, "_card", "terminal_city", CITY_LOOKBACK_SECONDS, "hop")
    out = b.where(F.col(seq.OWN) & in_dates(F.col("trans_date"), dates))
    return out.drop(seq.OWN, seq.BUCKET, seq.SECS, "_card")


def city_hops(txns: DataFrame, terminals: DataFrame, dates=None) -> DataFrame:
    """Transactions that meet rule 3, whoever owns the card."""
    w = city_window(txns, terminals, exact_count=False, dates=dates)
    return w.where("hop").drop("hop", "terminal_city")


def city_hop_hits(txns: DataFrame, terminals: DataFrame, owners: DataFrame, report_dt: datetime, dates=None) -> DataFrame:
    """Rule 3: hits without an owner chain at their time are dropped."""
    return project_report(join_owner_chain(city_hops(txns, terminals, dates), owners), "3", report_dt)


def placed(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions of any result with the account of their card's live version at that time."""
    return join_event_time(
        txns, live(cards), strip_ws(F.col("card_num")), "card_num", "trans_date", ["account_num"]
    )


def probing_candidates(txns: DataFrame, cards: DataFrame, dates=None) -> DataFrame:
    """Per placed transaction: the three before it on the account (within the window margin)."""
    return with_attempts_before(placed(txns.where(in_dates(F.col("trans_date"), dates, PROBE_WINDOW_SECONDS)), cards), dates)


def with_attempts_before(p: DataFrame, dates=None) -> DataFrame:
    """The results, amounts and ids of the three transactions before each one of the same ``account_num``."""
    b = seq.with_lookback(p, "account_num", "trans_date", PROBE_WINDOW_SECONDS, PROBE_BUCKET_SECONDS)
    w = seq.ordered_window("account_num", ["trans_date", "trans_id"])
    for k in (1, 2, 3):
        b = b.withColumn(f"r{k}", F.lag("oper_result", k).over(w)).withColumn(f"a{k}", F.lag("amt", k).over(w))
        b = b.withColumn(f"id{k}", F.lag("trans_id", k).over(w))
    b = b.withColumn("first_dt", F.lag("trans_date", 3).over(w))
    return b.where(F.col(seq.OWN) & in_dates(F.col("trans_date"), dates)).drop(seq.OWN, seq.BUCKET, seq.SECS)


def probing_condition() -> F.Column:
    falling = (F.col("a3") > F.col("a2")) & (F.col("a2") > F.col("a1")) & (F.col("a1") > F.col("amt"))
    rejects = (F.col("r1") == REJECT) & (F.col("r2") == REJECT) & (F.col("r3") == REJECT)
    quick = F.col("trans_date") < F.col("first_dt") + F.expr("INTERVAL 20 MINUTES")
    return F.coalesce((F.col("oper_result") == SUCCESS) & rejects & falling & quick, F.lit(False))


def owned_probes(txns: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, dates=None) -> DataFrame:
    """Transactions that meet rule 4 with their client: that of the account's live version, and its own live
    version, at the success. One without them has NULL client columns."""
    hits = probing_candidates(txns, cards, dates).where(probing_condition()).select("trans_id", "trans_date", "amt", "account_num")
    with_acc = join_event_time(
        hits, live(accounts), F.col("account_num"), "account_num", "trans_date", ["client"], how="left"
    )
    return join_event_time(
        with_acc,
        live(clients),
        strip_ws(F.col("client")),
        "client_id",
        "trans_date",
        ["client_id", "passport_num", "last_name", "first_name", "patronymic", "phone"],
        how="left",
    )


def probing_hits(
    txns: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, report_dt: datetime, dates=None
) -> DataFrame:
    """Rule 4: a hit without a client is reported too."""
    return project_report(owned_probes(txns, cards, accounts, clients, dates), "4", report_dt)


def hit_evidence(
    txns: DataFrame, owners: DataFrame, blacklist_first: DataFrame, terminals: DataFrame, cards: DataFrame, dates=None
) -> DataFrame:
    """``trans_id, event_type``, the transaction and ``evidence``: what made each rule report it.

    Rules 1 and 2 name the documents that were invalid, rule 3 the cities within the hour, rule 4 the ids of the
    three rejected attempts, earliest first.
    """
    own = ["trans_date", "card_num", "amt", "terminal"]

    def shown(hits: DataFrame, rule: F.Column, evidence: F.Column) -> DataFrame:
        return hits.select("trans_id", rule.alias("event_type"), *own, evidence.alias("evidence"))

    def named(*flags: str) -> F.Column:
        return F.array_compact(F.array(*[F.when(F.col(flag), F.lit(flag)) for flag in flags]))

    owned = checked_owners(txns, owners, blacklist_first, terminals, dates)
    why = F.when(F.col("rule") == "1", named("blacklisted", "passport_expired"))
    why = why.when(F.col("rule") == "2", named("account_expired", "passport_expired")).otherwise(F.col("touched"))
    probes = probing_candidates(txns, cards, dates).where(probing_condition())
    found = shown(owned, F.col("rule"), why)
    return found.unionByName(shown(probes, F.lit("4"), F.array("id3", "id2", "id1")))


def report(
    txns: DataFrame,
    owners: DataFrame,
    blacklist_first: DataFrame,
    terminals: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    report_dt: datetime,
    dates=None,
    rules=(1, 2, 3, 4),
) -> DataFrame:
    """The chosen rules' hits on ``dates`` (all dates for ``None``), one row per hit and rule."""
    parts = []
    if {1, 2, 3} <= {*rules}:
        parts.append(project_report(checked_owners(txns, owners, blacklist_first, terminals, dates), F.col("rule"), report_dt))
    elif 1 in rules and 2 in rules:
        parts.append(document_hits(txns, owners, blacklist_first, report_dt, dates))
    elif 1 in rules:
        parts.append(passport_hits(txns, owners, blacklist_first, report_dt, dates))
    elif 2 in rules:
        parts.append(account_hits(txns, owners, report_dt, dates))
    if 3 in rules and not {1, 2} <= {*rules}:
        parts.append(city_hop_hits(txns, terminals, owners, report_dt, dates))
    if 4 in rules:
        parts.append(probing_hits(txns, cards, accounts, clients, report_dt, dates))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
