"""Analysis jobs over one input folder: transaction checks, joins, windows and sketches.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import equals_all, file_date_of, full_name, ntz, strip_ws
from cardwatch.operators import fraud
from cardwatch.operators import history as hist
from cardwatch.operators import sequences as seq
from cardwatch.operators.temporal import card_account_intervals, join_event_time, join_owner_chain, live
from cardwatch.plans.model import FeedModel
from cardwatch.sources.transactions import FACT_COLUMNS

DEFAULT_DAY = date(2024, 3, 15)
DEFAULT_LOOKBACK = timedelta(minutes=20)
DEFAULT_RISK_TS = datetime(2024, 4, 1)
DEFAULT_PAIRS = {"oper_type": "WITHDRAW", "oper_result": "REJECT"}
HEAVY_SHARE = 0.01
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def agg_day_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last transaction time and distinct transactions per calendar day."""
    facts = FeedModel(spark, folder).inputs.card_transactions
    return facts.groupBy(F.to_date("trans_date").alias("trans_day")).agg(
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
        F.count_distinct("trans_id").alias("transactions"),
    )


def filter_day_lookback(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """A day's transactions plus those from ``lookback`` before its first one.

    The day's bounds are scalar subqueries, so the plan stays one distributed query; an empty day
    has NULL bounds and gives no rows.
    """
    start = datetime.combine(day, datetime.min.time())
    txns = FeedModel(spark, folder).transactions_between(start - lookback, start + timedelta(days=1))
    on_day = txns.where(F.to_date("trans_date") == F.lit(day).cast("date"))
    first = on_day.select(F.min("trans_date")).scalar()
    last = on_day.select(F.max("trans_date")).scalar()
    lo = first - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(lookback.total_seconds())))
    return txns.where((F.col("trans_date") >= lo) & (F.col("trans_date") <= last)).select(*FACT_COLUMNS, "file_name")


def filter_expired(spark: SparkSession, folder: str) -> DataFrame:
    """Successful transactions with an owner chain and the expiry state at that moment."""
    m = FeedModel(spark, folder)
    chained = fraud.expiry_flags(join_owner_chain(fraud.successful(m.transactions), m.owners))
    return chained.select("trans_id", "passport_expired", "account_expired")


def join_owner_chain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with the card, account and client versions in force at its time."""
    m = FeedModel(spark, folder)
    return join_owner_chain(m.transactions, m.owners).select(
        "trans_id", "trans_date", "card_num", "account_num", "valid_to", "client_id", "passport_num", "passport_valid_to"
    )


def join_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Each current client with the earliest blacklist entry of its passport (NULL if not listed)."""
    m = FeedModel(spark, folder)
    bl = m.blacklist_first.select(F.col("passport_num").alias("_bp"), "entry_dt")
    current = hist.current_rows(m.clients)
    return current.join(bl, strip_ws(F.col("passport_num")) == F.col("_bp"), "left").select(
        "client_id", "passport_num", "entry_dt"
    )


def filter_equals(spark: SparkSession, folder: str, pairs: dict | None = None) -> DataFrame:
    """Stored transactions whose columns equal the given values; a NULL equals nothing, no pairs give all rows."""
    return FeedModel(spark, folder).inputs.card_transactions.where(equals_all(**(DEFAULT_PAIRS if pairs is None else pairs)))


def cards_at_risk(spark: SparkSession, folder: str, ts: datetime = DEFAULT_RISK_TS) -> DataFrame:
    """Live cards on which a successful payment at ``ts`` would be reported for its owner's documents.

    Warns owners or blocks cards before a hit occurs; the flags tell which document is at fault.
    """
    m = FeedModel(spark, folder)
    at = ntz(ts)
    owners = m.owners.where((F.col("own_from") <= at) & (at <= F.col("own_to")))
    bl = m.blacklist_first.select(F.col("passport_num").alias("_bp"), "entry_dt")
    looked = owners.join(bl, strip_ws(F.col("passport_num")) == F.col("_bp"), "left")

    def reached(day: str) -> F.Column:
        return F.coalesce(F.col(day).cast("timestamp_ntz") <= at, F.lit(False))

    flagged = looked.select(
        "card_num",
        "account_num",
        "client_id",
        F.col("passport_num").alias("passport"),
        full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"),
        "phone",
        reached("passport_valid_to").alias("passport_expired"),
        reached("entry_dt").alias("blacklisted"),
        reached("valid_to").alias("account_expired"),
    )
    return flagged.where(F.col("passport_expired") | F.col("blacklisted") | F.col("account_expired"))


def join_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its terminal's version valid at the transaction time."""
    m = FeedModel(spark, folder)
    joined = join_event_time(
        m.transactions, m.terminals, F.col("terminal"), "terminal_id", "trans_date", ["terminal_city", "terminal_type"]
    )
    return joined.select("trans_id", "trans_date", "terminal", "terminal_city", "terminal_type")


def join_snapshot(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Accounts joined to the client version in force at midnight of ``day`` (any flag)."""
    m = FeedModel(spark, folder)
    ts = datetime.combine(day, datetime.min.time())
    accounts = hist.snapshot_at(m.accounts, ts).select("account_num", strip_ws(F.col("client")).alias("_client"))
    clients = hist.snapshot_at(m.clients, ts)
    return accounts.join(clients, F.col("_client") == F.col("client_id")).select(
        "account_num",
        "client_id",
        "passport_num",
        full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"),
        "phone",
    )


def join_time_band(spark: SparkSession, folder: str) -> DataFrame:
    """For each successful card transaction, its card's successful transactions in the hour up to it."""
    txns = FeedModel(spark, folder).transactions
    s = fraud.successful(txns).where(F.col("card_num").isNotNull()).withColumn("_card", strip_ws(F.col("card_num")))
    b = seq.with_lookback(s, "_card", "trans_date", fraud.CITY_LOOKBACK_SECONDS, fraud.CITY_BUCKET_SECONDS)
    found = seq.band(b.select("_card", seq.BUCKET, seq.SECS, seq.OWN, "trans_id", "trans_date"), "_card", "trans_date", fraud.CITY_LOOKBACK_SECONDS)
    return found.where(F.col(seq.OWN)).select("trans_id", "band_rows", F.col("band_first").alias("band_first_dt"))


def city_count_per_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities a card touched in the hour up to each successful transaction."""
    m = FeedModel(spark, folder)
    return fraud.city_window(m.transactions, m.terminals, exact_count=True).select("trans_id", "cities")


def window_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Results, amounts and time of the three transactions before each one on the same account.

    Exact over the whole history, however far back the earlier rows lie; balanced per account and
    day (see :func:`cardwatch.operators.sequences.exact_lags`).
    """
    m = FeedModel(spark, folder)
    p = fraud.placed(m.transactions, m.cards)
    lags = seq.exact_lags(
        p,
        "account_num",
        ["trans_date", "trans_id"],
        {"prev_result": F.col("oper_result"), "prev_amt": F.col("amt"), "prev_dt": F.col("trans_date")},
        3,
        F.to_date("trans_date"),
    )
    return lags.select(
        "trans_id",
        "account_num",
        "prev_result_1",
        "prev_amt_1",
        "prev_result_2",
        "prev_amt_2",
        "prev_result_3",
        "prev_amt_3",
        F.col("prev_dt_3"),
    )


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """trans_ids stored more than once, with copy and file counts and whether the copies differ."""
    facts = FeedModel(spark, folder).inputs.card_transactions
    sig = F.struct(*FACT_COLUMNS[1:])
    return (
        facts.groupBy("trans_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min(sig).alias("_lo"),
            F.max(sig).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("trans_id", "copies", "files", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"))
    )


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose earliest file is dated after the day they happened."""
    m = FeedModel(spark, folder)
    t = m.transactions.withColumn("file_date", file_date_of(F.col("file_name")))
    return t.where(F.col("file_date") > F.to_date("trans_date")).select(
        "trans_id",
        "trans_date",
        "file_date",
        F.datediff("file_date", F.to_date("trans_date")).alias("days_late"),
    )


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without a live card, account and client at their own time, with the first
    missing link. All three lookups join on the card, so the facts are shuffled once."""
    m = FeedModel(spark, folder)
    card_only = live(m.cards).select("card_num", "effective_from", "effective_to").withColumnsRenamed(
        {"effective_from": "own_from", "effective_to": "own_to"}
    )
    with_acc = card_account_intervals(m.cards, m.accounts).select("card_num", "own_from", "own_to")
    full = m.owners.select("card_num", "own_from", "own_to")
    flags = m.transactions.select("trans_id", "trans_date", "card_num")
    for name, table in (("_c", card_only), ("_a", with_acc), ("_o", full)):
        # The pieces of a card don't overlap, so a transaction meets one at most.
        flags = join_owner_chain(flags, table.withColumn(name, F.lit(True)), "left")
    missing = (
        F.when(F.col("_c").isNull(), F.lit("card")).when(F.col("_a").isNull(), F.lit("account")).otherwise(F.lit("client"))
    )
    return flags.where(F.col("_o").isNull()).select("trans_id", "trans_date", missing.alias("missing"))


def blacklist_unknown_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Stored blacklist passports that belong to no client at any time."""
    m = FeedModel(spark, folder)
    known = m.clients.select(strip_ws(F.col("passport_num")).alias("passport_num")).where(F.col("passport_num").isNotNull())
    return (
        m.blacklist.join(known, "passport_num", "left_anti")
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("first_entry_dt"))
    )


def approx_distinct_cards_daily(spark: SparkSession, folder: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active cards per day (HyperLogLog++, combined map-side)."""
    facts = FeedModel(spark, folder).inputs.card_transactions
    return facts.groupBy(F.to_date("trans_date").alias("trans_day")).agg(
        F.approx_count_distinct("card_num", rsd).cast("double").alias("cards_estimate")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of amounts per operation type and result."""
    t = FeedModel(spark, folder).transactions.where(F.col("amt").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.95], accuracy)
    return t.groupBy("oper_type", "oper_result").agg(q.alias("_q")).select(
        "oper_type", "oper_result", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def approx_heavy_cards(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Cards carrying at least ``share`` of all card rows.

    Per-card counts combine map-side into one small row per card and partition, so they are exact
    at the cost of a sketch; the total is a scalar subquery.
    """
    facts = FeedModel(spark, folder).inputs.card_transactions.where(F.col("card_num").isNotNull())
    total = facts.select(F.count(F.lit(1))).scalar()
    counts = facts.groupBy("card_num").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select("card_num", F.col("n").cast("double").alias("count_estimate"))


# SQL (DuckDB, input tables registered as views under their names) stating what some of
# these jobs return; the tests compare the jobs with them.

DAY_BOUNDS_SQL = """
SELECT CAST(trans_date AS DATE) AS trans_day, min(trans_date) AS first_dt, max(trans_date) AS last_dt,
       count(DISTINCT trans_id) AS transactions
FROM card_transactions GROUP BY 1
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT trans_id, count(*) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT (trans_date, card_num, amt, oper_type, oper_result, terminal)) > 1 AS differing
FROM card_transactions GROUP BY trans_id HAVING count(*) > 1
"""

EARLIEST_COPY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_date NULLS FIRST, file_name) AS rn
  FROM (SELECT *, CAST(try_strptime(regexp_extract(file_name, '_(\\d{8})\\.[^./]+$', 1), '%d%m%Y') AS DATE) AS file_date
        FROM card_transactions))
WHERE rn = 1
"""

LATE_TRANSACTIONS_SQL = f"""
WITH f AS ({EARLIEST_COPY_SQL})
SELECT trans_id, trans_date, file_date, CAST(file_date - CAST(trans_date AS DATE) AS INTEGER) AS days_late
FROM f WHERE file_date > CAST(trans_date AS DATE)
"""

DAY_LOOKBACK_SQL = f"""
WITH f AS ({EARLIEST_COPY_SQL}),
d AS (SELECT min(trans_date) AS lo, max(trans_date) AS hi FROM f WHERE CAST(trans_date AS DATE) = DATE '2024-03-15')
SELECT trans_id, trans_date, card_num, amt, oper_type, oper_result, terminal, file_name
FROM f, d WHERE trans_date >= lo - INTERVAL 20 MINUTE AND trans_date <= hi
"""

HEAVY_CARDS_SQL = """
SELECT card_num, CAST(count(*) AS DOUBLE) AS count_estimate FROM card_transactions
WHERE card_num IS NOT NULL GROUP BY card_num
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_transactions WHERE card_num IS NOT NULL)
"""

REJECTED_WITHDRAWALS_SQL = "SELECT * FROM card_transactions WHERE oper_type = 'WITHDRAW' AND oper_result = 'REJECT'"
