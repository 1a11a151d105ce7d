"""Joins of events to the dimension version valid at the event's own time.

A version is valid on the closed interval ``[effective_from, effective_to]``; versions of a key do
not overlap, so an event meets at most one. The joins are equi-joins on the key with the interval
as a residual predicate: Spark hashes or sorts on the key, and adaptive execution broadcasts the
history when its measured size is small and splits skewed keys of the event side otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import strip_ws


def live(history: DataFrame) -> DataFrame:
    return history.where(F.col("deleted_flg") == "N")


def join_event_time(
    facts: DataFrame,
    history: DataFrame,
    fact_key: Column,
    key: str,
    ts: str,
    columns: list[str],
    how: str = "inner",
    prefix: str = "",
) -> DataFrame:
    """Joins each fact row to the history version of ``fact_key`` valid at ``facts[ts]``.

    ``columns`` are taken from the history (renamed with ``prefix``).
    """
    h = history.select(
        F.col(key).alias("_hk"),
        F.col("effective_from").alias("_hf"),
        F.col("effective_to").alias("_ht"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = (fact_key == F.col("_hk")) & (F.col("_hf") <= F.col(ts)) & (F.col(ts) <= F.col("_ht"))
    return facts.join(h, cond, how).drop("_hk", "_hf", "_ht")


def owner_intervals(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """The live owner chain of every card as disjoint time pieces.

    Each row says that from ``own_from`` to ``own_to`` (inclusive) card ``card_num`` belonged to a
    live version of its account, whose client had a live version. Intersecting the intervals on the
    dimension side means facts are joined once, on the card, instead of once per dimension.
    """
    c = live(cards).select(
        "card_num", F.col("account_num").alias("_acc"), F.col("effective_from").alias("_cf"), F.col("effective_to").alias("_ct")
    )
    a = live(accounts).select(
        F.col("account_num").alias("_acc2"),
        "valid_to",
        strip_ws(F.col("client")).alias("_client"),
        F.col("effective_from").alias("_af"),
        F.col("effective_to").alias("_at"),
    )
    ca = c.join(a, (F.col("_acc") == F.col("_acc2")) & (F.col("_af") <= F.col("_ct")) & (F.col("_cf") <= F.col("_at")))
    ca = ca.select(
        "card_num",
        F.col("_acc").alias("account_num"),
        "valid_to",
        "_client",
        F.greatest("_cf", "_af").alias("_f"),
        F.least("_ct", "_at").alias("_t"),
    )
    cl = live(clients).select(
        F.col("client_id"),
        "last_name",
        "first_name",
        "patronymic",
        "passport_num",
        "passport_valid_to",
        "phone",
        F.col("effective_from").alias("_lf"),
        F.col("effective_to").alias("_lt"),
    )
    cac = ca.join(
        cl, (F.col("_client") == F.col("client_id")) & (F.col("_lf") <= F.col("_t")) & (F.col("_f") <= F.col("_lt"))
    )
    return cac.select(
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        "last_name",
        "first_name",
        "patronymic",
        "passport_num",
        "passport_valid_to",
        "phone",
        F.greatest("_f", "_lf").alias("own_from"),
        F.least("_t", "_lt").alias("own_to"),
    )


def card_account_intervals(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pieces in which a card belonged to a live version of its account (no client condition)."""
    c = live(cards).select(
        "card_num", F.col("account_num").alias("_acc"), F.col("effective_from").alias("_cf"), F.col("effective_to").alias("_ct")
    )
    a = live(accounts).select(
        F.col("account_num").alias("_acc2"), F.col("effective_from").alias("_af"), F.col("effective_to").alias("_at")
    )
    ca = c.join(a, (F.col("_acc") == F.col("_acc2")) & (F.col("_af") <= F.col("_ct")) & (F.col("_cf") <= F.col("_at")))
    return ca.select(
        "card_num",
        F.col("_acc").alias("account_num"),
        F.greatest("_cf", "_af").alias("own_from"),
        F.least("_ct", "_at").alias("own_to"),
    )


def join_owner_chain(facts: DataFrame, owners: DataFrame, how: str = "inner") -> DataFrame:
    """Attaches the owner chain valid at ``trans_date`` (one join, on the trimmed card number)."""
    o = owners.withColumnRenamed("card_num", "_oc")
    cond = (
        (strip_ws(F.col("card_num")) == F.col("_oc"))
        & (F.col("own_from") <= F.col("trans_date"))
        & (F.col("trans_date") <= F.col("own_to"))
    )
    return facts.join(o, cond, how).drop("_oc", "own_from", "own_to")
