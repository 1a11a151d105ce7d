"""The warehouse model derived from one folder of inputs.

:class:`FeedModel` turns the raw inputs into the warehouse's tables: deduplicated transactions, the
four dimension histories, the stored blacklist and the owner chain. Every property is a lazy
DataFrame; nothing is computed until a job acts on it, and Spark reuses identical shuffles when a
table appears several times in one plan.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import ntz
from cardwatch.operators import history as hist
from cardwatch.operators.temporal import owner_intervals
from cardwatch.sources.feeds import ACCOUNTS, CARDS, CLIENTS, Dimension, stage_feed, stage_snapshots
from cardwatch.sources.sheets import TERMINAL_ATTRIBUTES, earliest_entry, stage_terminals, stored_blacklist
from cardwatch.sources.transactions import unique_transactions, unique_transactions_between
from cardwatch.tables import Inputs


def dimension_events(inputs: Inputs, dim: Dimension, upto: date | None = None, before: bool = False) -> DataFrame:
    feed = getattr(inputs, dim.table_name)
    events = stage_feed(feed, dim)
    if upto is not None:
        events = events.where(F.col("batch_date") < F.lit(upto) if before else F.col("batch_date") <= F.lit(upto))
    return events


def dimension_snapshots(inputs: Inputs, dim: Dimension, upto: date | None = None, before: bool = False) -> DataFrame:
    snaps = stage_snapshots(inputs.source_keys, dim)
    if upto is not None:
        cond = F.col("snapshot_date") < F.lit(upto) if before else F.col("snapshot_date") <= F.lit(upto)
        snaps = snaps.where(cond)
    return snaps


def dimension_history(inputs: Inputs, dim: Dimension, upto: date | None = None, tracked=None, before: bool = False) -> DataFrame:
    """History of one source dimension over extracts and snapshots dated up to ``upto``
    (strictly before it when ``before``)."""
    events = dimension_events(inputs, dim, upto, before)
    snaps = dimension_snapshots(inputs, dim, upto, before)
    return hist.build_history(events, dim.key, dim.attributes, snaps, tracked=tracked)


def terminal_events(sheet: DataFrame, upto: date | None = None) -> DataFrame:
    staged = stage_terminals(sheet)
    events = staged.select(
        "terminal_id", *TERMINAL_ATTRIBUTES, F.col("update_dt").alias("start"), F.to_date("update_dt").alias("batch_date")
    )
    if upto is not None:
        events = events.where(F.col("batch_date") <= F.lit(upto))
    return events


def terminal_history(sheet: DataFrame, upto: date | None = None) -> DataFrame:
    """Terminal history from full daily snapshots; terminals are never deleted."""
    return hist.versions(terminal_events(sheet, upto), "terminal_id", TERMINAL_ATTRIBUTES)


class FeedModel:
    """Warehouse tables derived from the inputs in ``folder``, as of ``upto`` (all data if None)."""

    def __init__(self, spark: SparkSession, folder: str, upto: date | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.upto = upto

    @cached_property
    def transactions(self) -> DataFrame:
        return unique_transactions(self.inputs.card_transactions)

    def transactions_between(self, lo, hi) -> DataFrame:
        """Deduplicated transactions with ``lo <= trans_date < hi`` (datetimes), reading whole rows
        only inside that window."""
        return unique_transactions_between(self.inputs.card_transactions, ntz(lo), ntz(hi))

    @cached_property
    def clients(self) -> DataFrame:
        return dimension_history(self.inputs, CLIENTS, self.upto)

    @cached_property
    def accounts(self) -> DataFrame:
        return dimension_history(self.inputs, ACCOUNTS, self.upto)

    @cached_property
    def cards(self) -> DataFrame:
        return dimension_history(self.inputs, CARDS, self.upto)

    @cached_property
    def terminals(self) -> DataFrame:
        return terminal_history(self.inputs.terminal_sheet, self.upto)

    @cached_property
    def blacklist(self) -> DataFrame:
        return stored_blacklist(self.inputs.blacklist_sheet)

    @cached_property
    def blacklist_first(self) -> DataFrame:
        return earliest_entry(self.blacklist)

    @cached_property
    def owners(self) -> DataFrame:
        return owner_intervals(self.cards, self.accounts, self.clients)

    def history(self, table_name: str) -> DataFrame:
        return {
            CLIENTS.table_name: self.clients,
            ACCOUNTS.table_name: self.accounts,
            CARDS.table_name: self.cards,
            "terminal_sheet": self.terminals,
        }[table_name]
