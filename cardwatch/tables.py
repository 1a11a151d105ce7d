"""Access to the input tables of one warehouse feed folder.

The inputs are Parquet tables named after the source they mirror: ``card_transactions`` (loaded
transaction facts), ``txn_file_lines`` (raw lines of new transaction files), ``client_feed``,
``account_feed`` and ``card_feed`` (daily source extracts), ``source_keys`` (key snapshots),
``terminal_sheet`` and ``blacklist_sheet`` (spreadsheet rows) and ``load_meta`` (watermarks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from cardwatch.session import deal_by_size

INPUT_TABLES = (
    "card_transactions",
    "txn_file_lines",
    "client_feed",
    "account_feed",
    "card_feed",
    "source_keys",
    "terminal_sheet",
    "blacklist_sheet",
    "load_meta",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy handles on the input tables of one folder; each table is opened once per instance.

    Shuffles of the session are dealt to as many parts as the tables' size calls for.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}
        self.parts: dict[str, list[Row]] = {}  # what the daily load found in each table, by file or day
        deal_by_size(spark, [f"{folder.rstrip('/')}/{name}.parquet" for name in INPUT_TABLES])

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            if name not in self._opened:
                self._opened[name] = read_table(self.spark, self.folder, name)
            return self._opened[name]
        raise AttributeError(name)
