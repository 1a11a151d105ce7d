"""cardwatch: a Spark-native card-fraud warehouse.

The package loads dated transaction files, terminal and blacklist spreadsheets and incremental
source-table extracts, keeps type-2 history of the card, account, client and terminal dimensions
with soft deletes, and reports four kinds of suspicious card transaction.

Layout:

- ``functions``  column expressions shared by every job (text cleaning, file dates, time maths)
- ``sources``    readers and stagers for the daily inputs
- ``operators``  DataFrame -> DataFrame transforms: history, temporal joins, fraud rules, checks
- ``plans``      jobs composed from the operators, each taking a SparkSession and an input folder
- ``streaming``  Structured Streaming versions of ingestion, the rules and the history merge
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
