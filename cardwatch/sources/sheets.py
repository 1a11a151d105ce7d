"""Daily spreadsheets: terminal snapshots and the cumulative passport blacklist.

Sheet rows arrive as ``(file_path, row_no, ...)``, either from a table of sheet rows or from
:func:`cardwatch.sources.xlsx.read_xlsx_sheet`, which decodes workbooks on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import clean_text, date_start, file_date_of, file_name_of, strip_ws
from cardwatch.sources.files import FILE_PATTERNS

TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")


def stage_terminals(sheet: DataFrame) -> DataFrame:
    """Terminal files as dated full snapshots.

    Only ``terminals_DDMMYYYY.xlsx`` files count. Text loses surrounding white space, empty values
    become NULL and rows without an id are dropped. A terminal listed twice in one file keeps the
    row with the greater ``row_no``. ``update_dt`` is midnight of the file date.
    """
    name = file_name_of(F.col("file_path"))
    rows = sheet.where(name.rlike(FILE_PATTERNS["terminals"])).select(
        name.alias("file_name"),
        "row_no",
        clean_text(F.col("terminal_id")).alias("terminal_id"),
        *[clean_text(F.col(c)).alias(c) for c in TERMINAL_ATTRIBUTES],
    )
    rows = rows.where(F.col("terminal_id").isNotNull())
    best = (
        rows.groupBy("file_name", "terminal_id")
        .agg(F.max_by(F.struct(*TERMINAL_ATTRIBUTES), F.col("row_no")).alias("r"))
        .select("file_name", "terminal_id", "r.*")
    )
    return best.withColumn("update_dt", date_start(file_date_of(F.col("file_name")))).where(
        F.col("update_dt").isNotNull()
    )


def blacklist_rows(sheet: DataFrame) -> DataFrame:
    """Cleaned blacklist rows with their file date: ``passport_num, entry_dt, file_date``."""
    name = file_name_of(F.col("file_path"))
    return (
        sheet.where(name.rlike(FILE_PATTERNS["passport_blacklist"]))
        .select(
            strip_ws(F.col("passport")).alias("passport_num"),
            F.col("entry_date").alias("entry_dt"),
            file_date_of(name).alias("file_date"),
        )
        .where(F.col("passport_num").isNotNull() & (F.col("passport_num") != "") & F.col("entry_dt").isNotNull())
        .where(F.col("file_date").isNotNull())
    )


def blacklist_slice(rows: DataFrame, first_file_date=None) -> DataFrame:
    """The rows each file adds: the whole first file, then entries dated on or after their file.

    ``first_file_date`` is the date of the earliest file ever loaded; when omitted it is the earliest
    file date among ``rows`` (a scalar subquery, so no rows pass through the driver).
    """
    if first_file_date is None:
        first = rows.select(F.min("file_date")).scalar()
    else:
        first = F.lit(first_file_date).cast("date")
    return rows.where((F.col("file_date") == first) | (F.col("entry_dt") >= F.col("file_date")))


def stored_blacklist(sheet: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The passport blacklist fact built from cumulative daily sheets: distinct (passport_num, entry_dt).

    With ``stored`` (the blacklist already in the warehouse) only pairs not yet stored are returned,
    which is what a load appends.
    """
    contributed = blacklist_slice(blacklist_rows(sheet)).select("passport_num", "entry_dt").distinct()
    if stored is not None:
        contributed = contributed.join(stored.select("passport_num", "entry_dt"), ["passport_num", "entry_dt"], "left_anti")
    return contributed


def earliest_entry(blacklist: DataFrame) -> DataFrame:
    """One row per passport with its earliest entry date, so a lookup never repeats a row."""
    return blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("entry_dt"))
