"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Times are ``timestamp_ntz`` (wall-clock, no zone) throughout the warehouse.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of a version whose source row carries no change time.
START_DT = datetime(1900, 1, 1)
# End of an open (current) version.
OPEN_END = datetime(9999, 12, 31)


def ntz(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_start(c: Column) -> Column:
    """Midnight of a date, as ``timestamp_ntz``."""
    return c.cast("timestamp_ntz")


def epoch_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


# White space removed around values: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Removes all surrounding white space, tabs included (``trim`` removes blanks only)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Strips surrounding white space and turns an empty value into NULL."""
    return blank_to_null(strip_ws(c))


def full_name(last: Column, first: Column, patronymic: Column) -> Column:
    """Last name, first name and patronymic joined by single blanks; NULL if any part is NULL."""
    return F.concat(last, F.lit(" "), first, F.lit(" "), patronymic)


def file_name_of(path: Column) -> Column:
    """Last part of a path."""
    return F.substring_index(path, "/", -1)


def file_date_of(name: Column) -> Column:
    """Business date from ``name_DDMMYYYY.ext``: the eight digits before the extension, day first.

    NULL when the name has no such digits or they are no real date.
    """
    digits = F.regexp_extract(name, r"_(\d{8})\.[^./]+$", 1)
    return F.try_to_date(blank_to_null(digits), "ddMMyyyy")


def equals_all(**pairs) -> Column:
    """A conjunction of ``column = value`` for every pair (true when no pair is given)."""
    cond = F.lit(True)
    for name, value in pairs.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond
