"""Input file selection and business dates taken from file names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import file_date_of, file_name_of

# File kinds and the exact name each must have (day first date; no further suffix, so archived
# copies named ``*.blackup`` never match). Matching is case-sensitive.
FILE_PATTERNS = {
    "transactions": r"^transactions_\d{8}\.txt$",
    "terminals": r"^terminals_\d{8}\.xlsx$",
    "passport_blacklist": r"^passport_blacklist_\d{8}\.xlsx$",
}


def file_kind(path_col: str = "file_path") -> F.Column:
    """Kind of an input file from the last part of its path, NULL when the name matches no pattern."""
    name = file_name_of(F.col(path_col))
    kind = F.lit(None).cast("string")
    for k, pattern in reversed(list(FILE_PATTERNS.items())):
        kind = F.when(name.rlike(pattern), F.lit(k)).otherwise(kind)
    return kind


def scan_glob(paths: DataFrame, path_col: str = "file_path") -> DataFrame:
    """The input files a run must read: distinct paths whose name matches one of the patterns."""
    return (
        paths.select(F.col(path_col).alias("file_path"))
        .distinct()
        .select("file_path", file_kind("file_path").alias("file_kind"))
        .where(F.col("file_kind").isNotNull())
    )


def scan_file_date(names: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One row per distinct file name with the date in it (NULL if the digits are no real date)."""
    return (
        names.select(file_name_of(F.col(name_col)).alias("file_name"))
        .distinct()
        .select("file_name", file_date_of(F.col("file_name")).alias("file_date"))
    )
