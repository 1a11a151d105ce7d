"""Column expressions shared by the sources, operators and jobs."""

from cardwatch.functions.expressions import (
    OPEN_END,
    START_DT,
    blank_to_null,
    clean_text,
    date_start,
    epoch_seconds,
    equals_all,
    file_date_of,
    file_name_of,
    full_name,
    ntz,
    strip_ws,
)

__all__ = [
    "OPEN_END",
    "START_DT",
    "blank_to_null",
    "clean_text",
    "date_start",
    "epoch_seconds",
    "equals_all",
    "file_date_of",
    "file_name_of",
    "full_name",
    "ntz",
    "strip_ws",
]
