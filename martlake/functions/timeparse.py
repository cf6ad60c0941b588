"""Strict parsing of exported time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exports write times as text in exactly this shape; anything else is treated as missing.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time, as timestamp_ntz; else NULL.

    Empty strings, ``N/A``, zero dates and impossible dates such as 2023-02-30 give NULL.
    The shape is checked with a regular expression first, so looser forms that a plain
    cast would accept (ISO ``T`` separator, date only) are rejected too.
    """
    text = _col(c)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
