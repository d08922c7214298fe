"""Parsing of date text that arrives in several formats.

Feeds mix day-first, month-first, ISO and month-name dates. A value is parsed
with the first format whose shape it has and whose calendar date exists, so
``03/04/2023`` is 3 April and ``12/25/2023`` is 25 December.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# Accepted date formats, tried in this order; the first that parses wins.
DATE_FORMATS = (
    "dd/MM/yyyy",
    "MMMM/dd/yyyy",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "MMMM dd, yyyy",
)

# Full English month names, accepted in any letter case.
_MONTH_NAMES = (
    "january|february|march|april|may|june|july|august|september|october|november|december"
)

# Days and months out of range are ruled out here: a failed attempt to parse costs far more than a match.
_FIELD = {
    "dd": "(?:0[1-9]|[12][0-9]|3[01])", "MM": "(?:0[1-9]|1[0-2])", "yyyy": "[0-9]{4}", "MMMM": f"(?i:{_MONTH_NAMES})",
}


def format_shape(fmt: str) -> str:
    """Regex that a value must wholly match before ``fmt`` is tried.

    Spark's parser is lenient about a few things (longer years, surrounding
    text); the shape keeps each format to exactly its fields and separators.
    """
    out = []
    for token in re.findall(r"MMMM|yyyy|dd|MM|.", fmt):
        out.append(_FIELD.get(token, re.escape(token)))
    return r"\A" + "".join(out) + r"\z"


def parse_date(col: Column | str, dtype: DataType = StringType(), formats=DATE_FORMATS) -> Column:
    """Date from text in the first matching format, else NULL.

    Date and timestamp inputs become dates; other non-text types become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    if not isinstance(dtype, StringType):
        return F.lit(None).cast("date")
    return F.coalesce(*[F.when(c.rlike(format_shape(f)), F.try_to_date(c, f)) for f in formats])


def date_format_category(col: Column | str, formats=DATE_FORMATS) -> Column:
    """Name of the first format that parses the value, ``none`` or ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    branch = F.when(c.isNull(), F.lit("null"))
    for f in formats:
        branch = branch.when(c.rlike(format_shape(f)) & F.try_to_date(c, f).isNotNull(), F.lit(f))
    return branch.otherwise(F.lit("none"))


def utc_timestamp(text: Column | str) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` text read as UTC, whatever the session time zone."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp(F.concat(c, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
