"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUNCATED_SUFFIX = "...<truncated>"


def truncate_text(col: Column | str, limit: int = 20000) -> Column:
    """Cut text longer than ``limit`` characters and mark the cut."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit(TRUNCATED_SUFFIX))).otherwise(c)


def base_name(col: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/]*)$", 1)


def normalize_label(col: Column | str, default: str = "unknown") -> Column:
    """Trim and lower-case a free-text label; NULL becomes ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(default))
