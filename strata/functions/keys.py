"""Key format checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchored(pattern: str) -> str:
    r"""Wrap a pattern so that it must match the whole value.

    Java's ``$`` also matches before a final line break; ``\z`` does not, so a
    key with a trailing newline fails.
    """
    return r"\A(?:" + pattern + r")\z"


def full_match(col: Column | str, pattern: str | None) -> Column:
    """True when the value is not NULL and wholly matches ``pattern``.

    Case-sensitive. With no pattern only NULL fails. Never NULL itself, so a
    row always lands on exactly one side of a split.
    """
    c = F.col(col) if isinstance(col, str) else col
    if pattern is None:
        return c.isNotNull()
    return F.coalesce(c.rlike(anchored(pattern)), F.lit(False))
