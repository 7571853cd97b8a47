"""Text and null handling used by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time used where a report needs a time but the row has none.
NULL_TIME_TEXT = "1900-01-01 00:00:00"
NULL_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Key for matching untidy names: spaces trimmed at both ends, upper case.

    Only the space character is trimmed; tabs and other white space stay.
    """
    return F.upper(F.trim(_col(c)))


def blank_fallback(primary: Column | str, fallback: Column | str) -> Column:
    """The trimmed primary value, or the fallback when it is null or blank."""
    return F.coalesce(F.nullif(F.trim(_col(primary)), F.lit("")), _col(fallback))


def empty_fallback(primary: Column | str, fallback: Column | str) -> Column:
    """The fallback when the primary value is exactly empty; null stays null."""
    p = _col(primary)
    return F.when(p == "", _col(fallback)).otherwise(p)


def or_default(c: Column | str, default) -> Column:
    """Replace null with a typed default value."""
    return F.coalesce(_col(c), F.lit(default))


def time_text_or_default(c: Column | str) -> Column:
    """Time text of a timestamp, or ``1900-01-01 00:00:00`` when null."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TIME_TEXT))
