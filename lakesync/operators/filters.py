"""Row filters.  All are plain predicates, so Catalyst pushes them to the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions.times import on_or_after_day, window_start

DELETE_MARKER = "DELETE"


def key_lookup(df: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Rows whose key equals one of ``values`` (one value is an equality test)."""
    values = list(values)
    return df.where(F.col(key) == values[0]) if len(values) == 1 else df.where(F.col(key).isin(values))


def in_range(col: Column | str, lo, hi) -> Column:
    """Both ends inclusive; a null value is never in range."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(lo), F.lit(hi))


def version_range_filter(df: DataFrame, col: str, lo, hi) -> DataFrame:
    return df.where(in_range(col, lo, hi))


def all_of(equals: Mapping | None = None, not_equals: Mapping | None = None,
           is_in: Mapping | None = None, not_in: Mapping | None = None) -> Column:
    """Conjunction of ``=``, ``<>``, ``IN`` and ``NOT IN`` tests with SQL null semantics.

    A null operand makes its test unknown, so the row is dropped.
    """
    tests = [F.lit(True)]
    tests += [F.col(c) == F.lit(v) for c, v in (equals or {}).items()]
    tests += [F.col(c) != F.lit(v) for c, v in (not_equals or {}).items()]
    tests += [F.col(c).isin(list(v)) for c, v in (is_in or {}).items()]
    tests += [~F.col(c).isin(list(v)) for c, v in (not_in or {}).items()]
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def lookback_filter(df: DataFrame, ts: str, days: int, as_of: dt.date | None = None) -> DataFrame:
    """Rows on or after midnight ``days`` days before ``as_of``; no upper bound."""
    return df.where(on_or_after_day(ts, window_start(as_of, days)))


def not_deleted(col: Column | str = "sysevent", marker: str = DELETE_MARKER) -> Column:
    """True unless the marker equals ``marker`` exactly; a null marker is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(marker))


def soft_delete_filter(df: DataFrame, col: str = "sysevent", marker: str = DELETE_MARKER) -> DataFrame:
    return df.where(not_deleted(col, marker))
