"""Numeric conversions: report decimals, safe division and binary row versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str, data_type: str = MONEY) -> Column:
    """Cast to a report decimal, rounding half up; a value that does not fit gives null."""
    return _col(c).try_cast(data_type)


def safe_divide(a: Column | str, b: Column | str, data_type: str = "decimal(38,18)") -> Column:
    """``a / b``; null when either is null or ``b`` is zero."""
    return F.try_divide(_col(a), _col(b)).cast(data_type)


def version_from_bytes(c: Column | str) -> Column:
    """Read an 8-byte row version (most significant byte first) as a number."""
    return F.conv(F.hex(_col(c)), 16, 10).cast("long")


def version_to_bytes(c: Column | str) -> Column:
    """Render a number as the 8-byte binary row version."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))
