"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION``: rows of both inputs by position, duplicates removed (nulls equal)."""
    return a.union(b).distinct()
