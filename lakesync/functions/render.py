"""Rendering rows as delimited text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(columns: Sequence[str], sep: str = "\t") -> Column:
    """One line per row: values as text, null as ``null``, joined with ``sep``, no quoting."""
    return F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null")) for c in columns])


def rows_to_delimited(df: DataFrame, columns: Sequence[str] | None = None, sep: str = "\t") -> DataFrame:
    return df.select(delimited_line(list(columns or df.columns), sep).alias("line"))
