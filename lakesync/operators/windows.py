"""Top-1 per group: the newest row of a key or of a (key, day)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order``.

    ``row_number() == 1`` becomes a group limit on both sides of the shuffle,
    so a hot group is cut down before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def precombine(df: DataFrame, key: str, ordering: str, sequence: Sequence[str] = ()) -> DataFrame:
    """One row per key: the highest ordering value (null lowest), ties to the highest sequence."""
    order = [F.col(ordering).desc_nulls_last()] + [F.col(s).desc_nulls_last() for s in sequence]
    return latest_per_group(df, [key], order)


def latest_per_day(df: DataFrame, keys: Sequence[str], ts: str, day_col: str = "day") -> DataFrame:
    """The newest row per (keys, calendar day of ``ts``), with the day added."""
    with_day = df.withColumn(day_col, F.to_date(F.col(ts)))
    return latest_per_group(with_day, [*keys, day_col], [F.col(ts).desc()])
