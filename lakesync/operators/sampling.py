"""Previews and samples of a table, and clustering before a write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_limit(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, in no defined order."""
    return df.limit(n)


def key_bucket(key_col: str, seed: int, buckets: int = 1_000_000):
    """A stable bucket in ``[0, buckets)`` from the md5 of the seed and the key's text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % F.lit(buckets)


def sample_percent(df: DataFrame, percent: float, seed: int = 42, key: str | None = None) -> DataFrame:
    """About ``percent`` % of the rows, reproducible for a seed.

    Row mode keeps each row independently (Bernoulli) and repeats for the same
    input files.  Keyed mode keeps a key's rows together and is stable across
    partitionings and engines, since it hashes the key with md5.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=percent / 100.0, seed=seed)
    return df.where(key_bucket(key, seed) < F.lit(int(round(percent * 10_000))))


def sample_random_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` uniformly random rows without replacement, every column kept.

    Each task keeps only its ``n`` best rows before the final merge, so the
    single final task sees at most ``n`` rows per input task.
    """
    sort_key = "__sample_key"
    return df.withColumn(sort_key, F.rand(seed)).orderBy(sort_key).limit(n).drop(sort_key)


def distribute_by(df: DataFrame, *cols: str) -> DataFrame:
    """Send all rows of each value of ``cols`` to one task, without sorting."""
    return df.repartition(*[F.col(c) for c in cols])
