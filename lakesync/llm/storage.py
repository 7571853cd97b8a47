"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lakesync.session import shared_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet below the shared folder and read it back.

    The plan behind it runs once, and a lost executor costs no more than reading the files again.
    """
    path = f"{shared_root(df.sparkSession)}/llm-{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
