"""Ad-hoc exploration: parameterized SQL and scratch tables."""

from __future__ import annotations

import atexit
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Scratch tables of each session.
_SCRATCH: dict[int, set[str]] = {}


def parameterized_query(spark: SparkSession, sql: str, args: Sequence) -> DataFrame:
    """Run SQL with positional ``?`` parameters bound as values, never spliced into the text.

    Bind a table name with ``IDENTIFIER(?)``, so it is parsed as a name only.
    """
    return spark.sql(sql, args=list(args))


def drop_scratch_tables(spark: SparkSession) -> None:
    """Drop the session's scratch tables with their files."""
    while _SCRATCH.get(id(spark)):
        spark.sql(f"DROP TABLE IF EXISTS {_SCRATCH[id(spark)].pop()}")


def _drop_before_stop(spark: SparkSession) -> None:
    """Have the session drop its scratch tables before it stops or Python ends."""
    stop = spark.stop

    def drop_and_stop() -> None:
        if spark.sparkContext._jsc is not None:
            drop_scratch_tables(spark)
        stop()

    spark.stop = drop_and_stop
    atexit.register(drop_and_stop)


def materialize(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Store a query's result as the named scratch table (replacing it) and read it back.

    The table is managed by the catalog and dropped with its files when the session stops.
    """
    rows.write.mode("overwrite").format("parquet").saveAsTable(name)
    if id(spark) not in _SCRATCH:
        _SCRATCH[id(spark)] = set()
        _drop_before_stop(spark)
    _SCRATCH[id(spark)].add(name)
    return spark.table(name)
