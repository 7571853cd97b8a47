"""Reading a whole database table over JDBC in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Smallest and largest value of the range column, read through the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def jdbc_full_load(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                   view: str | None = None, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of a numeric column.

    Spark's range reads cover each value once where ranges meet, and the first
    range also takes null values.  Timestamps are read without a zone so their
    wall clock and microseconds are kept.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    lo, hi = jdbc_bounds(spark, url, table, column, props)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=num_partitions, properties=props)
    if view:
        df.createOrReplaceTempView(view)
    return df
