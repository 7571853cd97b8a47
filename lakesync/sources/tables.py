"""Reading source tables by path or catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of a source table stored as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table or view."""
    return spark.table(name)


def register_source(spark: SparkSession, tables_dir: str, name: str, view: str | None = None) -> DataFrame:
    """Expose a source table as a temporary view under its own name."""
    df = read_source(spark, tables_dir, name)
    df.createOrReplaceTempView(view or name)
    return df
