"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakesync.sources.tables import read_source, table_path

# The as-of day of the reports and of the look-back checks.
REPORT_AS_OF = dt.date(2021, 1, 1)

# Report window length in days.
REPORT_DAYS = 250

# Version range of the reconciliation checks (both ends inclusive).
VERSION_RANGE = (5_700_000_000_000, 5_800_000_000_000)


def source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_source(spark, tables_dir, name)


def feed_path(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, kept in ``sql/<name>.sql`` beside the jobs."""
    from pathlib import Path

    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()
