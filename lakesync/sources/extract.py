"""Extracting changed rows from a source by a rising offset column.

A poll first fixes its upper bound ``hi`` (the largest offset present), then
reads ``(last, hi]`` as one parallel scan with the bound pushed to the source,
and saves ``hi`` only after the rows are written.  Rows that arrive while the
poll runs fall above ``hi`` and are taken by the next poll; equal offsets are
never split between polls.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.times import timestamps_to_string
from lakesync.operators.columns import derive_partition, override_columns
from lakesync.plans.state import StateStore
from lakesync.spec import TableSpec


def above(offset_col: str, last, hi=None) -> Column:
    """``last < offset <= hi`` (no upper bound when ``hi`` is None); null never qualifies."""
    cond = F.col(offset_col) > F.lit(last)
    return cond & (F.col(offset_col) <= F.lit(hi)) if hi is not None else cond


def with_partition_first(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the partition column (from the partition source's time text) as the first column."""
    derived = derive_partition(df, spec.partition_sql())
    return derived.select(spec.partition_col, *[F.col(f"`{c}`") for c in df.columns])


def incremental_extract(df: DataFrame, spec: TableSpec, offset_col: str, last, hi=None) -> DataFrame:
    """Rows with offset strictly above ``last`` (and at most ``hi``), partition column first."""
    return with_partition_first(df.where(above(offset_col, last, hi)), spec)


def offset_page(df: DataFrame, offset_col: str, last, n: int) -> DataFrame:
    """The ``n`` rows with the lowest offsets above ``last``, ascending.

    A top-``n`` sort: each task keeps its ``n`` lowest rows before one final
    merge, so ``n`` should stay page sized.
    """
    return df.where(above(offset_col, last)).orderBy(F.col(offset_col).asc()).limit(n)


def wire_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Extracted rows in change-record shape: partition first, times as text, audit overrides."""
    return with_partition_first(override_columns(timestamps_to_string(df)), spec)


def upper_bound(df: DataFrame, offset_col: str, last):
    return df.where(above(offset_col, last)).agg(F.max(offset_col)).first()[0]


@dataclass(frozen=True)
class Poll:
    rows: DataFrame
    last: int
    hi: int | None


def poll_changes(spark: SparkSession, source: DataFrame, spec: TableSpec, state: StateStore, out_path: str,
                 last: int | None = None) -> Poll:
    """Extract ``(last, hi]`` in change-record shape, write it, then save ``hi``.

    ``last`` defaults to the saved offset, or 0.  Returns the rows read back
    from ``out_path/offset=<hi>``.
    """
    col = spec.offset_column
    last = state.value(spec.name, col, 0) if last is None else last
    hi = upper_bound(source, col, last)
    if hi is None:
        return Poll(wire_rows(source.where(F.lit(False)), spec), last, None)
    path = f"{out_path}/offset={hi}"
    wire_rows(source.where(above(col, last, hi)), spec).write.mode("overwrite").parquet(path)
    state.put(spec.name, col, hi)
    return Poll(spark.read.parquet(path), last, hi)


def with_rank(spark: SparkSession, rows: DataFrame, col: str, path: str) -> DataFrame:
    """The rows with ``rank``, their place from 1 in ascending order of a column, without bringing them together.

    The rows are dealt into ranges and written sorted, one file for each range.  A row's rank is its place in its
    file after all rows of the lower ranges.
    """
    rows.repartitionByRange(col).sortWithinPartitions(col).write.parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    place = stored.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = place.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"), F.min(col).alias("__first"))
    lower = files.select("__file", (F.sum("__n").over(Window.orderBy("__first")) - F.col("__n")).alias("__lower"))  # a row for each file
    return place.join(lower, "__file").withColumn("rank", F.col("__lower") + F.col("__row") + 1).drop("__file", "__row", "__lower")


def poll_pages(spark: SparkSession, source: DataFrame, spec: TableSpec, state: StateStore, out_path: str,
               page_size: int = 100_000, last: int | None = None,
               deliver: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Poll whole rows in pages of the ``page_size`` lowest offsets until caught up.

    The source is read once: rows above the saved offset are put in order, ranked and cut into pages.
    Each page is written in change-record shape and handed to ``deliver``, and only then its largest offset is saved, so
    a run that breaks off resumes with the page it was at.  Offsets must be unique.  Returns the rows of all
    pages with ``page`` (from 1) and ``final_offset``.
    """
    col = spec.offset_column
    last = state.value(spec.name, col, 0) if last is None else last
    run = f"{out_path}/run-{uuid.uuid4().hex}"
    ranked = with_rank(spark, wire_rows(source.where(above(col, last)), spec), col, f"{run}/ordered")
    number = F.ceil(F.col("rank") / page_size).cast("int")
    bounds = ranked.groupBy(number.alias("page")).agg(F.max(col).alias("bound")).orderBy("page").collect()  # a row for each page
    ordered = spark.read.schema(ranked.drop("rank").schema).parquet(f"{run}/ordered")
    for page, bound in bounds:
        rows = ordered.where(above(col, last, bound))
        rows.withColumn("page", F.lit(page)).write.parquet(f"{run}/pages/upto={bound}")
        if deliver is not None:
            deliver(rows)
        last = bound
        state.put(spec.name, col, last)
    if not bounds:
        return ordered.withColumns({"page": F.lit(0), "final_offset": F.lit(last).cast("long")})
    pages = spark.read.schema(ordered.withColumn("page", F.lit(0)).schema).parquet(*[f"{run}/pages/upto={b}" for _, b in bounds])
    return pages.withColumn("final_offset", F.lit(last).cast("long"))
