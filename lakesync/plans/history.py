"""A table of every version of a keyed row, each with the version that followed it.

The rows with ``version <= v`` whose ``next_version`` is null or above ``v`` are the source table as it stood at ``v``.
Versions may arrive in any order and more than once: each takes its place by version, and only partitions in which a
row is added or ends at another version are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.operators.columns import derive_partition
from lakesync.operators.windows import latest_per_group
from lakesync.plans.change_feed import BEFORE, REPLACED
from lakesync.plans.lake import (
    INCOMING, SEQ, LakeTable, apply_partitions, bulk_load, in_partitions, lake_table, partition_values, shape_changes, stage_partitions)
from lakesync.session import Workspace
from lakesync.spec import TableSpec

NEXT = "next_version"


def start_history(spark: SparkSession, ws: Workspace, spec: TableSpec, rows: DataFrame) -> LakeTable:
    """Begin a history with a table's present rows, replacing any earlier one; values keep their types.  Repeated versions of a key count once."""
    table = lake_table(ws, spec, f"{spec.name}_history")
    once = latest_per_group(rows, [spec.key, spec.ordering], [F.col(spec.partition_source).desc_nulls_last()])
    following = F.lead(spec.ordering).over(Window.partitionBy(spec.key).orderBy(F.col(spec.ordering).asc_nulls_first()))
    bulk_load(spark, table, derive_partition(once.withColumn(NEXT, following), spec.partition_sql()))
    return table


def add_versions(spark: SparkSession, table: LakeTable, changes: DataFrame, batch_id: int) -> tuple:
    """Add change rows as versions and return the partitions rewritten.

    Of several changes with one key and version the highest position counts, and it beats a loaded row.  Versions that are known
    already rewrite nothing.
    """
    spec, commit_id, stored = table.spec, uuid.uuid4().hex, spark.table(table.name)
    key, ordering, part = spec.key, spec.ordering, spec.partition_col
    version = [key, ordering]
    shaped = shape_changes(changes, spec, stored.schema, batch_id).drop(INCOMING)
    known = stored.select(key, F.col(ordering).alias("__version"), F.col(SEQ).alias("__seq"), F.lit(True).alias("__known"))
    new = latest_per_group(shaped, version, [F.col(SEQ).desc_nulls_last()]).alias("n").join(
        known.alias("k"), (F.col(f"n.{key}") == F.col(f"k.{key}")) & F.col(f"n.{ordering}").eqNullSafe(F.col("__version")), "left")
    later = F.coalesce(F.col(f"n.{SEQ}") > F.col("__seq"), F.col("__seq").isNull() & F.col(f"n.{SEQ}").isNotNull())
    whole = F.struct(*[F.col(f"n.`{c}`") for c in stored.columns]).alias("row")
    new.where(F.col("__known").isNull() | later).select(
        F.col(f"n.{key}"), F.lit(True).alias(REPLACED), F.lit(None).cast(stored.schema).alias(BEFORE), whole).write.parquet(table.changes(commit_id))
    new = spark.read.parquet(table.changes(commit_id)).select("row.*")
    keys = new.select(key).distinct()

    # Where each version of the touched keys ends is settled on a few narrow columns.
    narrow = stored.select(*version, SEQ, part, NEXT).join(keys, key, "left_semi").withColumn("__new", F.lit(False))
    narrow = narrow.unionByName(new.select(*version, SEQ, part, NEXT).withColumn("__new", F.lit(True)))
    decided = narrow.groupBy(*version).agg(
        F.max(F.struct(SEQ, "__new", part)).alias("best"), F.max(F.when(~F.col("__new"), F.struct(part, NEXT))).alias("was"))
    following = F.lead(ordering).over(Window.partitionBy(key).orderBy(F.col(ordering).asc_nulls_first()))
    decided = decided.select(*version, "best.__new", F.col(f"best.{part}").alias("__part"), "was", following.alias("__next")).persist()
    try:
        changed = decided.where(F.col("__new") | ~F.col("__next").eqNullSafe(F.col(f"was.{NEXT}")))
        replaced = decided.where(F.col("__new") & F.col("was").isNotNull())
        affected = partition_values(changed.select("__part").unionByName(replaced.select(F.col(f"was.{part}").alias("__part"))))
        if not affected:
            return ()
        in_reach = stored.where(in_partitions(part, affected))
        ends = decided.select(F.col(key).alias("__key"), F.col(ordering).alias("__version"), "__new", "__next")

        def ended(rows: DataFrame, new_ones: bool) -> DataFrame:
            own = ends.where(F.col("__new") == new_ones)
            joined = rows.join(own, (F.col(key) == F.col("__key")) & F.col(ordering).eqNullSafe(F.col("__version")))
            return joined.withColumn(NEXT, F.col("__next")).select(*stored.columns)

        stage_partitions(spark, table, in_reach.join(keys, key, "left_anti"), ended(in_reach, False).unionByName(ended(new, True)), affected, commit_id)
    finally:
        decided.unpersist()
    apply_partitions(spark, table, commit_id, affected)
    return tuple(affected)


def read_history(spark: SparkSession, table: LakeTable, columns: list[str]) -> DataFrame:
    """The given columns of every version, then ``next_version``."""
    return spark.table(table.name).select(*columns, NEXT)


def as_of(history: DataFrame, ordering: str, version: int) -> DataFrame:
    """The rows of a history that held at a version, at most one for each key."""
    return history.where((F.col(ordering) <= version) & (F.col(NEXT).isNull() | (F.col(NEXT) > version)))
