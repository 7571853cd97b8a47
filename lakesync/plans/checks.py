"""Checks of a synced table: health counts, reconciliation, late and missed changes, time round trips."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.times import epoch_seconds, epoch_seconds_of_wall_clock, is_timestamp
from lakesync.operators.filters import DELETE_MARKER, in_range
from lakesync.operators.windows import precombine
from lakesync.plans.lake import SEQ, LakeTable
from lakesync.sources.changes import is_one_object
from lakesync.streaming.consumer import consumed_files, plain_path


def table_health(df: DataFrame, key: str, ordering: str, marker: str = "sysevent") -> DataFrame:
    """One row per check: rows, distinct keys, repeated keys, marked deletes, highest version."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(marker) == DELETE_MARKER).alias("deleted"),
        F.max(ordering).alias("top"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lake_rows"),
        F.count(key).cast("long").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum("deleted"), F.lit(0)).cast("long").alias("deleted_rows"),
        F.max("top").cast("long").alias("max_version"),
    )
    return totals.selectExpr(
        "stack(5, 'lake_rows', lake_rows, 'distinct_keys', distinct_keys, 'duplicate_keys', duplicate_keys, "
        "'deleted_rows', deleted_rows, 'max_version', max_version) AS (check, value)")


def reconcile_counts(sides: Mapping[str, DataFrame], col: str, lo, hi, baseline: str = "source") -> DataFrame:
    """Total and in-range row counts per side, with each side's difference from the baseline side.

    A null version counts in the total, never in the range.
    """
    counted = None
    for name, df in sides.items():
        one = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(in_range(col, lo, hi)).alias("range_rows"))
        one = one.select(F.lit(name).alias("side"), "total_rows", "range_rows")
        counted = one if counted is None else counted.unionByName(one)
    whole = Window.partitionBy()  # a handful of rows, one per side
    ref_total = F.max(F.when(F.col("side") == baseline, F.col("total_rows"))).over(whole)
    ref_range = F.max(F.when(F.col("side") == baseline, F.col("range_rows"))).over(whole)
    return counted.select("side", "total_rows", "range_rows",
                          (F.col("total_rows") - ref_total).alias("total_diff"),
                          (F.col("range_rows") - ref_range).alias("range_diff"))


def late_changes(stored: DataFrame, changes: DataFrame, key: str, ordering: str) -> DataFrame:
    """Keys with a change older than their highest stored version.

    Reports the stored version, the lowest such late version, and the version
    kept under the default policy (the highest of both sides).
    """
    top = stored.groupBy(key).agg(F.max(ordering).alias("stored_version"))
    per_key = changes.join(top, key, "inner").groupBy(key, "stored_version").agg(
        F.min(F.when(F.col(ordering) < F.col("stored_version"), F.col(ordering))).alias("late_version"),
        F.max(ordering).alias("__change_top"))
    return (per_key.where(F.col("late_version").isNotNull())
            .select(key, "stored_version", "late_version",
                    F.greatest("stored_version", "__change_top").alias("kept_version")))


def missed_deletes(source_state: DataFrame, lake: DataFrame, key: str, ordering: str,
                   marker: str = "sysevent") -> DataFrame:
    """Keys deleted at the source whose lake row still looks live."""
    deleted = source_state.where(F.col(marker) == DELETE_MARKER).select(key, F.col(ordering).alias("source_version"))
    live = lake.where(~F.col(marker).eqNullSafe(DELETE_MARKER)).select(key, F.col(ordering).alias("lake_version"))
    return deleted.join(live, key, "inner")


def time_roundtrip(source: DataFrame, lake: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compare source timestamps with the lake's time text, as whole epoch seconds (UTC).

    Per key, column and second, the source's copies are counted against the
    lake's, so each copy is checked and no group is multiplied.  One row per
    column: source values compared (nulls are not) and those without a match.
    """
    def seconds(rows: DataFrame, second, side: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), second(F.col(c)).alias("second"),
                                    F.col(c).isNotNull().alias("filled")) for c in columns])
        return (rows.select(*keys, F.explode(values).alias("v")).where("v.filled")
                .select(*keys, "v.column_name", "v.second", F.lit(int(side == "source")).alias("in_source")))

    both = seconds(source, epoch_seconds_of_wall_clock, "source").unionByName(seconds(lake, epoch_seconds, "lake"))
    counted = both.groupBy(*keys, "column_name", "second").agg(
        F.sum("in_source").alias("n_source"), F.sum(1 - F.col("in_source")).alias("n_lake"))
    found = counted.groupBy("column_name").agg(
        F.sum("n_source").alias("compared"),
        F.sum(F.greatest(F.col("n_source") - F.col("n_lake"), F.lit(0))).alias("mismatches"))
    listed = source.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(found, "column_name", "left").select(
        "column_name", F.coalesce("compared", F.lit(0)).alias("compared"), F.coalesce("mismatches", F.lit(0)).alias("mismatches"))


def rewrite_plan(stored: DataFrame, changes: DataFrame, key: str, part: str, versions: Sequence[str]) -> DataFrame:
    """What a copy-on-write upsert of ``changes`` would rewrite, per partition.

    ``stored`` is the table in lake shape, ``changes`` the change rows with their
    own partition value.  A partition is rewritten when it stores a touched key
    or receives a new key; a new key arrives where its latest change by ``versions``
    belongs.  Per partition: stored rows, rows of touched keys,
    new keys arriving, and whether it is rewritten.  Only keys and partition
    values are shuffled.
    """
    latest = precombine(changes.select(key, part, *versions), key, versions[0], versions[1:])
    change_keys = latest.select(key, F.col(part).alias("__own"))
    stored_keys = stored.select(key, part)
    per_part = stored_keys.join(change_keys.select(key, F.lit(1).alias("__touched")), key, "left").groupBy(part).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count("__touched").alias("touched_rows"))
    new_keys = change_keys.join(stored_keys.select(key).distinct(), key, "left_anti").groupBy(
        F.col("__own").alias(part)).agg(F.count(F.lit(1)).alias("new_keys"))
    joined = per_part.join(new_keys, per_part[part].eqNullSafe(new_keys[part]), "full")
    return joined.select(
        F.coalesce(per_part[part], new_keys[part]).alias(part),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("touched_rows", F.lit(0)).cast("long").alias("touched_rows"),
        F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
    ).withColumn("rewritten", (F.col("touched_rows") > 0) | (F.col("new_keys") > 0))


def feed_lag(decoded: DataFrame, time_col: str = "updatetime") -> DataFrame:
    """Per topic partition: records, valid records, offset range, arrival range and the longest delay.

    The delay is arrival time minus the record's own update time, in whole
    seconds, over valid records.
    """
    delay = (epoch_seconds_of_wall_clock(F.col("kafka_ts"))
             - epoch_seconds_of_wall_clock(F.col(f"__record.{time_col}")))
    return decoded.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("__valid")).alias("valid_records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("kafka_ts").alias("first_arrival"),
        F.max("kafka_ts").alias("last_arrival"),
        F.max(F.when(F.col("__valid"), delay)).alias("max_delay_seconds"),
    )


def key_differences(source: DataFrame, lake: DataFrame, key: str, ordering: str) -> DataFrame:
    """Keys whose presence, highest version or number of rows differs between the source and the lake.

    Both sides are first reduced to one row per key (its row count and highest
    version), so copies are never paired with copies.  ``difference`` is
    ``source_only``, ``lake_only``, ``version_differs`` or, at equal versions, ``rows_differ``.
    """
    def per_key(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                                   F.max(ordering).alias(f"{prefix}_version"))

    joined = per_key(source, "source").join(per_key(lake, "lake"), key, "full")
    difference = (F.when(F.col("lake_rows").isNull(), F.lit("source_only"))
                  .when(F.col("source_rows").isNull(), F.lit("lake_only"))
                  .when(~F.col("source_version").eqNullSafe(F.col("lake_version")), F.lit("version_differs"))
                  .when(F.col("source_rows") != F.col("lake_rows"), F.lit("rows_differ")))
    return (joined.withColumn("difference", difference).where(F.col("difference").isNotNull())
            .select(key, "difference", "source_version", "lake_version",
                    F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("lake_rows", F.lit(0)).alias("lake_rows")))


def partition_health(spark: SparkSession, table: LakeTable) -> DataFrame:
    """Per lake partition: its data files, rows and bytes as readers use them, and how many merges changed it.

    Merges count since the latest full load, from the table's change feed.
    """
    part = table.spec.partition_col
    files = spark.table(table.name).select(part, "_metadata.file_path", "_metadata.file_size").groupBy(part, "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    stored = files.groupBy(part).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    merged = Counter(p for m in table.change_feed(spark).merges() for p in m.partitions)
    merges = spark.createDataFrame(list(merged.items()), "__part string, merges int")
    return stored.join(merges, F.col(part).eqNullSafe(F.col("__part")), "left").select(
        part, "files", "rows", "bytes", F.coalesce("merges", F.lit(0)).alias("merges"))


def field_drift(feed: DataFrame, schema: T.StructType, payload: str = "payload",
                position: Sequence[str] = ("kafka_partition", "kafka_offset"), arrived: str = "kafka_ts") -> DataFrame:
    """The fields of landed records against the registered ones: how many records carry each, and from when to when.

    Names are compared exactly.  Redelivered records count once; payloads that are not one JSON object are ignored.
    """
    records = feed.where(is_one_object(payload)).select(*position, arrived, F.json_object_keys(payload).alias("fields")).dropDuplicates(list(position))
    found = records.select(arrived, F.explode(F.array_distinct("fields")).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min(arrived).alias("first_seen"), F.max(arrived).alias("last_seen"))
    registered = feed.sparkSession.createDataFrame([(n,) for n in schema.names], "field string").withColumn("registered", F.lit(True))
    return registered.join(found, "field", "full").select(
        "field", F.coalesce("registered", F.lit(False)).alias("registered"), F.coalesce("records", F.lit(0)).alias("records"), "first_seen", "last_seen")


def consumer_lag(topic: DataFrame, checkpoint: str, partition: str = "kafka_partition", offset: str = "kafka_offset",
                 arrived: str = "kafka_ts") -> DataFrame:
    """Per topic partition: the last offset that a sync has consumed, the last one landed, and what waits since when.

    ``topic`` reads the landed files; which of them are consumed is taken from the progress that the stream saved in its checkpoint.
    """
    spark = topic.sparkSession
    consumed = consumed_files(spark, checkpoint)
    landed = topic.select(partition, offset, arrived, plain_path(F.col("_metadata.file_path")).alias("file"))
    records = landed.join(consumed, "file", "left").groupBy(partition, offset).agg(
        F.bool_or(F.col("consumed").isNotNull()).alias("consumed"), F.min(arrived).alias(arrived))
    waits = ~F.col("consumed")
    return records.groupBy(partition).agg(
        F.max(F.when(F.col("consumed"), F.col(offset))).alias("consumed_offset"), F.max(offset).alias("landed_offset"),
        F.count_if(waits).alias("waiting_records"), F.min(F.when(waits, F.col(arrived))).alias("waiting_since"))


def compare_columns(source: DataFrame, lake: DataFrame, key: str) -> DataFrame:
    """Per column of the source: keys found on both sides, how many hold different values, and the lowest such key.

    Each side has one row for a key.  Nulls equal each other, and so do NaNs.  A source timestamp is compared with the
    time that the lake's text means, to the microsecond; text that means no time differs from every time.
    """
    names = [c for c in source.columns if c != key]
    right = lake.select(key, *[F.col(f"`{c}`").alias(f"__lake_{c}") for c in names])
    both = source.join(right, key)

    def differs(name: str) -> Column:
        ours, theirs = F.col(f"`{name}`"), F.col(f"`__lake_{name}`")
        if is_timestamp(source.schema[name].dataType) and not is_timestamp(lake.schema[name].dataType):
            meant = theirs.try_cast(source.schema[name].dataType)
            return ~ours.eqNullSafe(meant) | (meant.isNull() & theirs.isNotNull())
        return ~ours.eqNullSafe(theirs)

    found = both.agg(F.count(F.lit(1)).alias("compared"), *[
        F.struct(F.count_if(differs(c)).alias("different"), F.min(F.when(differs(c), F.col(key))).alias("example")).alias(c) for c in names])
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("found")) for c in names])
    return found.select("compared", F.explode(per_column).alias("c")).select(
        "c.column_name", "compared", F.col("c.found.different").alias("different"), F.col("c.found.example").alias(f"example_{key}"))


def lost_changes(decoded: DataFrame, stored: DataFrame, key: str, ordering: str, sequence: Sequence[str],
                 record_key: str = "record_key", arrived: str = "kafka_ts") -> DataFrame:
    """Keys with landed changes that could not be decoded and that no later change has made up for.

    ``stored`` is the lake table with its metadata columns: a row's position names the record that it came from.  A bad
    record is made up for when the key's stored row comes from a record that arrived at the same time or later.  Bad
    records that name no key in plain digits share a row with a null key.  Redelivered records count once.
    """
    plain = F.when(F.col(record_key).rlike(r"^[0-9]+\z"), F.col(record_key).try_cast("bigint"))
    bad = decoded.where(~F.col("__valid")).dropDuplicates(list(sequence)).select(plain.alias(key), arrived)
    named = bad.select(key).distinct()
    held = stored.join(named, key, "left_semi").groupBy(key).agg(F.max(ordering).alias("lake_version"), F.max(SEQ).alias("__position"))
    good = decoded.where("__valid").select(F.array(*[F.col(s).cast("bigint") for s in sequence]).alias("__position"), F.col(arrived).alias("__renewed"))
    held = held.join(good.dropDuplicates(["__position"]), "__position", "left")
    lost = bad.join(held, key, "left").where(F.col("__renewed").isNull() | (F.col("__renewed") < F.col(arrived)))
    return lost.groupBy(key).agg(F.count(F.lit(1)).alias("lost_records"), F.min(arrived).alias("lost_since"),
                                 F.max("lake_version").alias("lake_version"))


def unmatched_references(rows: DataFrame, references: Mapping[str, Column], known: DataFrame, day: Column) -> DataFrame:
    """Values of reference columns that no side table knows, with the rows that hold them and their first and last day.

    ``references`` gives each column's value as text, ``known`` the known values as (``column_name``, ``value``).  Nulls are not
    checked.  Rows are counted per value before anything is joined, so a value held by most rows costs one row for each task.
    """
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in references.items()])
    held = rows.select(day.alias("__day"), F.explode(values).alias("r")).where(F.col("r.value").isNotNull())
    counted = held.groupBy("r.column_name", "r.value").agg(
        F.count(F.lit(1)).alias("orders"), F.min("__day").alias("first_day"), F.max("__day").alias("last_day"))
    return counted.join(known, ["column_name", "value"], "left_anti")
