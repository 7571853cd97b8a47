"""Sync flows: full load, change extraction and publishing, and consuming changes.

Producing side: ``poll`` extracts rows above the saved offset in change-record
shape and ``publish`` appends them to the table's topic, saving the offset
only after the append.  Consuming side: a stream over the topic decodes each
micro-batch under the registered schema and upserts it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.times import timestamps_to_string
from lakesync.operators.columns import wire_schema
from lakesync.plans.lake import LakeTable, bulk_load_with_watermark, lake_table, read_table, to_lake_shape, undo_merges, upsert
from lakesync.plans.state import StateStore
from lakesync.session import Workspace
from lakesync.sources import changes as topic
from lakesync.sources.extract import Poll, above, poll_pages, upper_bound, wire_rows
from lakesync.spec import TableSpec
from lakesync.streaming.consumer import StreamRun, run_upsert_stream

CHECKPOINT_COLUMN = "checkpoint"


def registry(spark: SparkSession, ws: Workspace) -> topic.SchemaRegistry:
    return topic.SchemaRegistry(spark, ws.path("registry"))


def topic_path(ws: Workspace, spec: TableSpec) -> str:
    return ws.path("topics", spec.topic or spec.name)


def full_load(spark: SparkSession, ws: Workspace, spec: TableSpec, source: DataFrame,
              name: str | None = None) -> LakeTable:
    """Load a whole source table into its lake table and record where polling starts.

    Times become time text and the partition column is derived; any earlier
    content is replaced.  The largest ordering value is saved as the high
    watermark, the change-record schema is registered, and a fresh stream
    checkpoint is assigned, so the next consumer run starts at the beginning
    of the topic.
    """
    table = lake_table(ws, spec, name)
    _, mark = bulk_load_with_watermark(spark, table, to_lake_shape(source, spec))
    table.state(spark).put(spec.name, spec.ordering, mark, checkpoint=table.new_checkpoint())
    registry(spark, ws).register(spec.topic or spec.name, wire_schema(source.schema))
    return table


def stream_checkpoint(spark: SparkSession, table: LakeTable) -> str:
    """The consumer checkpoint assigned by the latest full load; a new one is saved if there is none."""
    row = table.state(spark).get(table.spec.name, table.spec.ordering)
    return row[CHECKPOINT_COLUMN] if row is not None and row[CHECKPOINT_COLUMN] else restart_from_beginning(spark, table)


def restart_from_beginning(spark: SparkSession, table: LakeTable) -> str:
    """Assign a fresh checkpoint so the next run replays the topic from its earliest record."""
    state = table.state(spark)
    row = state.get(table.spec.name, table.spec.ordering)
    checkpoint = table.new_checkpoint()
    state.put(table.spec.name, table.spec.ordering, None if row is None else row["value"], checkpoint=checkpoint)
    return checkpoint


# ---------------------------------------------------------------- labels: landed topic


def feed_decoder(schema: T.StructType, spec: TableSpec, widen: Callable[[DataFrame], T.StructType] | None = None):
    """Decode landed topic records into change rows (lake shape) and rejected records.

    ``widen`` gives the schema to use for a batch, after new fields were registered.
    """

    base_schema = schema

    def decode_batch(batch: DataFrame):
        schema = widen(batch) if widen else base_schema
        decoded = topic.decode(batch, schema, spec.key)
        rows = topic.valid_rows(decoded, schema, keep=spec.sequence)
        return timestamps_to_string(rows), topic.invalid_rows(decoded, keep=spec.sequence)

    return decode_batch


def sync_from_feed(spark: SparkSession, ws: Workspace, table: LakeTable, feed_path: str,
                   interval: str | None = None, checkpoint: str | None = None, evolve: bool = False,
                   schema: T.StructType | None = None, max_files_per_trigger: int | None = None,
                   wanted: Callable[[str], bool] = lambda field: True) -> StreamRun:
    """Consume the table's topic until caught up and upsert every batch.

    Invalid records go to the table's quarantine folder.  Without a
    ``checkpoint`` the one assigned by the latest full load is used.  With ``evolve`` each micro-batch is first
    searched for new fields; those that are ``wanted`` are registered and become nullable text columns.
    """
    spec = table.spec
    schema = schema or registry(spark, ws).latest(spec.topic or spec.name)

    def widen(batch: DataFrame) -> T.StructType:
        known = registry(spark, ws).latest(spec.topic or spec.name)
        return widen_schema(spark, ws, spec, [f for f in discover_fields(spark, batch, known) if wanted(f)])

    stream = topic.change_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger)
    return run_upsert_stream(table, stream, feed_decoder(schema, spec, widen if evolve else None), checkpoint or stream_checkpoint(spark, table),
                             quarantine=table.quarantine(), evolve=evolve, interval=interval)


def discover_fields(spark: SparkSession, feed: DataFrame, schema: T.StructType, payload: str = "payload") -> list[str]:
    """Top-level payload fields that the registered schema lacks (a small, distinct set).

    Names that differ from a known one, or from each other, only in case are no columns of their own
    in a table; they are ignored, as decoding ignores them.
    """
    keys = (feed.where(topic.is_one_object(payload))
            .select(F.explode(F.json_object_keys(F.col(payload))).alias("k")).distinct())
    known = {f.name.lower() for f in schema.fields}
    found = {}
    for name in sorted(r["k"] for r in keys.collect()):
        if name.lower() not in known:
            found[name.lower()] = name
    return sorted(found.values())


def widen_schema(spark: SparkSession, ws: Workspace, spec: TableSpec, fields: list[str]) -> T.StructType:
    """Register a new schema version with added nullable text fields."""
    reg = registry(spark, ws)
    current = reg.latest(spec.topic or spec.name)
    if not fields:
        return current
    return reg.register(spec.topic or spec.name,
                        T.StructType(current.fields + [T.StructField(f, T.StringType(), True) for f in fields]))


# ---------------------------------------------------------------- orders: poll, publish, consume


@dataclass(frozen=True)
class Published:
    poll: Poll
    records: DataFrame


def publish_poll(spark: SparkSession, ws: Workspace, spec: TableSpec, source: DataFrame, state: StateStore,
                 last: int | None = None) -> Published:
    """Poll ``(last, hi]``, append the rows as records to the topic, then save ``hi``.

    The change-record schema of the polled rows is registered for consumers.
    Records carry the offset column beside key and value.
    """
    col = spec.offset_column
    last = state.value(spec.name, col, 0) if last is None else last
    hi = upper_bound(source, col, last)
    path = topic_path(ws, spec)
    rows = wire_rows(source.where(above(col, last, hi) if hi is not None else F.lit(False)), spec)
    registry(spark, ws).register(f"{spec.topic or spec.name}.wire", rows.schema)
    if hi is None:
        return Published(Poll(rows, last, None), spark.createDataFrame([], f"{col} bigint, key string, value string"))
    topic.append_records(topic.to_records(rows, spec.key, keep=(col,)).withColumn("poll_hi", F.lit(hi).cast("long")),
                         path)
    state.put(spec.name, col, hi)
    records = topic.read_records(spark, path, f"{col} bigint, key string, value string, poll_hi bigint")
    return Published(Poll(rows, last, hi), records.where(F.col("poll_hi") == hi).drop("poll_hi"))


def page_path(ws: Workspace, spec: TableSpec) -> str:
    """A paged topic lies beside the plain one, because its readers go by the list of published pages."""
    return f"{topic_path(ws, spec)}.pages"


def publish_pages(spark: SparkSession, ws: Workspace, spec: TableSpec, source: DataFrame, state: StateStore,
                  page_size: int = 100_000) -> None:
    """Publish a backlog in pages of whole rows, lowest offsets first, and save the offset after each page.

    A run that breaks off resumes above the saved offset.  A page that was out before its offset was saved is then published
    again in its own place, so readers miss no change and see none twice.
    """
    registry(spark, ws).register(f"{spec.topic or spec.name}.wire", wire_rows(source, spec).schema)

    def deliver(rows: DataFrame) -> None:
        records = topic.to_records(rows, spec.key, keep=(spec.offset_column,))
        topic.publish_page(records, page_path(ws, spec), state.value(spec.name, spec.offset_column, 0))

    poll_pages(spark, source, spec, state, ws.path("pages"), page_size, deliver=deliver)


def published_changes(spark: SparkSession, ws: Workspace, spec: TableSpec) -> DataFrame:
    """The changes that readers of a paged topic see, with the page that each came in."""
    schema = registry(spark, ws).latest(f"{spec.topic or spec.name}.wire")
    records = topic.read_pages(spark, page_path(ws, spec), f"{spec.offset_column} bigint, key string, value string")
    return topic.parse_records(records.select("page", "value"), schema).select(*schema.names, "page")


def record_decoder(schema: T.StructType):
    """Parse published records back into change rows; they are never malformed."""

    def decode_batch(batch: DataFrame):
        rows = topic.parse_records(batch.select("value"), schema)
        return rows, None

    return decode_batch


def consume_published(spark: SparkSession, ws: Workspace, table: LakeTable, checkpoint: str | None = None,
                      interval: str | None = None) -> StreamRun:
    """Upsert the records published to the table's topic, resuming from the checkpoint."""
    spec = table.spec
    schema = registry(spark, ws).latest(f"{spec.topic or spec.name}.wire")
    stream = topic.change_stream(spark, topic_path(ws, spec),
                                 f"{spec.offset_column} bigint, key string, value string, poll_hi bigint")
    return run_upsert_stream(table, stream, record_decoder(schema), checkpoint or stream_checkpoint(spark, table),
                             interval=interval)


def lake_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed change rows in lake shape: times as text, sequence columns kept for ties."""
    return to_lake_shape(feed, spec)


def batch_upsert(spark: SparkSession, table: LakeTable, feed: DataFrame, batch_id: int = 1,
                 commit_id: str | None = None) -> DataFrame:
    """Apply typed change rows to the lake table as one keyed batch."""
    upsert(spark, table, lake_changes(feed, table.spec), batch_id=batch_id, commit_id=commit_id)
    return read_table(spark, table)


def merge_new_changes(spark: SparkSession, table: LakeTable, source: DataFrame, upto: int | None = None, batch_id: int = 1) -> int:
    """Merge the source's changes above the saved offset, at most ``upto``, as one batch; then save the new offset.

    Returns the number of the merge in the table's change feed, to which ``undo_sync`` can return.
    """
    spec, state, feed = table.spec, table.state(spark), table.change_feed(spark)
    last = state.value(spec.name, spec.offset_column, 0)
    hi = upper_bound(source if upto is None else source.where(F.col(spec.offset_column) <= upto), spec.offset_column, last)
    if hi is not None:
        batch_upsert(spark, table, source.where(above(spec.offset_column, last, hi)), batch_id)
        feed.save_offset(hi)
        state.put(spec.name, spec.offset_column, hi)
    return feed.latest()


def undo_sync(spark: SparkSession, table: LakeTable, merge: int) -> tuple:
    """Return the table and the saved offset to where they were after a merge; the next sync takes up the same changes again.

    Neither the source nor the topic is read.  Repeating it changes nothing.  Returns the partitions put back.
    """
    feed, spec = table.change_feed(spark), table.spec
    offset = feed.offset(merge)
    moved = undo_merges(spark, table, merge)
    feed.save_offset(offset)
    table.state(spark).put(spec.name, spec.offset_column, offset)
    return moved


def typed_change_decoder(spec: TableSpec):
    def decode_batch(batch: DataFrame):
        return lake_changes(batch, spec), None

    return decode_batch


def stream_typed_changes(spark: SparkSession, table: LakeTable, feed_path: str, schema: T.StructType,
                         max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> StreamRun:
    """Consume typed change rows (a folder of Parquet files) as a stream, upserting each batch."""
    stream = topic.change_stream(spark, feed_path, schema, max_files_per_trigger=max_files_per_trigger)
    return run_upsert_stream(table, stream, typed_change_decoder(table.spec),
                             checkpoint or stream_checkpoint(spark, table))
