"""Jobs of the product-label table: full load, its change topic, upserts and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.times import timestamps_to_string
from lakesync.jobs.common import VERSION_RANGE, feed_path, expected_sql, source
from lakesync.operators import aggregates, columns, filters, sampling
from lakesync.operators.windows import precombine as reduce_per_key
from lakesync.plans import checks
from lakesync.plans.lake import LakeTable, bulk_load, lake_table, read_table, upsert
from lakesync.plans.sync import full_load, registry, restart_from_beginning, sync_from_feed
from lakesync.session import Workspace, new_workspace
from lakesync.sources import changes as topic
from lakesync.sources.tables import register_source, table_scan as scan_table
from lakesync.spec import LABELS

LABEL_KEYS = (300000000, 300000004, 300000008, 1)
TIME_COLUMNS = ("adddatetime", "deletedtime", "updatetime")


def labels_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source(spark, tables_dir, "label_snapshot")


def label_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source(spark, tables_dir, "label_feed")


def with_month(df: DataFrame) -> DataFrame:
    """Label rows with ``lake_pt``, the month of their update time's text."""
    return columns.derive_partition(df, LABELS.partition_sql())


# ---------------------------------------------------------------- loads


def load_labels(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> tuple[Workspace, LakeTable]:
    ws = ws or new_workspace(spark, "labels")
    return ws, full_load(spark, ws, LABELS, labels_source(spark, tables_dir))


def full_load_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged label copy into the lake, partitioned by update month.

    Repeated rows and older versions are kept; times become time text; the
    high watermark and a fresh stream checkpoint are saved.
    """
    _, table = load_labels(spark, tables_dir)
    return read_table(spark, table)


def bulk_load_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a lake table with the label rows plus their month, keeping duplicate keys and types."""
    ws = new_workspace(spark, "bulk")
    table = lake_table(ws, LABELS, "label_bulk")
    return bulk_load(spark, table, with_month(labels_source(spark, tables_dir)))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the label table, read by catalog name."""
    register_source(spark, tables_dir, "label_snapshot")
    return scan_table(spark, "label_snapshot")


def stamp_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows as written by the full load (batch 0), with batch id, record key and partition added."""
    return columns.stamp_lineage(with_month(labels_source(spark, tables_dir)), 0, LABELS.key, LABELS.partition_col)


def drop_meta_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored label rows with their metadata columns removed."""
    return columns.drop_meta_columns(stamp_lineage(spark, tables_dir))


def conform_to_wire_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows in change-record shape: declared columns, nullable, millisecond times."""
    rows = labels_source(spark, tables_dir)
    return columns.conform_to_wire_schema(rows, columns.wire_schema(rows.schema))


def register_wire_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive and register the label change-record schema (no rows are read); describe it."""
    ws = new_workspace(spark, "schema")
    schema = labels_source(spark, tables_dir).schema
    stored = registry(spark, ws).register(LABELS.topic, columns.wire_schema(schema))
    return topic.describe_schema(spark, stored)


# ---------------------------------------------------------------- simple reads


def key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the listed label ids, repeats and older versions included."""
    return filters.key_lookup(labels_source(spark, tables_dir), LABELS.key, LABEL_KEYS)


def version_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows whose version lies in the check range, both ends inclusive."""
    return filters.version_range_filter(labels_source(spark, tables_dir), LABELS.ordering, *VERSION_RANGE)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows in total and in the version range."""
    return aggregates.row_count(labels_source(spark, tables_dir), LABELS.ordering, *VERSION_RANGE)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label ids stored more than once, with their row counts."""
    return aggregates.duplicate_keys(labels_source(spark, tables_dir), LABELS.key)


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 10 label rows."""
    return sampling.preview_limit(labels_source(spark, tables_dir), 10)


def sample_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 10 % of the label rows, seed 42."""
    return sampling.sample_percent(labels_source(spark, tables_dir), 10, seed=42)


def sample_random_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 random label rows without replacement, seed 42."""
    return sampling.sample_random_n(labels_source(spark, tables_dir), 100, seed=42)


# ---------------------------------------------------------------- topic


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = label_feed(spark, tables_dir)
    return topic.decode(feed, columns.wire_schema(labels_source(spark, tables_dir).schema), LABELS.key)


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid label change records as typed rows under the label schema."""
    schema = columns.wire_schema(labels_source(spark, tables_dir).schema)
    return topic.valid_rows(decoded_feed(spark, tables_dir), schema, keep=LABELS.sequence)


def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable label records, written to a quarantine table with their reason."""
    ws = new_workspace(spark, "quarantine")
    path = ws.path("quarantine", "label_snapshot")
    topic.invalid_rows(decoded_feed(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def change_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label topic consumed as a stream from its earliest record into a Parquet sink."""
    ws = new_workspace(spark, "stream")
    out = ws.path("consumed", "label_feed")
    query = (topic.change_stream(spark, feed_path(tables_dir, "label_feed")).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ws.path("checkpoints", "label_feed"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(topic.FEED_SCHEMA).parquet(out)


def publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize every label row as a whole-row JSON record and append it to the topic folder."""
    ws = new_workspace(spark, "publish")
    path = ws.path("topics", LABELS.topic)
    rows = timestamps_to_string(labels_source(spark, tables_dir))
    topic.append_records(topic.to_records(rows, LABELS.key), path)
    return topic.read_records(spark, path, "key string, value string")


# ---------------------------------------------------------------- upserts


def synced_labels(spark: SparkSession, tables_dir: str, interval: str | None = None,
                  evolve: bool = False) -> tuple[Workspace, LakeTable]:
    ws, table = load_labels(spark, tables_dir)
    sync_from_feed(spark, ws, table, feed_path(tables_dir, "label_feed"), interval=interval, evolve=evolve)
    return ws, table


def stream_upsert_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then consume the label topic until caught up and upsert by key.

    Invalid records are quarantined; each key with a valid record ends with
    exactly one row, the highest version winning.
    """
    _, table = synced_labels(spark, tables_dir)
    return read_table(spark, table)


def near_real_time_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label sync run with short fixed-interval batches until the topic is exhausted."""
    _, table = synced_labels(spark, tables_dir, interval="1 second")
    return read_table(spark, table)


def schema_evolution_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label sync where newer records carry added fields: the table gains nullable columns."""
    _, table = synced_labels(spark, tables_dir, evolve=True)
    return read_table(spark, table)


def upsert_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every valid label change record as one copy-on-write batch."""
    ws, table = load_labels(spark, tables_dir)
    changes = timestamps_to_string(decode_changes(spark, tables_dir))
    upsert(spark, table, changes, batch_id=1)
    return read_table(spark, table)


def reload_and_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync, repeat the full load, then replay the whole topic twice on fresh checkpoints."""
    ws, table = synced_labels(spark, tables_dir)
    full_load(spark, ws, LABELS, labels_source(spark, tables_dir))
    feed = feed_path(tables_dir, "label_feed")
    sync_from_feed(spark, ws, table, feed)
    sync_from_feed(spark, ws, table, feed, checkpoint=restart_from_beginning(spark, table))
    return read_table(spark, table)


# ---------------------------------------------------------------- checks


def sync_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of the synced label table: rows, keys, repeated keys, deletes, top version."""
    _, table = synced_labels(spark, tables_dir)
    return checks.table_health(read_table(spark, table), LABELS.key, LABELS.ordering)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of source, full copy and synced lake, overall and in the version range."""
    snapshot = labels_source(spark, tables_dir)
    _, table = synced_labels(spark, tables_dir)
    sides = {"source": reduce_per_key(snapshot, LABELS.key, LABELS.ordering), "full_copy": snapshot,
             "lake": read_table(spark, table)}
    return checks.reconcile_counts(sides, LABELS.ordering, *VERSION_RANGE)


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label ids with a valid change older than their stored version, and the version kept."""
    return checks.late_changes(labels_source(spark, tables_dir), decode_changes(spark, tables_dir),
                               LABELS.key, LABELS.ordering)


def time_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole epoch seconds of the source times against the lake's time text, per time column."""
    _, table = load_labels(spark, tables_dir)
    return checks.time_roundtrip(labels_source(spark, tables_dir), read_table(spark, table),
                                 [LABELS.key, LABELS.ordering], TIME_COLUMNS)


# ---------------------------------------------------------------- expected results as DuckDB SQL


DECODED_LABEL_RECORDS_SQL = expected_sql("decoded_label_records")

_LABEL_TIMES_AS_TEXT = ("REPLACE (CAST(adddatetime AS VARCHAR) AS adddatetime, "
                        "CAST(deletedtime AS VARCHAR) AS deletedtime, CAST(updatetime AS VARCHAR) AS updatetime)")

_LABEL_MERGE = """
WITH base AS (
  SELECT *, substr(CAST(updatetime AS VARCHAR), 1, 7) AS lake_pt FROM label_snapshot
), valid AS (
  SELECT * EXCLUDE (kafka_ts, payload, reason{drop}) FROM ({decoded}) WHERE reason IS NULL
), cand AS (
  SELECT *, 0 AS src, CAST(NULL AS INTEGER) AS kp, CAST(NULL AS BIGINT) AS ko
  FROM base WHERE labelid IN (SELECT labelid FROM valid)
  UNION ALL BY NAME
  SELECT * EXCLUDE (kafka_partition, kafka_offset), substr(CAST(updatetime AS VARCHAR), 1, 7) AS lake_pt,
         1 AS src, kafka_partition AS kp, kafka_offset AS ko
  FROM valid
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY labelid
                       ORDER BY modifytimestamp DESC NULLS LAST, src DESC, kp DESC NULLS LAST, ko DESC NULLS LAST) AS rn,
    bool_or(src = 0) OVER (PARTITION BY labelid) AS has_home,
    first_value(lake_pt) OVER (PARTITION BY labelid ORDER BY src, modifytimestamp DESC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS home_pt
  FROM cand
), merged AS (
  SELECT * EXCLUDE (src, kp, ko, rn, has_home, home_pt, lake_pt),
         CASE WHEN has_home THEN home_pt ELSE lake_pt END AS lake_pt
  FROM ranked WHERE rn = 1
  UNION ALL BY NAME
  SELECT * FROM base WHERE labelid NOT IN (SELECT labelid FROM valid)
)
SELECT {columns} FROM merged
"""

# The label lake after the whole topic is merged: for each key with a valid record, the highest
# version (null lowest), a record before a stored row on a tie, then the higher topic position;
# a loaded key keeps the month of its highest-version stored row.
LABEL_LAKE_AFTER_SYNC_SQL = _LABEL_MERGE.format(drop=", labelsource", decoded=DECODED_LABEL_RECORDS_SQL,
                                                columns=f"* {_LABEL_TIMES_AS_TEXT}")

# As above, with the added payload field ``labelsource`` kept as a trailing text column.
LABEL_LAKE_WITH_ADDED_FIELD_SQL = _LABEL_MERGE.format(
    drop="", decoded=DECODED_LABEL_RECORDS_SQL,
    columns=f"* EXCLUDE (labelsource) {_LABEL_TIMES_AS_TEXT}, labelsource")

VALID_LABEL_CHANGES_SQL = (f"SELECT * EXCLUDE (kafka_ts, payload, reason, labelsource) "
                           f"FROM ({DECODED_LABEL_RECORDS_SQL}) WHERE reason IS NULL")

BAD_LABEL_CHANGES_SQL = (f"SELECT kafka_partition, kafka_offset, payload, reason "
                         f"FROM ({DECODED_LABEL_RECORDS_SQL}) WHERE reason IS NOT NULL")

LATE_LABEL_CHANGES_SQL = f"""
WITH valid AS (SELECT labelid, modifytimestamp FROM ({VALID_LABEL_CHANGES_SQL})),
top AS (SELECT labelid, max(modifytimestamp) AS stored_version FROM label_snapshot GROUP BY labelid),
per AS (
  SELECT t.labelid, t.stored_version,
         min(v.modifytimestamp) FILTER (WHERE v.modifytimestamp < t.stored_version) AS late_version,
         max(v.modifytimestamp) AS change_top
  FROM top t JOIN valid v ON v.labelid = t.labelid GROUP BY t.labelid, t.stored_version
)
SELECT labelid, stored_version, late_version, greatest(stored_version, change_top) AS kept_version
FROM per WHERE late_version IS NOT NULL
"""

LABEL_SYNC_HEALTH_SQL = f"""
WITH per AS (
  SELECT labelid, count(*) AS n, count_if(sysevent = 'DELETE') AS d, max(modifytimestamp) AS mv
  FROM ({LABEL_LAKE_AFTER_SYNC_SQL}) GROUP BY labelid
)
SELECT 'lake_rows' AS "check", CAST(sum(n) AS BIGINT) AS value FROM per
UNION ALL SELECT 'distinct_keys', count(labelid) FROM per
UNION ALL SELECT 'duplicate_keys', count_if(n > 1) FROM per
UNION ALL SELECT 'deleted_rows', CAST(sum(d) AS BIGINT) FROM per
UNION ALL SELECT 'max_version', max(mv) FROM per
"""

LABEL_RECONCILIATION_SQL = f"""
WITH src AS (
  SELECT * FROM label_snapshot
  QUALIFY row_number() OVER (PARTITION BY labelid ORDER BY modifytimestamp DESC) = 1
), c AS (
  SELECT 'source' AS side, count(*) AS total_rows,
         count_if(modifytimestamp BETWEEN 5700000000000 AND 5800000000000) AS range_rows FROM src
  UNION ALL
  SELECT 'full_copy', count(*), count_if(modifytimestamp BETWEEN 5700000000000 AND 5800000000000)
  FROM label_snapshot
  UNION ALL
  SELECT 'lake', count(*), count_if(modifytimestamp BETWEEN 5700000000000 AND 5800000000000)
  FROM ({LABEL_LAKE_AFTER_SYNC_SQL})
)
SELECT side, total_rows, range_rows,
       total_rows - (SELECT total_rows FROM c WHERE side = 'source') AS total_diff,
       range_rows - (SELECT range_rows FROM c WHERE side = 'source') AS range_diff
FROM c
"""


def upsert_rewrite_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions a sync of the whole label topic would rewrite, with the rows and keys involved."""
    stored = with_month(labels_source(spark, tables_dir))
    changes = columns.derive_partition(decode_changes(spark, tables_dir), LABELS.partition_sql())
    return checks.rewrite_plan(stored, changes, LABELS.key, LABELS.partition_col, [LABELS.ordering, *LABELS.sequence])


def feed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of the label feed: records, offsets, arrivals and the longest arrival delay."""
    return checks.feed_lag(decoded_feed(spark, tables_dir))


UPSERT_REWRITE_PLAN_SQL = f"""
WITH stored AS (SELECT labelid, substr(CAST(updatetime AS VARCHAR), 1, 7) AS lake_pt FROM label_snapshot),
changes AS (
  SELECT labelid, substr(CAST(updatetime AS VARCHAR), 1, 7) AS own FROM ({VALID_LABEL_CHANGES_SQL})
  QUALIFY row_number() OVER (PARTITION BY labelid ORDER BY modifytimestamp DESC NULLS LAST,
    kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST) = 1
),
per_part AS (
  SELECT s.lake_pt, count(*) AS stored_rows, count(c.labelid) AS touched_rows
  FROM stored s LEFT JOIN changes c ON c.labelid = s.labelid GROUP BY s.lake_pt
),
new_keys AS (
  SELECT own AS lake_pt, count(*) AS new_keys FROM changes
  WHERE labelid NOT IN (SELECT labelid FROM stored) GROUP BY own
)
SELECT coalesce(p.lake_pt, n.lake_pt) AS lake_pt, coalesce(p.stored_rows, 0) AS stored_rows,
       coalesce(p.touched_rows, 0) AS touched_rows, coalesce(n.new_keys, 0) AS new_keys,
       coalesce(p.touched_rows, 0) > 0 OR coalesce(n.new_keys, 0) > 0 AS rewritten
FROM per_part p FULL JOIN new_keys n ON p.lake_pt IS NOT DISTINCT FROM n.lake_pt
"""

FEED_LAG_SQL = f"""
SELECT kafka_partition, count(*) AS records, count_if(reason IS NULL) AS valid_records,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival,
       max(CASE WHEN reason IS NULL THEN
         CAST(floor(epoch(kafka_ts)) AS BIGINT) - CAST(floor(epoch(updatetime)) AS BIGINT) END) AS max_delay_seconds
FROM ({DECODED_LABEL_RECORDS_SQL}) GROUP BY kafka_partition
"""


def key_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label ids whose presence, highest version or number of rows differs between the staged copy and the synced lake."""
    _, table = synced_labels(spark, tables_dir)
    return checks.key_differences(labels_source(spark, tables_dir), read_table(spark, table),
                                  LABELS.key, LABELS.ordering)


LABEL_KEY_DIFFERENCES_SQL = f"""
WITH s AS (SELECT labelid, count(*) AS source_rows, max(modifytimestamp) AS source_version
           FROM label_snapshot GROUP BY labelid),
l AS (SELECT labelid, count(*) AS lake_rows, max(modifytimestamp) AS lake_version
      FROM ({LABEL_LAKE_AFTER_SYNC_SQL}) GROUP BY labelid),
j AS (
  SELECT coalesce(s.labelid, l.labelid) AS labelid,
    CASE WHEN l.labelid IS NULL THEN 'source_only' WHEN s.labelid IS NULL THEN 'lake_only'
         WHEN s.source_version IS DISTINCT FROM l.lake_version THEN 'version_differs'
         WHEN s.source_rows <> l.lake_rows THEN 'rows_differ' END AS difference,
    s.source_version, l.lake_version, coalesce(s.source_rows, 0) AS source_rows, coalesce(l.lake_rows, 0) AS lake_rows
  FROM s FULL JOIN l ON s.labelid = l.labelid
)
SELECT * FROM j WHERE difference IS NOT NULL
"""


def lost_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels whose undecodable changes no later change has made up for, to be asked for again at the source."""
    _, table = synced_labels(spark, tables_dir)
    return checks.lost_changes(decoded_feed(spark, tables_dir), spark.table(table.name), LABELS.key, LABELS.ordering, LABELS.sequence)


_SYNCED_LABEL_ARRIVALS = _LABEL_MERGE.replace("EXCLUDE (kafka_ts, ", "EXCLUDE (").format(
    drop=", labelsource", decoded=DECODED_LABEL_RECORDS_SQL, columns="labelid, modifytimestamp, kafka_ts")

LOST_LABEL_CHANGES_SQL = f"""
WITH lake AS (SELECT labelid, max(modifytimestamp) AS version, max(kafka_ts) AS renewed FROM ({_SYNCED_LABEL_ARRIVALS}) GROUP BY labelid),
bad AS (
  SELECT DISTINCT kafka_partition, kafka_offset, f.kafka_ts,
         CASE WHEN regexp_full_match(f.record_key, '[0-9]+') THEN TRY_CAST(f.record_key AS BIGINT) END AS labelid
  FROM ({DECODED_LABEL_RECORDS_SQL}) d JOIN label_feed f USING (kafka_partition, kafka_offset) WHERE d.reason IS NOT NULL
)
SELECT b.labelid, count(*) AS lost_records, min(b.kafka_ts) AS lost_since, max(l.version) AS lake_version
FROM bad b LEFT JOIN lake l ON l.labelid = b.labelid
WHERE l.renewed IS NULL OR l.renewed < b.kafka_ts GROUP BY b.labelid
"""


# Arrival times between which the label changes of partition_health are merged, a batch each.
MERGE_TIMES = (dt.datetime(2020, 12, 9), dt.datetime(2020, 12, 17), dt.datetime(2020, 12, 25))


def partition_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows, bytes and merges of every label partition after four merges of the topic, about one a week."""
    _, table = load_labels(spark, tables_dir)
    schema = columns.wire_schema(labels_source(spark, tables_dir).schema)
    changes = timestamps_to_string(topic.valid_rows(decoded_feed(spark, tables_dir), schema, keep=(*LABELS.sequence, "kafka_ts")))
    for number, (since, until) in enumerate(zip((None, *MERGE_TIMES), (*MERGE_TIMES, None)), 1):
        arrived = F.col("kafka_ts")
        part = changes if since is None else changes.where(arrived >= str(since))
        upsert(spark, table, (part if until is None else part.where(arrived < str(until))).drop("kafka_ts"), batch_id=number)
    return checks.partition_health(spark, table)


def field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the landed label records against the registered label schema."""
    return checks.field_drift(label_feed(spark, tables_dir), columns.wire_schema(labels_source(spark, tables_dir).schema))
