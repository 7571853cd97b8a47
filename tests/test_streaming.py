"""The label sync as a stream with many micro-batches, a restart and a full replay."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesync.jobs import labels
from lakesync.plans.lake import read_table
from lakesync.plans.sync import restart_from_beginning, sync_from_feed, topic_path
from lakesync.spec import LABELS
from support import assert_same, data_dir, duck


def test_many_batches_restart_and_replay_equal_one_merge(spark):
    tables = data_dir("sf0.01")
    ws, table = labels.load_labels(spark, tables)
    topic = topic_path(ws, LABELS)
    feed = labels.label_feed(spark, tables)
    # The topic receives the feed as four files in arrival order.
    arrival = Window.orderBy("kafka_ts", "kafka_partition", "kafka_offset")
    quarter = feed.select(F.ntile(4).over(arrival).alias("q"), "*")
    for q in (1, 2):
        quarter.where(F.col("q") == q).drop("q").coalesce(1).write.mode("append").parquet(topic)
    first = sync_from_feed(spark, ws, table, topic, interval="1 second", max_files_per_trigger=1)
    for q in (3, 4):
        quarter.where(F.col("q") == q).drop("q").coalesce(1).write.mode("append").parquet(topic)
    second = sync_from_feed(spark, ws, table, topic, interval="1 second", max_files_per_trigger=1)
    assert first.records + second.records == feed.count()
    assert sum(1 for u in first.upserts + second.upserts) >= 4
    assert_same(read_table(spark, table), duck(tables), labels.LABEL_LAKE_AFTER_SYNC_SQL)

    sync_from_feed(spark, ws, table, topic, checkpoint=restart_from_beginning(spark, table))
    assert_same(read_table(spark, table), duck(tables), labels.LABEL_LAKE_AFTER_SYNC_SQL)
