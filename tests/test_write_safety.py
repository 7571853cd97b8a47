"""Writes that must not lose rows: repeated batches, reloads, appends after merges, failed loads, and odd records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.plans import checks, lake, sync
from lakesync.sources import changes as topic
from lakesync.spec import MERGE_ON_READ
from test_merge_rules import SPEC, content, rows, stored


def test_two_batches_with_default_names_both_apply(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "b")]), 1)
    lake.upsert(spark, table, rows(spark, [(2, 1, "Feb", "x")]), 1)
    assert content(spark, table) == [(1, 6, "Jan", "b"), (2, 1, "Feb", "x")]


def test_a_named_batch_applies_again_after_a_reload(spark):
    table = stored(spark)
    for _ in range(2):
        base = spark.createDataFrame([(1, 5, "Jan", "a")], "k bigint, v bigint, m string, x string")
        lake.bulk_load(spark, table, lake.to_lake_shape(base, table.spec))
        lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "b")]), 1, commit_id="daily")
        assert content(spark, table) == [(1, 6, "Jan", "b")]


def test_rows_appended_after_a_merge_are_visible(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "b")]), 1)
    lake.append_files(lake.to_lake_shape(rows(spark, [(2, 1, "Jan", "new"), (3, 1, "Mar", "new")]), table.spec), table, 2)
    lake.publish(spark, table)
    assert content(spark, table) == [(1, 6, "Jan", "b"), (2, 1, "Jan", "new"), (3, 1, "Mar", "new")]


def test_a_failed_load_leaves_the_old_table(spark):
    table = stored(spark)
    broken = spark.createDataFrame([(9, 1, "Jan", "z")], "k bigint, v bigint, m string, x string") \
        .withColumn("x", F.when(F.col("k") == 9, F.raise_error(F.lit("source lost"))).otherwise(F.col("x")))
    with pytest.raises(PySparkException):
        lake.bulk_load(spark, table, lake.to_lake_shape(broken, table.spec))
    assert content(spark, table) == [(1, 5, "Jan", "a")]


def test_a_merge_on_read_table_reads_the_same_before_and_after_compaction(spark):
    first = rows(spark, [(1, 6, "Feb", "b"), (2, 1, "Feb", "x")])
    second = rows(spark, [(2, 2, "Mar", "y"), (1, 4, "Jan", "late")], seq_start=100)
    table = stored(spark, SPEC.with_options(table_type=MERGE_ON_READ))
    base = spark.table(table.name).inputFiles()
    lake.upsert(spark, table, first, 1, commit_id="one")
    lake.upsert(spark, table, first, 1, commit_id="one")
    lake.upsert(spark, table, second, 2)
    with pytest.raises(lake.NullKeyError):
        lake.upsert(spark, table, rows(spark, [(None, 1, "Jan", "n")]), 3)
    merged = [(1, 6, "Jan", "b"), (2, 2, "Mar", "y")]
    assert content(spark, table) == merged and spark.table(table.name).inputFiles() == base
    lake.compact(spark, table, 3)
    assert content(spark, table) == merged and spark.table(table.name).where("k = 2").count() == 1
    assert lake.compact(spark, table, 4) == []
    lake.upsert(spark, table, rows(spark, [(3, 1, "Jan", "z")]), 5)
    assert content(spark, table) == [*merged, (3, 1, "Jan", "z")]
    lake.bulk_load(spark, table, lake.to_lake_shape(rows(spark, [(9, 1, "Jan", "new")]).drop("seq"), table.spec))
    assert content(spark, table) == [(9, 1, "Jan", "new")]


def test_a_compaction_that_crashed_is_finished_by_the_next(spark, monkeypatch):
    table = stored(spark, SPEC.with_options(table_type=MERGE_ON_READ))
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "b")]), 1)
    apply = lake.apply_partitions
    monkeypatch.setattr(lake, "apply_partitions", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lake.compact(spark, table, 2)
    monkeypatch.setattr(lake, "apply_partitions", apply)
    lake.upsert(spark, table, rows(spark, [(1, 7, "Jan", "c")]), 3)
    assert content(spark, table) == [(1, 7, "Jan", "c")]
    lake.compact(spark, table, 4)
    assert [tuple(r) for r in spark.table(table.name).select("k", "v", "x").collect()] == [(1, 7, "c")]


def test_merge_on_read_without_a_log_is_the_base(spark):
    table = stored(spark)
    assert [tuple(r)[:2] for r in lake.merge_on_read(spark, table).select("k", "v").collect()] == [(1, 5)]


# Payloads made up for the test, several of them broken on purpose.
@pytest.mark.parametrize("payload, valid", [
    ('{"k": 1, "x": "a"}', True), (' {"k": 1}', True), ('{"k": 1} trailing', False), ('{"k": 1}{"k": 2}', False),
    ('{"k": 1},{"k": 2}', False), ('[{"k": 1}]', False), ('{"k": null}', False), ('{"k": "one"}', False),
    ('{"k": 1', False), ("", False), (None, False)])
def test_only_single_objects_with_a_key_are_decoded(spark, payload, valid):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert topic.decode(df, T.StructType.fromDDL("k bigint, x string"), "k").first()["__valid"] is valid


def test_new_fields_are_found_behind_a_space_and_not_by_case_alone(spark):
    # Made-up payloads.
    feed = spark.createDataFrame([(' {"k": 1, "added": 2}',), ('{"k": 1, "X": 3}',)], "payload string")
    assert sync.discover_fields(spark, feed, T.StructType.fromDDL("k bigint, x string")) == ["added"]


@pytest.mark.parametrize("texts, mismatches", [
    (["2020-01-01 00:00:01", "2020-01-01 00:00:01"], 0), (["2020-01-01 00:00:01", "2020-01-01 00:00:02"], 1),
    (["2020-01-01 00:00:01"], 1), (["2020-01-01 00:00:01", "damaged"], 1)])
def test_every_copy_of_a_time_is_checked(spark, texts, mismatches):
    source = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 0, 0, 1))] * 2, "k int, t timestamp_ntz")
    copy = spark.createDataFrame([(1, t) for t in texts], "k int, t string")
    assert [tuple(r) for r in checks.time_roundtrip(source, copy, ["k"], ["t"]).collect()] == [("t", 2, mismatches)]
