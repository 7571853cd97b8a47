"""What merges leave alone, what they tell readers, and compactions that meet a writer; on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lakesync.plans import checks, lake, sales, sync
from lakesync.session import new_workspace
from lakesync.sources import changes as topic
from lakesync.spec import MERGE_ON_READ, OVERWRITE_LATE, TableSpec
from test_merge_rules import SPEC, content, rows, stored

TWO_MONTHS = ((1, 5, "Jan", "a"), (2, 5, "Jan", "b"), (3, 5, "Feb", "c"))


def files(spark, table):
    return sorted(spark.table(table.name).inputFiles())


def test_a_batch_written_during_a_compaction_is_kept(spark, monkeypatch):
    table = stored(spark, SPEC.with_options(table_type=MERGE_ON_READ))
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "b")]), 1)
    merge = lake._merge

    def merge_and_write(*args, **kwargs):
        lake.upsert(spark, table, rows(spark, [(2, 1, "Feb", "meanwhile")], seq_start=50), 2)
        return merge(*args, **kwargs)

    monkeypatch.setattr(lake, "_merge", merge_and_write)
    lake.compact(spark, table, 3)
    monkeypatch.setattr(lake, "_merge", merge)
    assert content(spark, table) == [(1, 6, "Jan", "b"), (2, 1, "Feb", "meanwhile")]
    assert {r.k: r.stored_in for r in lake.merge_on_read(spark, table, "stored_in").collect()} == {1: "base", 2: "log"}
    lake.compact(spark, table, 4)
    assert {r.k: r.stored_in for r in lake.merge_on_read(spark, table, "stored_in").collect()} == {1: "base", 2: "base"}


def test_the_latest_logged_batch_wins_where_every_change_does(spark):
    table = stored(spark, SPEC.with_options(table_type=MERGE_ON_READ, late=OVERWRITE_LATE))
    lake.upsert(spark, table, rows(spark, [(1, 9, "Jan", "first")]), 1)
    lake.upsert(spark, table, rows(spark, [(1, 2, "Jan", "second")]), 2)
    assert content(spark, table) == [(1, 2, "Jan", "second")]
    lake.compact(spark, table, 3)
    assert content(spark, table) == [(1, 2, "Jan", "second")]


def test_changes_that_lose_and_repeated_batches_replace_no_file(spark):
    table = stored(spark, data=TWO_MONTHS)
    before = files(spark, table)
    lake.upsert(spark, table, rows(spark, [(1, 4, "Jan", "late")]), 1)
    assert files(spark, table) == before
    for _ in range(2):
        lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "new"), (3, 1, "Feb", "late")]), 2)
        assert content(spark, table) == [(1, 6, "Jan", "new"), (2, 5, "Jan", "b"), (3, 5, "Feb", "c")]
    assert [m.partitions for m in table.change_feed(spark).merges()] == [(), ("Jan",), ()]


def test_surplus_copies_go_without_touching_the_partition_of_the_winner(spark):
    table = stored(spark, data=((1, 5, "Jan", "a"), (1, 4, "Feb", "old"), (2, 1, "Feb", "b"), (1, 3, "Mar", "older")))
    lake.upsert(spark, table, rows(spark, [(1, 2, "Apr", "late")]), 1)
    assert content(spark, table) == [(1, 5, "Jan", "a"), (2, 1, "Feb", "b")]
    assert table.change_feed(spark).merges()[0].partitions == ("Feb", "Mar")
    assert lake.changes_after(spark, table, 0).count() == 0


def test_the_change_feed_gives_new_rows_and_those_before_them(spark):
    table = stored(spark, data=TWO_MONTHS)
    assert lake.changes_after(spark, table, 0).count() == 0
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "x"), (4, 1, "Apr", "n")]), 1)
    lake.upsert(spark, table, rows(spark, [(1, 7, "Jan", "y"), (3, 5, "Feb", "same version")], seq_start=50), 2)

    def told(after):
        return sorted((r.k, r.v, r.x, r.before and r.before.v) for r in lake.changes_after(spark, table, after).collect())

    assert told(0) == [(1, 7, "y", 5), (3, 5, "same version", 5), (4, 1, "n", None)]
    assert told(1) == [(1, 7, "y", 6), (3, 5, "same version", 5)] and told(2) == []


def test_a_column_is_set_whatever_the_version_and_only_where_it_differs(spark):
    table = stored(spark, data=TWO_MONTHS)
    keys = spark.createDataFrame([(1,), (1,), (9,)], "k bigint")
    february = {f for f in files(spark, table) if "Feb" in f}
    assert lake.set_column(spark, table, keys, "x", "DELETE").partitions == ("Jan",)
    assert content(spark, table) == [(1, 5, "Jan", "DELETE"), (2, 5, "Jan", "b"), (3, 5, "Feb", "c")]
    assert february <= set(files(spark, table)) and lake.set_column(spark, table, keys, "x", "DELETE").partitions == ()


def test_partition_health_counts_files_in_use_and_merges(spark):
    table = stored(spark, data=TWO_MONTHS)
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "x"), (5, 1, None, "n")]), 1)
    lake.upsert(spark, table, rows(spark, [(1, 7, "Jan", "x")], seq_start=50), 2)
    found = {r.lake_pt: r for r in checks.partition_health(spark, table).collect()}
    assert {p: (r.rows, r.merges) for p, r in found.items()} == {"Jan": (2, 2), "Feb": (1, 0), None: (1, 1)}
    assert sum(r.files for r in found.values()) == len(files(spark, table)) and all(r.bytes > 0 for r in found.values())


ORDERS = TableSpec("o", "id", "v", "importdatetime", sequence=("seq",))
ORDER_COLUMNS = "id string, v bigint, importdatetime string, sysevent string, flytdetailshop string, totalprice decimal(19,4)"


def test_a_refresh_replaces_only_changed_days_and_drops_empty_ones(spark):
    def order(number, day, event=None, price=2, version=1):
        return f"o{number}", version, f"2020-01-0{day} 10:00:00", event, " one ", Decimal(price)

    ws = new_workspace(spark, "sales")
    table = lake.lake_table(ws, ORDERS)
    base = spark.createDataFrame([order(1, 1), order(2, 2), order(3, 3), order(4, 3)], ORDER_COLUMNS)
    lake.bulk_load(spark, table, lake.to_lake_shape(base, ORDERS))
    shops = spark.createDataFrame([(6, "One", "ONE", 7), (6, "one ", "one", 7), (6, "one", "x", None)], "companyid int, ebayname string, n string, category int")
    rates = spark.createDataFrame([("USD", dt.datetime(2020, 1, 4), Decimal(4))], "code string, updatetime timestamp_ntz, ratecn decimal(18,6)")
    report = ws.table_name("sales")
    sales.build_sales_days(spark, table, shops, rates, report)
    kept = {f for f in spark.table(report).inputFiles() if "01-02" in f}
    changes = spark.createDataFrame([order(1, 1, "DELETE", version=2), order(3, 4, price=8, version=2)], ORDER_COLUMNS)
    lake.upsert(spark, table, changes.withColumn("seq", F.lit(1)), 1)
    found = sales.refresh_sales_days(spark, table, shops, rates, report, 0)
    got = sorted((r.part_dt.day, r.platform_id or 0, r.orders, r.pay_amount, r.pay_amount_cn, r.refreshed) for r in found.collect())
    assert got == [(2, 0, 1, 2, None, False), (2, 7, 1, 2, None, False), (3, 0, 1, 2, None, True), (3, 7, 1, 2, None, True),
                   (4, 0, 1, 8, 2, True), (4, 7, 1, 8, 2, True)]
    assert kept and kept <= set(spark.table(report).inputFiles())


def test_new_fields_become_columns_in_the_batch_that_brings_them(spark):
    spec = TableSpec("t", "k", "v", "m", partition_expr="m", sequence=("kafka_partition", "kafka_offset"), topic="t")
    ws = new_workspace(spark, "drift")
    table = sync.full_load(spark, ws, spec, spark.createDataFrame([(1, 1, "Jan")], "k bigint, v bigint, m string"))
    # Made-up payloads.
    for offset, payload in enumerate(['{"k": 1, "v": 2, "m": "Jan"}', '{"k": 2, "v": 1, "m": "Jan", "added": "x", "noise": "y"}']):
        landed = spark.createDataFrame([(0, offset, dt.datetime(2020, 1, 1), "t", "k", payload)], topic.FEED_SCHEMA)
        landed.coalesce(1).write.mode("append").parquet(sync.topic_path(ws, spec))
    sync.sync_from_feed(spark, ws, table, sync.topic_path(ws, spec), evolve=True, max_files_per_trigger=1, wanted=lambda f: f != "noise")
    found = lake.read_table(spark, table)
    assert sorted(map(tuple, found.select("k", "v", "added").collect())) == [(1, 2, None), (2, 1, "x")] and "noise" not in found.columns


def test_merges_are_taken_back_and_can_be_repeated(spark):
    table = stored(spark, data=TWO_MONTHS)
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", "good")]), 1, commit_id="one")
    good, files_then = content(spark, table), files(spark, table)
    bad = rows(spark, [(1, 7, "Jan", "bad"), (9, 1, "Mar", "bad")], seq_start=50)
    lake.upsert(spark, table, bad, 2, commit_id="two")
    after_bad = content(spark, table)
    for moved in (("Jan", "Mar"), ()):
        assert lake.undo_merges(spark, table, 1) == moved
        assert content(spark, table) == good and files(spark, table) == files_then
    assert lake.catalog_partitions(spark, table) == {"Jan", "Feb"}
    lake.publish(spark, table)
    assert content(spark, table) == good
    changed = {r.k: (r.x, r.before.x) for r in lake.changes_after(spark, table, 2).collect()}
    assert changed == {1: ("good", "bad")}
    assert [r.k for r in lake.removed_after(spark, table, 2).collect()] == [9]
    lake.upsert(spark, table, bad, 2, commit_id="two")
    assert content(spark, table) == after_bad
    assert {r.k: r.before and r.before.x for r in lake.changes_after(spark, table, 1).collect()} == {1: "good", 9: None}
    lake.undo_merges(spark, table, 0)
    assert content(spark, table) == sorted(TWO_MONTHS)
    with pytest.raises(ValueError):
        lake.undo_merges(spark, table, 99)


def test_an_undone_sync_takes_up_the_same_changes_again(spark):
    table = stored(spark, SPEC.with_options(offset_column="seq"), data=TWO_MONTHS)
    source = rows(spark, [(1, 6, "Jan", "one"), (2, 6, "Jan", "two"), (9, 1, "Mar", "three")]).drop("seq") \
        .withColumn("seq", F.element_at(F.create_map(*[F.lit(x) for x in (1, 10, 2, 20, 9, 30)]), F.col("k").cast("int")).cast("bigint"))

    def offset():
        return table.state(spark).value(table.spec.name, "seq")

    first = sync.merge_new_changes(spark, table, source, upto=10)
    before = content(spark, table)
    sync.merge_new_changes(spark, table, source)
    after = content(spark, table)
    assert offset() == 30 and after != before
    for _ in range(2):
        sync.undo_sync(spark, table, first)
        assert offset() == 10 and content(spark, table) == before
    sync.merge_new_changes(spark, table, source)
    assert offset() == 30 and content(spark, table) == after
    sync.undo_sync(spark, table, 0)
    assert offset() is None and content(spark, table) == sorted(TWO_MONTHS)
