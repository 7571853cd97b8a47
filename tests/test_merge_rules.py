"""Merge rules of keyed lake tables on small hand-built tables.

Rows are (k, v, m, x): key, version, month (the partition) and a value.  The
stored table starts as (1, 5, Jan, a).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakesync.plans import lake
from lakesync.session import new_workspace
from lakesync.spec import MOVE, OVERWRITE_LATE, TableSpec

SPEC = TableSpec(name="t", key="k", ordering="v", partition_source="m", partition_expr="m", sequence=("seq",))
SCHEMA = "k bigint, v bigint, m string, x string"


def rows(spark, data, seq_start=1):
    df = spark.createDataFrame(data, SCHEMA)
    return df.withColumn("seq", F.monotonically_increasing_id() + seq_start)


def stored(spark, spec=SPEC, data=((1, 5, "Jan", "a"),)):
    ws = new_workspace(spark, "test")
    table = lake.lake_table(ws, spec)
    base = spark.createDataFrame(list(data), SCHEMA)
    lake.bulk_load(spark, table, lake.to_lake_shape(base, spec))
    return table


def content(spark, table):
    return sorted(tuple(r) for r in lake.read_table(spark, table).select("k", "v", "lake_pt", "x").collect())


def partitions(spark, table):
    return sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table.name}").collect())


def files_of(spark, table, month):
    df = spark.table(table.name).where(F.col("lake_pt") == month)
    return sorted(r[0] for r in df.select(F.input_file_name()).distinct().collect())


def test_batch_is_reduced_to_highest_version(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 7, "Jan", "c"), (1, 6, "Jan", "b")]), 1)
    assert content(spark, table) == [(1, 7, "Jan", "c")]


def test_new_key_leaves_other_partitions_untouched(spark):
    table = stored(spark)
    before = files_of(spark, table, "Jan")
    lake.upsert(spark, table, rows(spark, [(2, 1, "Feb", "x")]), 1)
    assert content(spark, table) == [(1, 5, "Jan", "a"), (2, 1, "Feb", "x")]
    assert files_of(spark, table, "Jan") == before


def test_whole_row_is_replaced_including_nulls(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 6, "Jan", None)]), 1)
    assert content(spark, table) == [(1, 6, "Jan", None)]


def test_tie_goes_to_the_change(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 5, "Jan", "b")]), 1)
    assert content(spark, table) == [(1, 5, "Jan", "b")]


def test_empty_batch_and_repeated_batch_change_nothing(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, []), 1)
    assert content(spark, table) == [(1, 5, "Jan", "a")]
    batch = [(1, 6, "Jan", "b"), (3, 1, "Mar", "y")]
    lake.upsert(spark, table, rows(spark, batch), 2)
    once = content(spark, table)
    lake.upsert(spark, table, rows(spark, batch), 3)
    assert content(spark, table) == once == [(1, 6, "Jan", "b"), (3, 1, "Mar", "y")]


def test_null_key_fails_and_leaves_table_unchanged(spark):
    table = stored(spark)
    with pytest.raises(lake.NullKeyError):
        lake.upsert(spark, table, rows(spark, [(None, 9, "Jan", "z"), (1, 9, "Jan", "z")]), 1)
    assert content(spark, table) == [(1, 5, "Jan", "a")]


def test_bulk_load_with_null_key_keeps_previous_content(spark):
    table = stored(spark)
    bad = spark.createDataFrame([(None, 1, "Jan", "q")], SCHEMA)
    with pytest.raises(lake.NullKeyError):
        lake.bulk_load(spark, table, lake.to_lake_shape(bad, SPEC))
    assert content(spark, table) == [(1, 5, "Jan", "a")]


def test_late_change_is_ignored_by_default(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 4, "Jan", "z")]), 1)
    assert content(spark, table) == [(1, 5, "Jan", "a")]


def test_late_change_wins_with_overwrite_policy(spark):
    table = stored(spark, SPEC.with_options(late=OVERWRITE_LATE))
    lake.upsert(spark, table, rows(spark, [(1, 4, "Jan", "z")]), 1)
    assert content(spark, table) == [(1, 4, "Jan", "z")]


def test_changed_partition_keeps_stored_partition(spark):
    table = stored(spark)
    lake.upsert(spark, table, rows(spark, [(1, 6, "Feb", "b")]), 1)
    assert content(spark, table) == [(1, 6, "Jan", "b")]


def test_changed_partition_moves_and_empty_partition_disappears(spark):
    table = stored(spark, SPEC.with_options(on_partition_change=MOVE))
    lake.upsert(spark, table, rows(spark, [(1, 6, "Feb", "b")]), 1)
    assert content(spark, table) == [(1, 6, "Feb", "b")]
    assert partitions(spark, table) == ["lake_pt=Feb"]


def test_repeated_stored_rows_collapse_to_one(spark):
    table = stored(spark, data=((1, 5, "Jan", "a"), (1, 5, "Jan", "a"), (1, 3, "Dec", "old"), (2, 1, "Jan", "k")))
    lake.upsert(spark, table, rows(spark, [(1, 6, "Mar", "b")]), 1)
    assert content(spark, table) == [(1, 6, "Jan", "b"), (2, 1, "Jan", "k")]


def test_soft_deleted_key_stays_hidden_when_an_older_version_is_replayed(spark):
    from lakesync.operators.filters import soft_delete_filter

    base = spark.createDataFrame([(1, 5, "Jan", "0")], "k bigint, v bigint, m string, sysevent string")
    ws = new_workspace(spark, "test")
    table = lake.lake_table(ws, SPEC)
    lake.bulk_load(spark, table, lake.to_lake_shape(base, SPEC))
    change = spark.createDataFrame([(1, 6, "Jan", "DELETE")], "k bigint, v bigint, m string, sysevent string")
    lake.upsert(spark, table, change.withColumn("seq", F.lit(1)), 1)
    lake.upsert(spark, table, base.withColumn("seq", F.lit(2)), 2)
    assert soft_delete_filter(lake.read_table(spark, table)).count() == 0


def test_result_does_not_depend_on_batch_boundaries(spark):
    changes = [(k % 7, v, ["Jan", "Feb", "Mar"][(k + v) % 3], f"x{k}-{v}") for k in range(20) for v in (3, 5, 5, 8)
               if (k * v) % 4]
    base = [(k, 5, "Jan", "base") for k in range(0, 7, 2)]
    data = rows(spark, changes).collect()
    one = stored(spark, data=base)
    lake.upsert(spark, one, spark.createDataFrame(data), 1)
    many = stored(spark, data=base)
    for i, part in enumerate([data[0::3], data[1::3], data[2::3]]):
        lake.upsert(spark, many, spark.createDataFrame(part, spark.createDataFrame(data).schema), i + 1)
    assert content(spark, one) == content(spark, many)


def test_merge_on_read_equals_copy_on_write(spark):
    batch1 = rows(spark, [(1, 6, "Feb", "b"), (2, 1, "Feb", "x")])
    batch2 = rows(spark, [(2, 2, "Mar", "y"), (1, 4, "Jan", "late")], seq_start=100)
    cow = stored(spark)
    lake.upsert(spark, cow, batch1, 1)
    lake.upsert(spark, cow, batch2, 2)
    mor = stored(spark)
    lake.append_to_log(spark, mor, batch1, 1)
    lake.append_to_log(spark, mor, batch2, 2)
    merged = lake.merge_on_read(spark, mor)
    assert sorted(tuple(r) for r in merged.select("k", "v", "lake_pt", "x").collect()) == content(spark, cow)


def test_staged_batch_is_redone_after_a_crash(spark, monkeypatch):
    table = stored(spark)
    batch = rows(spark, [(1, 6, "Jan", "b"), (2, 1, "Feb", "x")])

    def crash(*args, **kwargs):
        raise RuntimeError("crash during overwrite")

    real = lake.apply_partitions
    monkeypatch.setattr(lake, "apply_partitions", crash)
    with pytest.raises(RuntimeError):
        lake.upsert(spark, table, batch, 1, commit_id="first")
    monkeypatch.setattr(lake, "apply_partitions", real)
    result = lake.upsert(spark, table, rows(spark, []), 1, commit_id="first")
    assert result.redone
    assert content(spark, table) == [(1, 6, "Jan", "b"), (2, 1, "Feb", "x")]


def test_new_column_is_added_and_old_rows_get_null(spark):
    table = stored(spark)
    change = rows(spark, [(2, 1, "Jan", "n")]).withColumn("extra", F.lit("e"))
    lake.upsert(spark, table, change, 1, evolve=True)
    out = sorted(tuple(r) for r in lake.read_table(spark, table).select("k", "extra").collect())
    assert out == [(1, None), (2, "e")]
    assert lake.read_table(spark, table).columns[-2:] == ["lake_pt", "extra"]


def test_type_change_is_rejected(spark):
    table = stored(spark)
    change = rows(spark, [(2, 1, "Jan", "n")]).withColumn("x", F.lit(1))
    with pytest.raises(lake.SchemaChangeError):
        lake.upsert(spark, table, change, 1, evolve=True)


def test_publishing_after_a_move_does_not_bring_back_the_emptied_partition(spark):
    table = stored(spark, SPEC.with_options(on_partition_change=MOVE))
    lake.upsert(spark, table, rows(spark, [(1, 6, "Feb", "b")]), 1)
    lake.publish(spark, table)
    assert content(spark, table) == [(1, 6, "Feb", "b")]
    lake.upsert(spark, table, rows(spark, [(1, 7, "Jan", "c")]), 2)
    lake.publish(spark, table)
    assert content(spark, table) == [(1, 7, "Jan", "c")]
