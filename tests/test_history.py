"""Histories of keyed rows on small hand-built tables: late, repeated and replaced versions."""

from __future__ import annotations

from lakesync.plans import history
from lakesync.session import new_workspace
from test_merge_rules import SCHEMA, SPEC, rows


def versions(spark, table):
    return sorted(tuple(r) for r in history.read_history(spark, table, ["k", "v", "x"]).collect())


def test_versions_take_their_place_whenever_they_arrive(spark):
    base = spark.createDataFrame([(1, 5, "Jan", "a"), (1, 5, "Jan", "a"), (2, 5, "Feb", "b")], SCHEMA)
    table = history.start_history(spark, new_workspace(spark, "history"), SPEC, base)
    assert versions(spark, table) == [(1, 5, "a", None), (2, 5, "b", None)]
    assert history.add_versions(spark, table, rows(spark, [(1, 9, "Jan", "new")]), 1) == ("Jan",)
    late = rows(spark, [(1, 7, "Mar", "late"), (1, 2, "Jan", "first"), (3, 1, None, "no month")], seq_start=50)
    assert history.add_versions(spark, table, late, 2) == ("Jan", "Mar", None)
    expected = [(1, 2, "first", 5), (1, 5, "a", 7), (1, 7, "late", 9), (1, 9, "new", None), (2, 5, "b", None), (3, 1, "no month", None)]
    assert versions(spark, table) == expected
    assert history.add_versions(spark, table, late, 3) == ()
    assert history.add_versions(spark, table, rows(spark, [(2, 5, "Jan", "moved")], seq_start=99), 4) == ("Feb", "Jan")
    assert (2, 5, "moved", None) in versions(spark, table) and (2, 5, "b", None) not in versions(spark, table)
    held = history.as_of(spark.table(table.name), "v", 7)
    assert sorted((r.k, r.x) for r in held.collect()) == [(1, "late"), (2, "moved"), (3, "no month")]
