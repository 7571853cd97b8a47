"""Checks of a synced table on hand-stated rows."""

from __future__ import annotations
from lakesync.plans import checks


def test_a_new_key_arrives_where_its_latest_change_belongs(spark):
    stored = spark.createDataFrame([(1, "Jan"), (2, "Jan"), (3, "Feb")], "k int, m string")
    changes = spark.createDataFrame([(1, "Mar", 5, 1), (9, "Mar", 1, 1), (9, "Apr", 2, 1), (9, "Jun", 2, 0)],
                                    "k int, m string, v int, seq int")
    found = checks.rewrite_plan(stored, changes, "k", "m", ["v", "seq"]).collect()
    assert sorted(tuple(r) for r in found) == [("Apr", 0, 0, 1, True), ("Feb", 1, 0, 0, False), ("Jan", 2, 1, 0, True)]


def test_keys_that_differ_are_named_with_the_reason(spark):
    source = spark.createDataFrame([(1, 5), (2, 5), (2, 5), (3, 5), (4, 5)], "k int, v int")
    lake = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (5, 5)], "k int, v int")
    found = {r.k: (r.difference, r.source_rows, r.lake_rows) for r in checks.key_differences(source, lake, "k", "v").collect()}
    assert found == {2: ("rows_differ", 2, 1), 3: ("version_differs", 1, 1), 4: ("source_only", 1, 0), 5: ("lake_only", 0, 1)}
