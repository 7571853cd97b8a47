"""Polling in pages: every row arrives whole, in order, and a run that breaks off resumes."""

from __future__ import annotations

import random

import pytest

from lakesync.plans import sync
from lakesync.plans.state import StateStore
from lakesync.session import new_workspace
from lakesync.sources import extract
from lakesync.spec import TableSpec

SPEC = TableSpec("t", "k", "v", "m", offset_column="n")


def backlog(spark, offsets):
    rows = [(f"k{n}", n * 10, "2020-01", n) for n in offsets]
    return spark.createDataFrame(rows, "k string, v bigint, m string, n bigint").repartition(5)


def test_pages_hold_whole_rows_and_the_source_is_read_once(spark):
    offsets = random.Random(1).sample(range(1, 1000), 45)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    source = backlog(spark, offsets).mapInArrow(counted, "k string, v bigint, m string, n bigint")
    ws = new_workspace(spark)
    state = StateStore(spark, ws.path("state"))
    pages = extract.poll_pages(spark, source, SPEC, state, ws.path("pages"), page_size=10, last=0)
    want = [("2020-01", f"k{n}", n * 10, "2020-01", n, i // 10 + 1, max(offsets)) for i, n in enumerate(sorted(offsets))]
    assert sorted(map(tuple, pages.collect()), key=lambda r: r[4]) == want
    assert state.value("t", "n") == max(offsets)
    # One read to choose the ranges, one to write them, however many pages there are.
    assert read.value <= 2 * len(offsets)
    again = extract.poll_pages(spark, source, SPEC, state, ws.path("pages"), page_size=10)
    assert again.count() == 0 and again.columns == pages.columns


def test_a_run_that_breaks_off_resumes_with_the_page_it_was_at(spark):
    ws, delivered = new_workspace(spark), []
    state = StateStore(spark, ws.path("state"))

    def deliver(rows):
        if len(delivered) == 2:
            delivered.append(None)
            raise ConnectionError("made-up failure of the topic")
        delivered.append(sorted(r.n for r in rows.collect()))

    with pytest.raises(ConnectionError):
        extract.poll_pages(spark, backlog(spark, range(1, 36)), SPEC, state, ws.path("pages"), page_size=10, deliver=deliver)
    assert state.value("t", "n") == 20
    extract.poll_pages(spark, backlog(spark, range(1, 36)), SPEC, state, ws.path("pages"), page_size=10, deliver=deliver)
    assert [n for page in delivered if page for n in page] == list(range(1, 36))


def test_a_page_published_before_its_offset_was_saved_is_not_repeated(spark):
    class Killed(StateStore):
        def put(self, *args, **kwargs):
            if self.value("t", "n") is not None:
                raise InterruptedError
            super().put(*args, **kwargs)

    ws = new_workspace(spark)
    with pytest.raises(InterruptedError):
        sync.publish_pages(spark, ws, SPEC, backlog(spark, range(1, 16)), Killed(spark, ws.path("state")), page_size=10)
    assert sync.published_changes(spark, ws, SPEC).count() == 15
    # More rows have arrived since: the second page grows to its full size.
    for _ in range(2):
        sync.publish_pages(spark, ws, SPEC, backlog(spark, range(1, 36)), StateStore(spark, ws.path("state")), page_size=10)
        seen = sync.published_changes(spark, ws, SPEC)
        assert sorted((r.n, r.k, r.v, r.page) for r in seen.collect()) == [(n, f"k{n}", n * 10, (n - 1) // 10 + 1) for n in range(1, 36)]
