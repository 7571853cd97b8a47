"""The merge rule against a plain-Python model on random inputs, split into random batches."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesync.plans import lake
from lakesync.session import new_workspace
from lakesync.spec import MOVE, TableSpec

SPEC = TableSpec(name="t", key="k", ordering="v", partition_source="m", partition_expr="m", sequence=("seq",))
SCHEMA = "k bigint, v bigint, m string, x string"
MONTHS = ["Jan", "Feb", "Mar"]

row = st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(MONTHS),
                st.sampled_from(["a", "b", None]))


def model(base, changes, move):
    """Expected table: per touched key the best of stored rows and changes, else the stored rows."""
    touched = {c[0] for c in changes}
    out = [(k, v, m, x) for (k, v, m, x) in base if k not in touched]
    for key in touched:
        stored = [(v, -1, 0, m, x) for (k, v, m, x) in base if k == key]
        incoming = [(v, seq, 1, m, x) for seq, (k, v, m, x) in enumerate(changes) if k == key]

        def rank(c):
            v, seq, src, _, _ = c
            return (v is not None, v if v is not None else 0, seq if src else -1, src)

        best = max(stored + incoming, key=rank)
        home = max(stored, key=lambda c: (c[0] is not None, c[0] or 0))[3] if stored else None
        month = best[3] if (move or home is None) else home
        out.append((key, best[0], month, best[4]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("move", [False, True])
@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(row, max_size=6), changes=st.lists(row, min_size=1, max_size=10), split=st.integers(1, 2),
       seed=st.integers(0, 1000))
def test_upsert_matches_model(spark, move, base, changes, split, seed):
    spec = SPEC.with_options(on_partition_change=MOVE) if move else SPEC
    # Stored rows equal in key and version are copies, as in the source tables.
    first = {}
    for k, v, m, x in base:
        first.setdefault((k, v if v is not None else 0), (m, x))
    base = [(k, v, *first[(k, v)]) for (k, v) in [(k, v if v is not None else 0) for (k, v, _, _) in base]]
    ws = new_workspace(spark, "prop")
    table = lake.lake_table(ws, spec)
    lake.bulk_load(spark, table, lake.to_lake_shape(spark.createDataFrame(base, SCHEMA), spec))
    numbered = [(*c, i) for i, c in enumerate(changes)]
    random.Random(seed).shuffle(numbered)
    for b in range(split):
        part = numbered[b::split]
        df = spark.createDataFrame(part, SCHEMA + ", seq bigint")
        lake.upsert(spark, table, df, b + 1)
    got = sorted((tuple(r) for r in lake.read_table(spark, table).select("k", "v", "lake_pt", "x").collect()), key=repr)
    assert got == model(base, changes, move)
