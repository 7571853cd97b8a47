"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakesync.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int"


def brute_force(rows, every):
    """``rows`` are (id, vector, label); plain Python integers throughout."""
    found = []
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    for a in (i for i in whole if i % every == 0):
        near = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a)
        for p_score, p in [(-s, i) for s, i in near if label[i] == label[a]][:5]:
            fits = [(-s, i) for s, i in near if label[i] != label[a] and 50 * p_score <= 100 * -s <= 95 * p_score]
            found += [(a, p, n + 1, i, p_score, s) for n, (s, i) in enumerate(fits[:3])]
    return sorted(found)


def mined(spark, rows, every=10):
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % every == 0).collect())


def test_negatives_equal_brute_force_over_several_blocks(spark, monkeypatch):
    for name, size in (("ANCHOR_BLOCK", 7), ("ROW_BLOCK", 40), ("SCORED_ANCHORS", 4)):
        monkeypatch.setattr(hard_negatives, name, size)
    random = np.random.default_rng(1)
    rows = [(i, (random.integers(-3, 6, 4) / 8).tolist(), int(random.integers(0, 3))) for i in range(-20, 180)]
    want = brute_force(rows, 10)
    assert len(want) > 100 and mined(spark, rows) == want


def test_rows_that_take_no_part_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.7, 0.1], 2), (3, [0.6, 0.0], 2)]
    odd = [(None, [1.0, 0.0], 1), (4, None, 2), (5, [0.7, None], 2), (6, [float("nan"), 0.7], 2), (7, [0.7, float("inf")], 2),
           (8, [0.7, 0.0], None), rows[2], rows[1]]
    assert mined(spark, rows + odd) == brute_force(rows, 10) == [(0, 1, 1, 2, 65536, 45824), (0, 1, 2, 3, 65536, 39168)]
    assert mined(spark, []) == [] and mined(spark, rows[:1]) == []


def test_equal_and_zero_scores_and_very_large_components(spark):
    zero = [(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 2), (2, [0.0, 2.0], 1), (3, [0.0, 3.0], 2)]
    assert mined(spark, zero) == brute_force(zero, 10) == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]
    large = [(0, [1e5, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 1e200], 2), (3, [0.5, -1e30], 2)]
    assert mined(spark, large) == brute_force(large, 10) != []
