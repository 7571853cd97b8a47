"""Vector search, near-duplicate vectors and URL rules against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakesync.llm import neighbour_graph, projection_forest, url_rules

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(1000, None, 0), (1001, [0.0] * 8, 0), (1002, [float("nan")] * 8, 0), (1003, [None] * 8, 0)]


def vectors(n=300):
    found = np.random.default_rng(3).normal(size=(n, 8)).astype(np.float32)
    found[1:40] = found[0] + 0.01 * found[1:40]
    return found


def test_most_true_neighbours_are_found_and_ranked(spark):
    rows = vectors()
    data = [(i, v.tolist(), 0) for i, v in enumerate(rows)] + ODD
    found = projection_forest.nearest(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 20):
        near = unit @ unit[q]
        near[q] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(near[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 75


def test_links_of_near_duplicate_vectors_are_complete(spark):
    rows = vectors()
    labels = [None if i == 5 else i % 2 for i in range(300)]
    data = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(rows, labels))] + ODD
    found = {r.vec_id: r for r in neighbour_graph.near_duplicate_vectors(spark.createDataFrame(data, SCHEMA)).collect()}
    assert len(found) == 304
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(300, dtype=bool)
    assert [found[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert found[2].component_id == 0 and found[3].component_id == 1 and found[5].kept and found[1000].n_links == 0


def test_links_across_the_cells_of_a_group_are_complete(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CELL_ROWS", 50)
    random = np.random.default_rng(5)
    rows = random.normal(size=(700, 8))
    rows[:500] = rows[0] / np.linalg.norm(rows[0]) + 0.05 * rows[:500]
    data = [(i, v.tolist(), 0) for i, v in enumerate(rows)]
    found = {r.vec_id: r.n_links for r in neighbour_graph.near_duplicate_vectors(spark.createDataFrame(data, SCHEMA)).collect()}
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [found[i] for i in range(700)] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()


def test_equal_vectors_are_compared_once_and_all_counted(spark):
    kinds = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [-1.0, 0.0]]
    data = [(i, kinds[0 if i < 300 else i % 4], 0) for i in range(400)]
    rows = spark.createDataFrame(data, SCHEMA)
    distinct = neighbour_graph.distinct_vectors(rows.withColumnRenamed("embedding", "vector")).collect()
    assert sorted((r.vec_id, r.copies) for r in distinct) == [(0, 325), (301, 25), (302, 25), (303, 25)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbour_graph.near_duplicate_vectors(rows).collect()}
    assert found[0] == (349, 0, True) and found[299] == found[301] == found[396] == (349, 0, False)
    assert found[302] == (24, 302, True) and found[399] == (24, 303, False)


def test_large_label_with_a_dense_group_and_many_pairs(spark):
    random = np.random.default_rng(8)
    rows = random.normal(size=(10_000, 32))
    rows[:2500] = rows[0] + 0.08 * rows[:2500]
    rows[3000:3500] = rows[3500:4000] + 0.19 * random.normal(size=(500, 32))
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = np.concatenate([(unit[at:at + 1000] @ unit.T >= 0.98).sum(axis=1) - 1 for at in range(0, 10_000, 1000)])
    data = [(i, v.tolist(), 0) for i, v in enumerate(rows)]
    result = neighbour_graph.near_duplicate_vectors(spark.createDataFrame(data, SCHEMA).repartition(8)).collect()
    found = np.array([r.n_links for r in sorted(result)])
    assert (found <= true).all() and true[3000:4000].sum() > 300
    assert (found[:2500] == true[:2500]).all()
    assert found[2500:].sum() >= 0.95 * true[2500:].sum()


def test_vectors_without_rows_or_ids_and_repeated_ids(spark):
    assert neighbour_graph.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    data = [(None, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.0], 1)]
    found = sorted(map(tuple, neighbour_graph.near_duplicate_vectors(spark.createDataFrame(data, SCHEMA)).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, False)]


def test_the_longest_rule_wins_on_all_subdomains(spark):
    rules = spark.createDataFrame([("com", "/", "block"), ("a.com", "/x", "allow"), ("com", "/x/long", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://A.com/x/1", "http://w.a.com/x/longer", "http://b.com/x", "http://ba.com/x?q", "http://a.com", "http://com.org/", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    assert found == {
        0: ("a.com", "/x/1", "a.com/x", "allow"), 1: ("w.a.com", "/x/longer", "com/x/long", "block"), 2: ("b.com", "/x", "com/", "block"),
        3: ("ba.com", "/x", "com/", "block"), 4: ("a.com", "", None, "allow"), 5: ("com.org", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow")}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
