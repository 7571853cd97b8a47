"""Near duplicates, likelihood and classifiers on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakesync.llm import lattice_model, minhash, quality, toxicity
from lakesync.llm.components import connected_components
from lakesync.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, label int"


def words(seed, n):
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklm" for b in "aeiou"], k=n))


def test_near_copies_are_grouped_and_others_left_alone(spark):
    base = words(1, 100)
    rows = [(5, base), (3, base.upper()), (9, base + " one more"), (7, words(2, 100)), (1, None), (2, ""), (4, " \n"),
            (6, "two words"), (8, "Two  words"), (9, base + " one more"), (None, words(3, 50))]
    found = minhash.near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.component_id, r.kept) for r in found} == {
        5: (3, False), 3: (3, True), 9: (3, False), 7: (7, True), 1: (1, True), 2: (2, True), 4: (4, True),
        6: (6, True), 8: (6, False), None: (None, False)}
    assert {r.n_shingles for r in found if r.doc_id in (1, 2, 4)} == {0}


def test_groups_equal_those_of_all_pairs(spark):
    # Edited copies of one text: some are similar to the text, some only to each other, some to none.
    chance, base, texts = random.Random(5), words(4, 120).split(), []
    for i in range(250):
        copy = list(texts[chance.randrange(len(texts))].split() if texts and i % 3 == 0 else base)
        for _ in range(chance.randrange(9)):
            copy[chance.randrange(len(copy))] = f"new{chance.randrange(10_000)}"
        texts.append(" ".join(copy))
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 75 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = minhash.near_duplicates(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect()
    assert 10 < len(set(group)) < 240
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 120)] + [(200, 200), (None, 1)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 120)}


def test_a_word_sums_over_its_segmentations():
    pieces = [b"\xe2\x96\x81", b"\xe2\x96\x81a", b"a", b"b", b"ab", None]
    p = [0.1, 0.2, 0.3, 0.15, 0.05, 0.2]
    lattice = lattice_model.Lattice(pieces, np.log(p))
    assert math.isclose(math.exp(lattice.log_probability(b"ab")), 0.1 * 0.3 * 0.15 + 0.1 * 0.05 + 0.2 * 0.15)


def test_counts_of_the_likelihood_are_exact(spark):
    docs = spark.createDataFrame([(1, "A b\na", 0), (2, None, 0), (3, "a c", 0)], DOCS)
    rows = {r.doc_id: r for r in lattice_model.score(docs, F.col("doc_id") < 3, tokenizer_file("piece_bpe_32k.model")).collect()}
    # Training tokens: a twice, b, and two ends.
    assert {d: (r.n_tokens, r.n_known, r.train_tokens) for d, r in rows.items()} == {1: (4, 4, 5), 2: (1, 1, 5), 3: (3, 2, 5)}
    assert math.isclose(rows[3].base_score, sum(math.log10(c / 9) for c in (3, 1, 3)))
    assert all(-100 < r.score < 0 for r in rows.values())


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_scores_without_labels_or_rows(spark, classifier):
    docs = spark.createDataFrame([(1, None, 0), (2, "a text", 0)], DOCS)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in classifier.score(docs, none).collect()} == {0.0 if classifier is toxicity else 1.0}
    assert classifier.score(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("classifier, column", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_labels_are_predicted(spark, classifier, column):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scored = classifier.score(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("double"))).first()[0]
    assert right > 0.97


def test_rows_without_an_id_of_their_own_are_removed_one_by_one(spark):
    one, other = (" ".join(f"{word}{i}" for i in range(30)) for word in ("left", "right"))
    rows = [(None, one), (1, one), (1, one), (None, one), (2, other), (2, one), (None, "alone")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "")
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [(0, "alone"), (1, one), (2, other)]
