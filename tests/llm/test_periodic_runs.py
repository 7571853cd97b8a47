"""Periodic runs against a brute-force search of every stretch."""

from __future__ import annotations

import numpy as np

from lakesync.llm import periodic_runs


def brute_force(words, repeats=4, least=6):
    found = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            part = words[start:stop]
            if len(part) >= max(least, repeats * period) and not any(part[d:] == part[:-d] for d in range(1, period)):
                found.add((start, len(part), period))
            start = stop - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def searched(spark, texts, schema="doc_id long, text string, runs int"):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], schema)
    return {r.doc_id: r for r in periodic_runs.collapse(rows).collect()}


def test_runs_of_random_texts_equal_brute_force(spark):
    random, texts = np.random.default_rng(2), []
    for n in range(1500):
        words = random.choice(list("abcdeé"[:1 + n % 6]), random.integers(0, 80)).tolist()
        for _ in range(random.integers(0, 4)):
            at = random.integers(0, len(words) + 1)
            words[at:at] = words[at:at + random.integers(1, 12)] * int(random.integers(2, 9))
        texts.append(" ".join(words))
    found, several = searched(spark, texts), 0
    for i, text in enumerate(texts):
        want = brute_force(text.split())
        several += len(want) > 1
        assert [tuple(r) for r in found[i].runs] == want, text
        assert found[i].collapsed == collapsed(text.split(), want) and found[i].n_words == len(text.split())
    assert several > 100


def test_white_space_nulls_and_words_that_look_alike(spark):
    found = searched(spark, [None, "", " \t\n", "a\u00a0a a a", "no\x0bno\tno\nno  no no yes", "A a A a A a"])
    assert [found[i].n_words for i in range(6)] == [0, 0, 0, 3, 7, 6]
    assert [found[i].collapsed for i in range(6)] == ["", "", "", "a\u00a0a a a", "no yes", "A a A a A a"]
    assert [tuple(r) for r in found[4].runs] == [(0, 6, 1)] and not found[5].runs
    assert periodic_runs.collapse(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_very_long_text_and_the_longest_run(spark):
    words = [f"w{i}" for i in range(30_000)] * 5 + ["x"] * 9
    found = periodic_runs.collapse(spark.createDataFrame([(7, " ".join(words)), (7, "b")], "doc_id long, text string"))
    rows = found.withColumn("longest", periodic_runs.longest_run()).orderBy("n_words").collect()
    assert rows[0].longest is None and rows[0].collapsed == "b"
    assert [tuple(r) for r in rows[1].runs] == [(0, 150_000, 30_000), (150_000, 9, 1)] and rows[1].longest == (0, 150_000, 30_000)
    assert rows[1].collapsed.split() == words[:30_000] + ["x"]
