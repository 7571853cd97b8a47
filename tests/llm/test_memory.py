"""Python steps hold the intermediate results of few documents at a time, however many a batch has."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa

from lakesync.llm import minhash, toxicity


def made_up_texts(n: int, words: int) -> list[str]:
    """Texts without meaning, made up for the test; they share one word only."""
    letters = str.maketrans("0123456789", "abcdefghij")
    return [" ".join(["shared", *(str(10 ** 7 + i * words + k).translate(letters) for k in range(words))]) for i in range(n)]


def peak_mb(step, batch: pa.RecordBatch) -> float:
    for _ in step(iter([batch.slice(0, 10)])):  # fills the tables that stay
        pass
    tracemalloc.start()
    for _ in step(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / 1e6


def test_shingle_sets_of_a_batch_are_not_held_together():
    texts = pa.array(made_up_texts(10_000, 300))
    docs = Mock()
    minhash.fingerprints(docs)
    run = docs.mapInArrow.call_args.args[0]
    assert peak_mb(run, pa.RecordBatch.from_arrays([pa.array(range(10_000)), texts], ["doc_id", "text"])) < 40


def test_lexicon_counts_are_sent_on_in_parts():
    texts = made_up_texts(3000, 60)
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([i % 2 for i in range(3000)])], ["text", "label"])
    parts = list(toxicity.count_entries(iter([batch])))
    assert max(map(len, parts)) < 1.1 * toxicity.COUNTED_ENTRIES
    found = Counter()
    for part in parts:
        for entry, toxic, clean in zip(*(column.to_pylist() for column in part.columns)):
            found[entry, "toxic"] += toxic
            found[entry, "clean"] += clean
    assert found[b"shared ", "toxic"] == found[b"share", "clean"] == 1500
    assert sum(entry.endswith(b" ") for entry, kind in found if kind == "toxic") == 3000 * 60 + 1
