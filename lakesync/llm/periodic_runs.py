"""Stretches of a text that repeat the same words over and over, and the texts without the repeats.

A run is a stretch whose words are the same as those one period further on.
Every run holds an aligned block of words, at least as long as its period,
that occurs again one period later.  So for each power of two the blocks of
that length ask for their next occurrence: in the suffix array all occurrences
of a block lie side by side, and a wavelet tree over it gives the smallest
position after the block's own.  The distance is the only possible period, and
the run is the stretch around the block that keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import text_groups

RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Whole numbers below ``len(values)``, asked for the smallest one not below a bound within a range of places."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, len(values).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]))
            values = np.concatenate([values[zero], values[~zero]])

    def _step(self, zeros: np.ndarray, low: np.ndarray, high: np.ndarray, ones: np.ndarray, below: tuple) -> tuple:
        return (np.where(ones, zeros[-1] + low - below[0], below[0]), np.where(ones, zeros[-1] + high - below[1], below[1]))

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value from ``bound`` on at the places ``low`` to ``high`` (exclusive), or -1."""
        smaller, first, last = np.zeros(len(low), np.int64), low, high
        for bit, zeros in zip(self.bits, self.zeros):
            ones, below = (bound >> bit) & 1 == 1, (zeros[first], zeros[last])
            smaller += np.where(ones, below[1] - below[0], 0)
            first, last = self._step(zeros, first, last, ones, below)
        found, nth, first, last = np.zeros(len(low), np.int64), smaller, low, high
        for bit, zeros in zip(self.bits, self.zeros):
            below = (zeros[first], zeros[last])
            ones = nth >= below[1] - below[0]
            nth = np.where(ones, nth - (below[1] - below[0]), nth)
            found |= ones.astype(np.int64) << bit
            first, last = self._step(zeros, first, last, ones, below)
        return np.where(smaller < high - low, found, -1)


def block_ranks(words: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The suffix array, and for blocks of 1, 2, 4, ... words the place where the suffixes that begin with each block start in it.

    It is sorted as far as blocks of up to ``longest`` words tell suffixes apart.
    """
    n, ranks, key = len(words), [], words.astype(np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(n, np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        ranks.append(rank)
        size = 1 << (len(ranks) - 1)
        if new.all() or 2 * size > longest:
            return ranks, order
        key = rank.astype(np.int64) * (n + 1)
        key[:max(0, n - size)] += rank[size:] + 1


def _same_ahead(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many words are the same from both places on, or before both with a ``step`` of -1."""
    same, n, level = np.zeros(len(one), np.int64), len(ranks[0]), len(ranks) - 1
    while level >= 0:
        size = 1 << level
        a, b = (x + (same if step > 0 else -same - size) for x in (one, other))
        fits = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + size <= n)
        fits[fits] = ranks[level][a[fits]] == ranks[level][b[fits]]
        same[fits] += size
        if level < len(ranks) - 1 or not fits.any():  # the largest blocks may fit many times
            level -= 1
    return same


def find_runs(words: np.ndarray, longest: int, repeats: int, least: int) -> np.ndarray:
    """All runs as rows of start, length and period; words that end a stretch must be unlike all others."""
    ranks, order = block_ranks(words, longest // repeats * 2)
    tree, found = WaveletTree(order), [np.zeros((3, 0), np.int64)]
    for level, rank in enumerate(ranks):
        size = 1 << level
        block = np.arange(0, len(words), max(1, size // 2))
        low = rank[block].astype(np.int64)
        high = low + np.bincount(rank, minlength=len(words))[low]
        block, low, high = (x[high - low > 1] for x in (block, low, high))
        period = tree.successor(low, high, block + 1) - block
        block, period = (x[(period > 0) & (period <= size)] for x in (block, period))
        start = block - _same_ahead(ranks, block, block + period, -1)
        length = block + _same_ahead(ranks, block, block + period, 1) + period - start
        found.append(np.stack([start, length, period])[:, length >= np.maximum(least, repeats * period)])
    return np.unique(np.concatenate(found, axis=1), axis=1).T


def runs_of_texts(texts: list[list[bytes]], repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each text's words, in order, as text numbers and rows of start, length and period.

    A word of a run occurs in its text as often as the run repeats.  Only stretches of such words are
    searched, all texts' together.
    """
    lengths = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), lengths)
    if not len(text):
        return text, np.zeros((0, 3), np.int64)
    codes, kinds = pd.factorize(np.fromiter((w for t in texts for w in t), object, len(text)))
    codes = pd.factorize(text * len(kinds) + codes)[0]
    place = np.flatnonzero(np.bincount(codes)[codes] >= repeats)
    stretch = np.cumsum((np.diff(place, prepend=-2) > 1) | (np.diff(text[place], prepend=-1) != 0)) - 1
    sizes = np.bincount(stretch)
    place, stretch = (x[sizes[stretch] >= least] for x in (place, stretch)) if len(place) else (place, stretch)
    if not len(place):
        return text[:0], np.zeros((0, 3), np.int64)
    # Between two stretches stands a word that occurs nowhere else.
    gaps = np.flatnonzero(np.diff(stretch)) + 1
    words = np.insert(codes[place], gaps, len(text) + np.arange(len(gaps)))
    place = np.insert(place, gaps, -1)
    runs = find_runs(words, int(sizes.max()), repeats, least)
    of = text[place[runs[:, 0]]]
    runs[:, 0] = place[runs[:, 0]] - (np.cumsum(lengths) - lengths)[of]
    order = np.lexsort((runs[:, 2], runs[:, 0], of))
    return of[order], runs[order]


def collapse(docs: DataFrame, repeats: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's periodic runs and the text without their repeats: ``doc_id``, ``n_words``, ``runs``, ``collapsed``.

    Words are parted by spaces, tabs and line ends and compared exactly.  A run has at least ``least``
    words and ``repeats`` times its smallest period, and can't be longer on either side; runs may overlap
    and are sorted by start, then period.  ``collapsed`` joins with single spaces all words that no run holds after its
    first period.  A null or empty text has no runs and an empty ``collapsed``.  Every row is returned,
    repeated and null ids included, and other columns are ignored.  A text is searched whole, in memory
    of about 100 bytes a word at most times the logarithm of its length.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(1)):
                texts = [t.split() for t in group]
                of, runs = runs_of_texts(texts, repeats, least)
                offsets = np.searchsorted(of, np.arange(len(texts) + 1))
                joined = []
                for words, first, stop in zip(texts, offsets[:-1], offsets[1:]):
                    if stop > first:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs[first:stop]:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    joined.append(b" ".join(words))
                spans = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(runs.T)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array([len(t) for t in texts], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), pa.array(joined, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                at += len(group)

    docs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")


def longest_run(runs: str = "runs"):
    """The run with the most words, then the smallest start and period; null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length, -r.start, -r.period)))
    return F.when(F.size(runs) > 0, F.struct((-best.col2).alias("start"), best.length.alias("length"), (-best.col3).alias("period")))
