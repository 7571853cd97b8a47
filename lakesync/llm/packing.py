"""Packing documents into token windows of fixed size by best-fit decreasing.

Documents are encoded once and cut into full windows; what remains of each is a
tail shorter than a window.  Tails of equal length are interchangeable, so the
best-fit order can be played through on the counts of each length: a segment
tree indexed by remaining capacity finds the tightest open windows, and one
step fills many of them.  That plan depends on the window size and not on the
number of documents, and gives the packing that the whole corpus would get if
it were packed document by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.chunks import in_slices, library_encoder
from lakesync.llm.storage import saved

WINDOW = 4096

# Distinct chunks kept per Python worker; about 60 MB, since packing often shares its workers with the steps before it.
CACHED_CHUNKS = 250_000

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class CapacityTree:
    """A segment tree over capacities 0 to ``size`` that finds the smallest open one from a bound on."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open capacity of at least ``least``."""
        node = least + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the end of a level
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Where the tails go: (length, first, n_windows, each, window_id, offset).

    Tails of a length, numbered from 0, go from number ``first`` on into ``n_windows`` windows with
    ids from ``window_id`` on, ``each`` of them one after the other from ``offset`` on.
    """
    tree, free, steps, n_windows = CapacityTree(window), {}, [], 0

    def put(capacity: int, windows: tuple[int, int]) -> None:
        if capacity:
            free.setdefault(capacity, []).append(windows)
            tree.set(capacity, True)

    for length in sorted(counts, reverse=True):
        placed, n = 0, counts[length]
        while placed < n:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, first_id, n_free = window, n_windows, -(-(n - placed) // (window // length))
                n_windows += n_free
            else:
                first_id, n_free = free[capacity].pop()
                if not free[capacity]:
                    tree.set(capacity, False)
            each = min(capacity // length, n - placed)
            used = min(n_free, (n - placed) // each)
            steps.append((length, placed, used, each, first_id, window - capacity))
            placed += used * each
            put(capacity - each * length, (first_id, used))
            if used < n_free:
                put(capacity, (first_id + used, n_free - used))
    return steps


def encode_tails(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Every document's ids, its tail's length, and the number of equal tails and of full windows before it.

    Those two are counted within the partition, whose number is ``part``.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path, CACHED_CHUNKS)
        tails, full = [0] * window, 0
        for batch in in_slices(batches):
            ids = [found + end for found in encoder.encode_all(batch.column(1))]
            tail, tail_no, full_no = [], [], []
            for x in ids:
                n_full, rest = divmod(len(x) // 4, window)
                tail.append(rest)
                tail_no.append(tails[rest])
                full_no.append(full)
                tails[rest] += 1
                full += n_full
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), *(pa.array(x, pa.int64()) for x in (tail, tail_no, full_no))],
                ["doc_id", "ids", "tail", "tail_no", "full_no"])

    return docs.mapInArrow(run, "doc_id long, ids binary, tail long, tail_no long, full_no long") \
        .withColumn("part", F.spark_partition_id())


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place: ``doc_id``, ``start`` (the document's ids before the
    piece), ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``.

    ``end_id`` closes every document, so a null or empty text is one id long.  Each id lies in one
    piece.  The pieces of a sequence follow each other without gaps; what they leave of the window is
    padding.  Repeated rows are packed as often as they occur; null ids are kept.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    encoded = saved(encode_tails(rows, tokenizer_path, end_id, window), "tails")

    # One row per partition and tail length, at most the window's size of them for each partition.
    sizes = encoded.groupBy("part", "tail").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.length("ids") / (4 * window))).alias("n_full"))
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "tail", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("tails_before"))
    counts = {r.tail: r.n for r in sizes.groupBy("tail").agg(F.sum("n").alias("n")).collect() if r.tail}
    full_before, n_full = {}, 0
    for r in sizes.groupBy("part").agg(F.sum("n_full").alias("n")).orderBy("part").collect():
        full_before[r.part], n_full = n_full, n_full + r.n

    steps = np.array(sorted(best_fit(counts, window)), np.int64).reshape(-1, 6)
    # Steps in order of length and number: the step of a tail is the last that begins at or before it.
    tail_bits = 44
    step_keys = (steps[:, 0] << tail_bits) | steps[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            out = [[], [], [], [], [], []]
            for doc_id, ids, tail, number, full_no, part in zip(*(c.to_pylist() for c in batch.columns)):
                n_tokens = len(ids) // 4
                places = [(k * window, (k + 1) * window, full_before[part] + full_no + k, 0) for k in range(n_tokens // window)]
                if tail:
                    at = np.searchsorted(step_keys, (tail << tail_bits) | number, side="right") - 1
                    _, first, _, each, window_id, offset = steps[at].tolist()
                    nth, within = divmod(number - first, each)
                    places.append((n_tokens - tail, n_tokens, n_full + window_id + nth, offset + within * tail))
                for start, stop, sequence_id, offset in places:
                    for column, value in zip(out, (doc_id, start, ids[4 * start:4 * stop], n_tokens, sequence_id, offset)):
                        column.append(value)
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.join(before, ["part", "tail"]).select(
        "doc_id", "ids", "tail", (F.col("tails_before") + F.col("tail_no")).alias("number"), "full_no", "part",
    ).mapInArrow(run, PIECES)
