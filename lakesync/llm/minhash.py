"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Two fixed permutations give all coordinates of a signature: the first spreads a
document's shingles over a circle, the second, shifted by one place for each
coordinate, ranks them.  Documents that agree in a whole band of coordinates
share a bucket.  Each bucket's documents are compared, on their full shingle
sets, with its most central members, so work grows with the bucket's size and
not with its square.  Where a bucket then still holds several groups, two sets of
different groups are compared if they share one of their rarest shingles, as all
similar sets do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.chunks import in_slices
from lakesync.llm.components import connected_components
from lakesync.llm.storage import saved
from lakesync.llm.words import cut_words, mixed, shingles, text_groups

SHINGLE_WORDS = 5

# Linked from this many hundredths of the union on.
SIMILAR_PERCENT = 75

# At a similarity of 0.75, all 40 bands of 5 coordinates miss a pair once in 50,000 times.
BANDS, BAND_ROWS = 40, 5

# Members of a bucket that all others are compared with first; up to one more than these are compared in full.
CENTRES = 4

# Shingles are spread over this many places.
CIRCLE = 1 << 20


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """The second permutation as all its stretches of one signature's length."""
    ranks = np.argsort(mixed(np.arange(CIRCLE, dtype=np.uint64))).astype(np.uint32)
    coordinates = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates]]), coordinates)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest rank of any shingle under each shift."""
    places = (mixed(shingle_set ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    least = _ranks()[places[:256]].min(axis=0)
    for at in range(256, len(places), 256):
        np.minimum(least, _ranks()[places[at:at + 256]].min(axis=0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each signature's band."""
    bands = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(3) + bands[:, :, row])
    return keys


def set_id(shingle_set: np.ndarray) -> int:
    """A 64-bit id of a set, equal for equal sets."""
    return int(mixed(np.array([mixed(shingle_set).sum() + np.uint64(len(shingle_set))])).view(np.int64)[0])


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for group in text_groups(texts):
        yield from shingles(cut_words(group)[0], SHINGLE_WORDS)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null without words) and ``bands`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = list(_sets(batch.column(1)))
            keys = band_keys(np.array([signature(s) if len(s) else np.zeros(BANDS * BAND_ROWS, np.uint32) for s in sets]).reshape(len(sets), -1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([k.view(np.int64) if len(s) else None for k, s in zip(keys, sets)], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` (binary, sorted 64-bit hashes) of every document with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [s for s in _sets(batch.column(0)) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles binary")


def shared_buckets(prints: DataFrame) -> DataFrame:
    """``bucket``, ``set_id`` and the bucket's ``size`` for all buckets of several sets."""
    members = prints.where("set_id is not null").select("set_id", F.explode("bands").alias("bucket")).distinct()
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def central_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of set ids (``a``, ``b``) to compare: each bucket's members with its most central ones.

    Central members are those that share the most buckets with the most others.  In a group of copies
    that is the text that the others were made from, or one close to it.
    """
    central = shared.groupBy("set_id").agg(F.sum("size").alias("reach"))
    # Row numbers up to a constant become a limit on both sides of the shuffle.
    by_reach = Window.partitionBy("bucket").orderBy(F.desc("reach"), "set_id")
    centres = shared.join(central, "set_id").withColumn("place", F.row_number().over(by_reach)).where(F.col("place") <= CENTRES)
    return shared.select("bucket", F.col("set_id").alias("b")).join(centres.select("bucket", F.col("set_id").alias("a")), "bucket") \
        .where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _single_shingles(sets: DataFrame) -> DataFrame:
    """One row for each shingle of each set, with the set's ``root`` and ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for set_id_, root, packed in zip(*(column.to_pylist() for column in batch.columns)):
                found = np.frombuffer(packed, np.int64)
                for at in range(0, len(found), 10_000):
                    part = found[at:at + 10_000]
                    same = [np.full(len(part), value, np.int64) for value in (set_id_, root, len(found))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, part)], ["set_id", "root", "size", "shingle"])

    return sets.select("set_id", "root", "shingles").mapInArrow(run, "set_id long, root long, size long, shingle long")


def remaining_pairs(shared: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups that can still be similar, from buckets that hold several groups.

    Put a set's shingles in an order that is the same for all sets.  Of two sets that are similar enough,
    the first quarter of each, and one shingle more, have a shingle in common.  Shingles of a single group
    come first, as they can't link two groups, and then the rarest.  A passage that many documents share
    comes last, so it makes no pairs unless it is most of a document.  What follows the first common
    shingle on either side bounds the intersection; pairs for which that is too little are left out.
    """
    grouped = shared.join(roots, shared["set_id"] == roots["node"], "left").select("bucket", "set_id", F.coalesce("root", "set_id").alias("root"))
    several = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_sets = grouped.join(several, "bucket").select("set_id", "root").distinct()
    single = saved(_single_shingles(sets.join(open_sets, "set_id")), "shingles")

    crossing = single.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low < high").select("shingle", "holders")
    of_set = Window.partitionBy("set_id")
    first = single.join(crossing, "shingle") \
        .withColumn("place", F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("holders", "shingle"))) \
        .where(F.col("place") <= F.floor(F.col("size") * (100 - SIMILAR_PERCENT) / 100) + 1)
    one = first.select("shingle", F.col("set_id").alias("a"), F.col("root").alias("one"), F.col("size").alias("size_a"), (F.col("size") - F.col("place") + 1).alias("left_a"))
    other = first.select("shingle", F.col("set_id").alias("b"), F.col("root").alias("other"), F.col("size").alias("size_b"), (F.col("size") - F.col("place") + 1).alias("left_b"))
    alike = (100 + SIMILAR_PERCENT) * F.least("left_a", "left_b") >= SIMILAR_PERCENT * (F.col("size_a") + F.col("size_b"))
    return one.join(other, "shingle").where((F.col("one") < F.col("other")) & alike).select("a", "b").distinct()


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                both = 0
                if 100 * min(len(left), len(right)) >= SIMILAR_PERCENT * max(len(left), len(right)):
                    both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= SIMILAR_PERCENT * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its group of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id that links reach, ``kept`` marks the document with that id.
    Null, empty and blank texts have no shingles and are linked with nothing.  Equal sets are linked
    through their common id without being compared.  Rows are kept one to one.  A null id never stands
    for a group: a document without id joins only groups of equal sets, and a group of such documents
    only has a null ``component_id`` and is not ``kept``.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    prints = saved(fingerprints(rows), "prints")
    shared = saved(shared_buckets(prints), "buckets")
    pairs = saved(central_pairs(shared), "pairs")

    # One text for each set that is compared; texts are read again instead of being kept with the fingerprints.
    examples = prints.join(shared.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = rows.join(examples.select("doc_id").distinct(), "doc_id")
    sets = saved(shingle_sets(texts).dropDuplicates(["set_id"]), "sets")
    roots = saved(connected_components(similar(pairs, sets)), "groups")
    between = similar(remaining_pairs(shared, sets, roots), sets)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(between))

    grouped = prints.select("doc_id", "n_shingles", "set_id").join(roots, prints["set_id"] == roots["node"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
