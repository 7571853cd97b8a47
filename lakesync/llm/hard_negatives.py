"""Hard negatives of anchor vectors: rows of another label that are nearly as near as a row of the same one.

Anchors and rows are scored against each other in blocks.  A block sends on
only pairs that can count: an anchor's best rows of its label, then the best
rows of other labels below each of those.  The pairs are packed into keys of
anchor, descending score and id, which Spark partitions by anchor and sorts.
One pass over the sorted keys opens a window at every positive and hands out
the negatives that fall into it, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.storage import saved
from lakesync.llm.vectors import matrix

# Anchors and rows that meet in one task; the scores of so many anchors are held at a time.
ANCHOR_BLOCK, ROW_BLOCK, SCORED_ANCHORS = 16_384, 4096, 256

# Larger scores count as this, so that their hundredfold fits 64 bits.
LARGEST = 1 << 55

# Anchor, descending score, whether the row is a negative, and the row's id: sorted bytewise like the numbers.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("row", ">u8")])
_SIGN = 1 << 63

MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, at most ``LARGEST`` in size."""
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * one.shape[1] >= 2.0 ** 53:
        one, other = (np.frompyfunc(int, 1, 1)(x) for x in (one, other))
    return np.clip(one @ other.T, -LARGEST, LARGEST).astype(np.int64)


def pack_keys(anchor: np.ndarray, score: np.ndarray, negative: bool, row: np.ndarray) -> pa.Array:
    keys = np.empty(len(anchor), KEY)
    keys["anchor"], keys["row"] = (x.astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN) for x in (anchor, row))
    keys["score"] = (-score.astype(np.int64)).view(np.uint64) ^ np.uint64(_SIGN)
    keys["negative"] = negative
    return pa.Array.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, row = (int.from_bytes(x) - _SIGN for x in (key[:8], key[8:16], key[17:]))
    return anchor, -score, bool(key[16]), row


def windows(keys: Iterator[bytes], n_negatives: int, low: int, high: int) -> Iterator[tuple]:
    """The negatives in each positive's window, from keys in ascending order; holds an anchor's open windows only."""
    current, opened = None, []
    for key in keys:
        anchor, score, negative, row = unpack_key(key)
        if anchor != current:
            current, opened = anchor, []
        if not negative:
            opened.append([row, score, 0])
            continue
        opened = [w for w in opened if w[2] < n_negatives and low * w[1] <= 100 * score]
        for window in opened:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score


def _whole(table: pa.Table, scale: int) -> np.ndarray:
    return np.clip(np.floor(matrix(table.column("vector").to_numpy()) * scale), -1e300, 1e300)


def _scored(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple]:
    """The pairs of some anchors at a time: which anchors, scores, and marks of equal labels and equal ids."""
    if not len(anchors) or not len(rows):
        return
    labels = pd.factorize(np.concatenate([t.column("label").to_numpy() for t in (anchors, rows)]))[0]
    asking, ids = (t.column("vec_id").to_numpy() for t in (anchors, rows))
    one, other = _whole(anchors, scale), _whole(rows, scale)
    for at in range(0, len(anchors), SCORED_ANCHORS):
        part = slice(at, min(at + SCORED_ANCHORS, len(anchors)))
        yield part, inner_products(one[part], other), labels[part][:, None] == labels[len(anchors):], asking[part][:, None] == ids


def _in_order(scores: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Columns by falling score, ties by place; those that don't count come last."""
    return np.argsort(np.where(counted, -scores, np.iinfo(np.int64).max), axis=1, kind="stable")


def mine(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the first negatives between ``low`` and ``high`` per cent of its score.

    Components are scaled and rounded down, so a score is a whole number and equal on every machine.
    Higher scores come first, ties by smaller id.  An anchor's positives are its first ``n_positives``
    other rows of the same label; a negative has another label.  Rows without an id, a label or a
    vector, or with null or non-finite components, take no part.  Ids must be unique: of rows with the
    same id the one with the smallest label and vector counts.  Anchors without positives, and positives
    without negatives in their window, are not returned; an empty table gives none.  Other columns are ignored.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("string").alias("label"),
                          vectors[vector_col].cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
    rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"), "rows")
    n = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    row_blocks, anchor_blocks = max(1, -(-n["rows"] // ROW_BLOCK)), max(1, -(-n["anchors"] // ANCHOR_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its kind, once for every block of the other kind."""
        return df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}) \
            .groupBy(F.col("row_block").cast("int"), F.col("anchor_block").cast("int"))

    candidates = dealt(rows.select("vec_id", "label", "vector"), "row_block", row_blocks, "anchor_block", anchor_blocks)

    def best_positives(asking: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        found = [np.zeros((3, 0), np.int64)]
        for part, scores, same, itself in _scored(asking, block, scale):
            counted = same & ~itself
            order = _in_order(scores, counted)[:, :n_positives]
            at, nth = np.nonzero(np.take_along_axis(counted, order, 1))
            row = order[at, nth]
            found.append(np.stack([asking.column("vec_id").to_numpy()[part][at], scores[at, row], block.column("vec_id").to_numpy()[row]]))
        return pa.table(dict(zip(("anchor", "score", "row"), np.concatenate(found, axis=1))))

    asking = rows.where("is_anchor").select("vec_id", "label", "vector")
    best = dealt(asking, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(candidates) \
        .applyInArrow(best_positives, "anchor long, score long, row long")
    ranked = best.withColumn("nth", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "row"))).where(F.col("nth") <= n_positives)
    positives = ranked.groupBy(F.col("anchor").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("nth", "score", "row"))).alias("positives"))
    asking = saved(asking.join(positives, "vec_id"), "positives")

    def window_keys(asking: pa.Table, block: pa.Table) -> pa.Table:
        """Keys of the first rows of this block in every window, and the positives' own keys from their block."""
        block = block.sort_by("vec_id")
        ids, keys = block.column("vec_id").to_numpy(), []
        for part, scores, same, _ in _scored(asking, block, scale):
            anchors = asking.column("vec_id").to_numpy()[part]
            order, n_negative = _in_order(scores, ~same), (~same).sum(axis=1)
            positives = asking.column("positives").slice(part.start, len(anchors)).to_pylist()
            taken = [np.zeros((2, 0), np.int64)]
            for nth in range(max(map(len, positives))):
                has = np.array([len(p) > nth for p in positives])
                best, own = np.array([(p[nth]["score"], p[nth]["row"]) if len(p) > nth else (0, 0) for p in positives]).T
                best = best[:, None]
                first = (~same & (100 * scores > high * best)).sum(axis=1)
                places = first[:, None] + np.arange(n_negatives)
                row = np.take_along_axis(order, np.minimum(places, len(ids) - 1), 1)
                fits = has[:, None] & (places < n_negative[:, None]) & (low * best <= 100 * np.take_along_axis(scores, row, 1))
                taken.append(np.stack([np.nonzero(fits)[0], row[fits]]))
                here = has & np.isin(own, ids)
                keys.append(pack_keys(anchors[here], best[here, 0], False, own[here]))
            at, row = np.unique(np.concatenate(taken, axis=1), axis=1)
            keys.append(pack_keys(anchors[at], scores[at, row], True, ids[row]))
        return pa.table({"key": pa.chunked_array(keys, pa.binary())})

    keys = dealt(asking, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(candidates).applyInArrow(window_keys, "key binary")
    ordered = keys.rdd.map(lambda r: (bytes(r.key), None)).repartitionAndSortWithinPartitions(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8]))
    return vectors.sparkSession.createDataFrame(
        ordered.mapPartitions(lambda pairs: windows((key for key, _ in pairs), n_negatives, low, high)), MINED)
