"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree cuts the space by hyperplanes halfway between two random vectors.
A query goes through all trees at once: one priority queue holds the branches
not taken, nearest to their cut first, until enough vectors are in the leaves
found.  The vectors of those leaves are then ranked exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.storage import saved
from lakesync.llm.vectors import bounded_sample, matrix, unit_rows, usable

TREES = 4

# The trees are grown on at most this many vectors; every vector is put into their leaves.
FIT_ROWS = 20_000

# Vectors of that sample in a leaf.
LEAF_ROWS = 64

# Leaves are opened until they hold this share of the table's size, counted over all trees.  Vectors without
# any structure need a share this large; it finds 98 in 100 of their true neighbours.
SEARCHED = 1.5

# Neighbouring leaves are ranked together in blocks of about this many vectors.
BLOCK_ROWS = 4096


@dataclass
class Tree:
    """Inner nodes have a cut and two children; a leaf is a child number below zero, -1 for leaf 0."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    n_leaves: int


def grow(sample: np.ndarray, leaf_rows: int, random: np.random.Generator) -> Tree:
    """A tree over unit vectors whose leaves hold at most ``leaf_rows`` of them, or equal ones only."""
    normals, cuts, children, n_leaves = [], [], [], 0

    def build(rows: np.ndarray) -> int:
        nonlocal n_leaves
        if len(rows) > leaf_rows:
            for _ in range(3):
                one, other = sample[random.choice(rows, 2, replace=False)]
                normal = one - other
                if normal.any():
                    at = sample[rows] @ normal
                    cut = float(np.median(at))
                    right = at > cut
                    if right.any():
                        node = len(cuts)
                        normals.append(normal / np.linalg.norm(normal))
                        cuts.append(cut / np.linalg.norm(normal))
                        children.append([0, 0])
                        children[node] = [build(rows[~right]), build(rows[right])]
                        return node
        n_leaves += 1
        return -n_leaves

    build(np.arange(len(sample)))
    shape = (len(cuts), sample.shape[1])
    return Tree(np.array(normals).reshape(shape), np.array(cuts), np.array(children, np.int64).reshape(-1, 2), n_leaves)


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls into."""
    node = np.zeros(len(vectors), np.int64) if len(tree.cuts) else np.full(len(vectors), -1)
    while (inner := np.flatnonzero(node >= 0)).size:
        at = node[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[at]) > tree.cuts[at]
        node[inner] = tree.children[at, right.astype(int)]
    return -node - 1


def search(trees: list[Tree], sizes: list[np.ndarray], query: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Tree and leaf numbers to look in, from the nearest branches of all trees, until ``enough`` vectors are in them."""
    margins = [tree.normals @ query - tree.cuts for tree in trees]
    queue = [(0.0, t, 0 if len(tree.cuts) else -1) for t, tree in enumerate(trees)]
    found, n = [], 0
    while queue and n < enough:
        crossed, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = float(margins[t][node])
            near = int(margin > 0)
            heapq.heappush(queue, (max(crossed, abs(margin)), t, int(trees[t].children[node, 1 - near])))
            node = int(trees[t].children[node, near])
        found.append((t, -node - 1))
        n += int(sizes[t][-node - 1])
    return found


@dataclass
class Blocks:
    """Which block of a tree each leaf lies in, and into how many parts a leaf larger than a block is dealt."""

    block: np.ndarray
    parts: np.ndarray


def blocks_of(sizes: np.ndarray) -> Blocks:
    return Blocks((np.cumsum(sizes) - sizes) // BLOCK_ROWS, np.maximum(1, -(-sizes // BLOCK_ROWS)))


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows divided by a power of two each, which changes no cosine and keeps squares of very large or small numbers in range."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, searched: float = SEARCHED,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors by cosine of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; equal scores rank by id.  With fewer
    than ``k`` others all are returned.  Vectors without a direction (null, zero, with null or
    non-finite components) and rows without an id take no part.  Rows with the same id count once, as the one with
    the smallest vector.  An empty table gives no rows, and other columns are ignored.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("vec_id").isNotNull() & usable("vector"))
    # Copies of a row would otherwise take the places of its neighbours in every block.
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "is_query")).alias("row")).select("vec_id", "row.*")
    sample = bounded_sample(rows, "vec_id", "vector", FIT_ROWS)
    random = np.random.default_rng(7)
    trees = [grow(sample, LEAF_ROWS, random) for _ in range(TREES)] if len(sample) else []

    def put(batches):
        for batch in batches:
            unit = unit_rows(matrix(batch["vector"])) if len(batch) else np.zeros((0, sample.shape[1]))
            yield batch.assign(leaves=list(np.stack([leaves_of(t, unit) for t in trees], axis=1)) if len(batch) else [])

    placed = saved(rows.mapInPandas(put, "vec_id long, vector array<double>, is_query boolean, leaves array<long>")
                   if trees else rows.withColumn("leaves", F.array().cast("array<long>")), "leaves")
    sizes = [np.zeros(t.n_leaves, np.int64) for t in trees]
    for r in placed.select(F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf").count().collect():
        sizes[r.tree][r.leaf] = r["count"]
    blocks = [blocks_of(s) for s in sizes]
    enough = searched * (sizes[0].sum() if sizes else 0) + k + 1

    def deal(batches):
        for batch in batches:
            out = [(t, int(blocks[t].block[leaf]), vec_id % int(blocks[t].parts[leaf]), vec_id, vector, leaf)
                   for vec_id, vector, leaves in zip(batch["vec_id"], batch["vector"], batch["leaves"])
                   for t, leaf in enumerate(leaves)]
            yield pd.DataFrame(out, columns=["tree", "block", "part", "vec_id", "vector", "leaf"])

    def ask(batches):
        for batch in batches:
            out = []
            for vec_id, vector in zip(batch["vec_id"], batch["vector"]):
                asked: dict[tuple[int, int, int], list[int]] = {}
                for t, leaf in search(trees, sizes, unit_rows(matrix([vector]))[0], enough):
                    for part in range(int(blocks[t].parts[leaf])):
                        asked.setdefault((t, int(blocks[t].block[leaf]), part), []).append(leaf)
                out += [(*place, vec_id, vector, leaves) for place, leaves in asked.items()]
            yield pd.DataFrame(out, columns=["tree", "block", "part", "query_id", "query", "leaves"])

    def rank(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, leaf = candidates["vec_id"].to_numpy(), candidates["leaf"].to_numpy()
            plain = _scaled(matrix(candidates["vector"]))
            unit = unit_rows(plain)
            for query_id, query, leaves in zip(queries["query_id"], queries["query"], queries["leaves"]):
                near = unit @ unit_rows(matrix([query]))[0]
                near[~np.isin(leaf, leaves) | (ids == query_id)] = -2
                least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                best = np.flatnonzero(near >= max(least - 1e-9, -1.5))
                # Summed in the same order for every vector, so equal vectors get equal scores.
                query = _scaled(matrix([query]))[0]
                score = (plain[best] * query).sum(axis=1) / (np.sqrt((plain[best] ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum()))
                order = np.lexsort((ids[best], -score))[:k]
                found += [(query_id, int(ids[best[i]]), float(score[i])) for i in order]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    place = ["tree", "block", "part"]
    dealt = placed.mapInPandas(deal, "tree long, block long, part long, vec_id long, vector array<double>, leaf long")
    asked = placed.where("is_query").mapInPandas(
        ask, "tree long, block long, part long, query_id long, query array<double>, leaves array<long>")
    found = dealt.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(rank, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
