"""Near-duplicate vectors from a neighbour graph that is refined by NN-descent.

Every vector keeps a short list of its nearest vectors of the same label.  The
lists start from vectors that follow each other in several sorted orders, and
are refined through the neighbours of neighbours.  Entries that reach the
wanted cosine are links.  While refining, vectors are compared by sketches:
signs of random projections, of which near vectors share most.

A list that holds only possible links is saturated, so more links may exist
than it has room for.  It is then enlarged to all vectors that its links reach.
Such lists can be as long as the label, so they are counted in blocks of
bounded size instead of being stored.  An audit compares some vectors with
their whole labels; if links are missing, longer lists are refined again.
Equal vectors take part once, as one vector with a number of copies.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.components import connected_components
from lakesync.llm.storage import saved
from lakesync.llm.vectors import matrix, unit_rows, usable

SIMILAR = 0.98

# Neighbours that each vector keeps at first.
LIST_LENGTH = 12

# Signs in a sketch, kept as two longs.
SIGNS = 128

# Sorted orders that the first lists come from, and how many followers are taken in each.
ORDERS, FOLLOWERS = 8, 3

# Refinement ends when a pass adds no more than this share of possible links.
SETTLED = 0.001

# Vectors compared with their whole labels, the share of their links that must be found, and how often lists may grow for it.
AUDITED, RECALL, ENLARGEMENTS = 1000, 0.98, 3

# Vectors of a group that are compared in one task.
CELL_ROWS = 8192

# Rows compared with a cell at a time.
BLOCK_ROWS = 256


def _share(similar: float) -> float:
    """Expected share of signs in which two vectors with this cosine differ."""
    return math.acos(max(-1.0, min(1.0, similar))) / math.pi


def possible_gap(similar: float) -> int:
    """Differing signs that a link practically never exceeds: the expected number and five standard deviations."""
    share = _share(similar)
    return math.ceil(SIGNS * share + 5 * math.sqrt(SIGNS * share * (1 - share)))


def sketch(distinct: DataFrame) -> DataFrame:
    """``node``, ``label``, the sketch ``a`` and ``b``, and the sketch's sort key in each order."""
    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = unit_rows(matrix(batch["vector"]))
                bits = unit @ np.random.default_rng(1).normal(size=(unit.shape[1], SIGNS)) > 0
                turned = [np.packbits(np.roll(bits, -turn * SIGNS // ORDERS, axis=1), axis=1).view(">i8").astype(np.int64) for turn in range(ORDERS)]
                yield pd.DataFrame({"node": batch["vec_id"], "label": batch["label"], "a": turned[0][:, 0], "b": turned[0][:, 1],
                                    "keys": list(np.stack([t[:, 0] for t in turned], axis=1))})

    return distinct.select("vec_id", "label", "vector").mapInPandas(signs, "node long, label string, a long, b long, keys array<long>")


def _followers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows that are at most ``FOLLOWERS`` apart, in both directions."""
    kept = None
    for batch in batches:
        rows = pd.concat([kept, batch], ignore_index=True) if kept is not None else batch
        before = len(rows) - len(batch)
        node, label, turn, a, b = (rows[c].to_numpy() for c in ("node", "label", "turn", "a", "b"))
        for step in range(1, FOLLOWERS + 1):
            one = np.arange(max(0, before - step), len(rows) - step)
            one = one[(label[one] == label[one + step]) & (turn[one] == turn[one + step])]
            other = one + step
            gap = np.bitwise_count((a[one] ^ a[other]).view(np.uint64)) + np.bitwise_count((b[one] ^ b[other]).view(np.uint64))
            yield pd.DataFrame({"node": np.append(node[one], node[other]), "other": np.append(node[other], node[one]),
                                "gap": np.append(gap, gap).astype(np.int32)})
        kept = rows.tail(FOLLOWERS)


def shortest(edges: DataFrame, length: int, level: int) -> DataFrame:
    """The ``length`` nearest of each node.

    Those within ``level`` count as equally near and are taken at random, so the lists of a dense
    group spread over all of it instead of falling apart into islands.
    """
    nearest = Window.partitionBy("node").orderBy(F.greatest("gap", F.lit(level)), F.xxhash64("node", "other"))
    return edges.repartition("node").groupBy("node", "other").agg(F.min("gap").alias("gap"), F.min("fresh").alias("fresh")) \
        .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= length).drop("place")


def first_lists(sketches: DataFrame, length: int, level: int) -> DataFrame:
    order = ["turn", "label", "key", "node"]
    rows = sketches.select("node", "label", "a", "b", F.posexplode("keys").alias("turn", "key"))
    pairs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_followers, "node long, other long, gap int")
    return shortest(pairs.withColumn("fresh", F.lit(True)), length, level)


def refined(lists: DataFrame, sketches: DataFrame, length: int, level: int) -> DataFrame:
    """Lists after one pass: all members of a neighbourhood, of which one is new there, are compared with each other."""
    farthest = F.when(F.count("*") < length, SIGNS + 1).otherwise(F.greatest(F.max("gap"), F.lit(level)))
    nodes = sketches.select(F.col("node").alias("member"), "a", "b").join(
        lists.groupBy(F.col("node").alias("member")).agg(farthest.alias("farthest")), "member")
    # A popular vector is in many lists; as many of them as a list is long take part.
    listed_by = Window.partitionBy("other").orderBy(~F.col("fresh"), F.xxhash64("other", "node"))
    back = lists.withColumn("place", F.row_number().over(listed_by)).where(F.col("place") <= length)
    near = lists.select(F.col("node").alias("hub"), F.col("other").alias("member"), "fresh") \
        .union(back.select("other", "node", "fresh")) \
        .union(nodes.select("member", "member", F.lit(False))) \
        .join(nodes, "member").repartition("hub")
    x, y = near.alias("x"), near.alias("y")
    gap = (F.bit_count(F.col("x.a").bitwiseXOR(F.col("y.a"))) + F.bit_count(F.col("x.b").bitwiseXOR(F.col("y.b")))).cast("int")
    found = x.join(y, F.col("x.hub") == F.col("y.hub")) \
        .where((F.col("x.member") != F.col("y.member")) & (F.col("x.fresh") | F.col("y.fresh")) & (F.greatest(gap, F.lit(level)) < F.col("x.farthest"))) \
        .select(F.col("x.member").alias("node"), F.col("y.member").alias("other"), gap.alias("gap"), F.lit(True).alias("fresh"))
    return shortest(lists.withColumn("fresh", F.lit(False)).union(found), length, level)


def count_links(unit: np.ndarray, copies: np.ndarray, split: int, similar: float = SIMILAR) -> np.ndarray:
    """Each row's number of links, to all copies of the rows linked with it.

    Rows before ``split`` are compared with those from ``split`` on; with a ``split`` of 0, all rows with each other.
    """
    n, links = len(unit), np.zeros(len(unit), np.int64)
    for at in range(0, split or n, BLOCK_ROWS):
        rows = np.arange(at, min(at + BLOCK_ROWS, split or n))
        linked = unit[rows] @ unit[split:].T >= similar
        if not split:
            linked[rows - at, rows] = False
        links[rows] += (linked @ copies[split:].astype(float)).astype(np.int64)
        if split:
            links[split:] += (copies[rows].astype(float) @ linked).astype(np.int64)
    return links


def links_within(groups: DataFrame, similar: float) -> DataFrame:
    """``vec_id`` and ``n_links`` within its group, from rows ``root``, ``vec_id``, ``copies`` and ``vector``.

    A group is dealt into cells, and each pair of cells is one task.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("own")
        own = table.column("own").to_numpy()
        # A cell whose partner is empty has nothing to be compared with here.
        if table.column("low")[0] == table.column("high")[0] or own[0] != own[-1]:
            links = count_links(unit_rows(matrix(table.column("vector").to_numpy())), table.column("copies").to_numpy(),
                                int(np.searchsorted(own, own[0], "right")) % len(own), similar)
            yield pa.RecordBatch.from_arrays([table.column("vec_id").combine_chunks(), pa.array(links)], ["vec_id", "n_links"])

    cells = groups.groupBy("root").agg(F.ceil(F.count("*") / CELL_ROWS).alias("cells"))
    return groups.join(cells, "root").withColumn("own", F.pmod(F.xxhash64("vec_id"), "cells")) \
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))) \
        .select("root", "vec_id", "copies", "vector", "own", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high")) \
        .groupBy("root", "low", "high").applyInArrow(link, "vec_id long, n_links long") \
        .groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def cosine_reaches(pairs: DataFrame, similar: float) -> DataFrame:
    """Those of the pairs (``one``, ``other``, with ``one_vector`` and ``other_vector``) that are linked."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                score = (unit_rows(matrix(batch["one_vector"])) * unit_rows(matrix(batch["other_vector"]))).sum(axis=1)
                yield batch.loc[score >= similar, ["one", "other", "one_copies", "other_copies"]]

    return pairs.mapInPandas(check, "one long, other long, one_copies long, other_copies long")


def counted(distinct: DataFrame, lists: DataFrame, length: int, similar: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``root`` of all vectors that have links."""
    possible = lists.where(F.col("gap") <= possible_gap(similar))
    ends = [distinct.select(F.col("vec_id").alias(end), F.col("copies").alias(f"{end}_copies"), F.col("vector").alias(f"{end}_vector"))
            for end in ("one", "other")]
    pairs = possible.select(F.least("node", "other").alias("one"), F.greatest("node", "other").alias("other")).distinct()
    links = saved(cosine_reaches(pairs.join(ends[0], "one").join(ends[1], "other"), similar), "links")
    roots = saved(connected_components(links.select(F.col("one").alias("a"), F.col("other").alias("b")))
                  .select(F.col("node").alias("vec_id"), "root"), "roots")
    listed = links.select(F.col("one").alias("vec_id"), F.col("other_copies").alias("n")) \
        .union(links.select("other", "one_copies")).groupBy("vec_id").agg(F.sum("n").alias("listed"))
    saturated = possible.groupBy(F.col("node").alias("vec_id")).count().where(F.col("count") >= length)
    full = roots.join(saturated, "vec_id").select("root").distinct()
    within = links_within(roots.join(full, "root").join(distinct.select("vec_id", "copies", "vector"), "vec_id"), similar)
    return saved(roots.join(listed, "vec_id").join(within, "vec_id", "left")
                 .select("vec_id", F.coalesce("n_links", "listed").alias("n_links"), "root"), "counted")


def recall(distinct: DataFrame, found: DataFrame, similar: float) -> float:
    """Mean share of their links that were found, over audited vectors that have any in their whole label."""
    audited = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).select("vec_id", "label", "vector").toPandas()
    if audited.empty:
        return 1.0
    ids, labels, unit = audited["vec_id"].to_numpy(), audited["label"].to_numpy(), unit_rows(matrix(audited["vector"]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                linked = (unit @ unit_rows(matrix(batch["vector"])).T >= similar) & (labels[:, None] == batch["label"].to_numpy()) \
                    & (ids[:, None] != batch["vec_id"].to_numpy())
                yield pd.DataFrame({"vec_id": ids, "n": linked @ batch["copies"].to_numpy()}).query("n > 0")

    true = distinct.select("vec_id", "label", "vector", "copies").mapInPandas(compare, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    share = true.join(found, "vec_id", "left").agg(F.avg(F.least(F.lit(1.0), F.coalesce("n_links", F.lit(0)) / F.col("n")))).first()[0]
    return 1.0 if share is None else share


def distinct_vectors(compared: DataFrame) -> DataFrame:
    """Equal vectors of a label as one row: the smallest ``vec_id`` and the number of ``copies``."""
    return compared.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def linked_vectors(distinct: DataFrame, similar: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``root`` of all vectors with links, from a graph that passed the audit."""
    level, length = round(SIGNS * _share(similar)), LIST_LENGTH
    sketches = saved(sketch(distinct), "sketches")
    lists = saved(first_lists(sketches, length, level), "lists")

    def possible_links(lists: DataFrame) -> int:
        return lists.where(F.col("gap") <= possible_gap(similar)).count()

    for _ in range(ENLARGEMENTS + 1):
        before, now = -1, possible_links(lists)
        while now > before * (1 + SETTLED):
            lists = saved(refined(lists, sketches, length, level), "lists")
            before, now = now, possible_links(lists)
        found = counted(distinct, lists, length, similar)
        share = recall(distinct, found, similar)
        if share >= RECALL:
            return found
        length, lists = 2 * length, lists.withColumn("fresh", F.lit(True))
    warnings.warn(f"only {share:.1%} of the links of audited vectors were found")
    return found


def near_duplicate_vectors(vectors: DataFrame, similar: float = SIMILAR, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Every vector with its near duplicates of the same label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked from a cosine of ``similar`` on.  ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the vector with that id.  Vectors without a direction or a label are
    linked with nothing.  Ids must be unique: a repeated id counts as one vector, returned as often as
    it occurs.  A row without an id is returned without a component.  An empty table gives an empty
    result, and other columns are ignored.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("vector"),
                          vectors[label_col].cast("string").alias("label"))
    compared = saved(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
                     .dropDuplicates(["vec_id"]), "vectors")
    distinct = saved(distinct_vectors(compared), "distinct")
    found = distinct.join(linked_vectors(distinct, similar), "vec_id", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root"))
    members = saved(compared.join(found, ["label", "vector"]).select("vec_id", "n_links", "root"), "members")
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
