"""Quality of documents by a regularised quadratic discriminant.

Each class is a normal distribution over transformed document statistics, with a
covariance that is shrunk towards its diagonal.  A document's score follows from
the difference of its log densities under both, computed from the covariances'
Cholesky factors.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.storage import saved

# Part of each covariance that is replaced by its diagonal, and variance added to every statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 0.05

STATISTICS = ["words", "word_length", "capitals", "symbols", "digits", "repeats", "same_again", "bare_words", "line_words"]

# Added to the number of words and bytes that rates refer to, so that a few words alone decide little.
LEAST_WORDS, LEAST_BYTES = 10, 60

_NOT_CAPITALS = bytes(i for i in range(256) if not 65 <= i <= 90)
_NOT_DIGITS = bytes(i for i in range(256) if not 48 <= i <= 57)
# Punctuation that running text rarely has.
_NOT_SYMBOLS = bytes(i for i in range(256) if i not in b"!#$%&*+/<=>@[\\]^_`{|}~")
_SAME_AGAIN = re.compile(rb"(?<!\S)(\S+)(?= \1(?!\S))")
_BARE = re.compile(rb"(?<!\S)[^\w\s\x80-\xff]+(?!\S)")


def statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a text; rates are square roots, which evens out their spread."""
    raw = (text or "").encode()
    words = raw.split()
    n, n_bytes = len(words) + LEAST_WORDS, len(raw) + LEAST_BYTES
    return (math.log(n), math.log(n_bytes / n), math.sqrt(len(raw.translate(None, _NOT_CAPITALS)) / n_bytes),
            math.sqrt(len(raw.translate(None, _NOT_SYMBOLS)) / n_bytes), math.sqrt(len(raw.translate(None, _NOT_DIGITS)) / n_bytes),
            math.log(n_bytes / (len(zlib.compress(raw, 1)) + LEAST_BYTES)), math.sqrt(len(_SAME_AGAIN.findall(raw)) / n),
            math.sqrt(len(_BARE.findall(raw)) / n), math.log(n / (raw.count(b"\n") + 1)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column(1)]
            columns = zip(*rows) if rows else [[] for _ in STATISTICS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


class Gaussian:
    """A class's density over scaled statistics, with the inverse Cholesky factor of its covariance."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, share: float):
        covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(np.diag(covariance)) + LEAST_VARIANCE * np.eye(len(mean))
        factor = np.linalg.cholesky(covariance)
        self.mean = mean
        self.whiten = np.linalg.inv(factor).T
        self.constant = math.log(share) - np.log(np.diag(factor)).sum()

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share: the class's share, volume and Mahalanobis distance."""
        return self.constant - 0.5 * (((rows - self.mean) @ self.whiten) ** 2).sum(axis=1)


def fit(labelled: DataFrame) -> tuple[np.ndarray, dict[int, Gaussian]]:
    """The scale of the statistics and a density for each label, from one aggregation over all labelled rows."""
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    rows = labelled.groupBy("label").agg(
        F.count("*").alias("n"), *(F.avg(s).alias(s) for s in STATISTICS),
        *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}_{j}") for i, j in pairs)).collect()
    total, scale, found = sum(r.n for r in rows), np.ones(len(STATISTICS)), {}
    covariances = {}
    for r in rows:
        covariances[r.label] = np.zeros((len(STATISTICS), len(STATISTICS)))
        for i, j in pairs:
            covariances[r.label][i, j] = covariances[r.label][j, i] = r[f"c{i}_{j}"]
    if rows:
        scale = np.sqrt(sum(r.n * np.diag(covariances[r.label]) for r in rows) / total) + 1e-3
    for r in rows:
        found[r.label] = Gaussian(np.array([r[s] for s in STATISTICS]) / scale, covariances[r.label] / np.outer(scale, scale), r.n / total)
    return scale, found


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is of good quality, for every document.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 not); rows with nulls are ignored.  A null text
    is empty.  Rows are kept one to one.  If the labelled documents are all of one kind every score is
    that kind's label; without any it is 1.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    measured = saved(measure(rows), "quality")
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna().dropDuplicates(["doc_id"])
    scale, classes = fit(measured.join(labels, "doc_id"))
    if len(classes) < 2:
        return measured.select("doc_id", F.lit(float(next(iter(classes), 1))).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1) / scale
            good = classes[1].log_density(at) - classes[0].log_density(at)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(good, -500, 500))))], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double")
