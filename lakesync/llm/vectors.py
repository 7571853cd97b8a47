"""Vectors from array columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and without null, infinite or NaN components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~odd, F.lit(False))


def matrix(vectors) -> np.ndarray:
    """One row of doubles for each vector; all must have the same length."""
    return np.array([np.asarray(v, np.float64) for v in vectors])


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so none overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bounded_sample(rows: DataFrame, id_col: str, vector_col: str, most: int) -> np.ndarray:
    """At most ``most`` of the vectors as unit rows, always the same ones for the same table."""
    found = rows.orderBy(F.xxhash64(id_col), id_col).limit(most).select(vector_col).collect()
    return unit_rows(matrix([r[0] for r in found])) if found else np.zeros((0, 1))
