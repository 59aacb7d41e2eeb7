"""Whole-number vectors and their means, shared by the operators on embeddings.

Distances and sums of whole numbers are exact, so results depend neither on the order of rows nor on
how they lie in partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this size are treated like infinite ones; squared distances below it fit 64 bits.
LARGEST = 2 ** 24
#: Rows that are compared at once.
BLOCK = 2048


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``table`` with ``vector``, the floor of ``scale`` times each component of ``embedding``, in place of it.

    Rows whose vector is null, or holds a null, a non-finite component or one that ``LARGEST`` rules out, are left out.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST // scale), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return table.where(F.col("embedding").isNotNull() & usable).withColumn("vector", vector).drop("embedding")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every point."""
    largest = int(max(np.abs(rows).max(initial=0), np.abs(points).max(initial=0)))
    if 4 * rows.shape[1] * largest ** 2 < 2 ** 53:  # then every sum below is exact in floating point
        a, b = rows.astype(float), points.astype(float)
        return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((rows - point) ** 2).sum(axis=1) for point in points.astype(np.int64)], axis=1)


class Sums:
    """Componentwise sums of the vectors nearest to each entry, over one task."""

    schema = "entry int, place int, n long, total long"

    def __init__(self, entries: int, width: int):
        self.counts = np.zeros(entries, np.int64)
        self.totals = np.zeros((entries, width), np.int64)

    def add(self, nearest: np.ndarray, vectors: np.ndarray) -> None:
        entries, width = self.totals.shape
        places = (nearest[:, None] * width + np.arange(width)).ravel()
        self.counts += np.bincount(nearest, minlength=entries)
        self.totals += np.bincount(places, vectors.ravel(), entries * width).reshape(entries, width).astype(np.int64)

    def batch(self) -> pa.RecordBatch:
        used = np.flatnonzero(self.counts)
        width = self.totals.shape[1]
        return pa.RecordBatch.from_pydict({
            "entry": np.repeat(used, width).astype(np.int32), "place": np.tile(np.arange(width, dtype=np.int32), len(used)),
            "n": np.repeat(self.counts[used], width), "total": self.totals[used].ravel()})


def moved(entries: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each entry replaced by the floor of the mean of its vectors; entries without vectors stay.

    One row per entry and component reaches the caller, however many vectors there are.
    """
    means = sums.groupBy("entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    entries = entries.copy()
    for row in means.collect():
        entries[row.entry, row.place] = row.total // row.n
    return entries


def digest(numbers: Iterable[int]) -> str:
    """SHA-256 of decimal numbers joined by commas, in lower-case hex."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
