"""Centroid clustering with an n-simplex filter in front of exact distances.

A few pivots form a simplex.  The distances of a vector to the pivots are taken once; they place the vector
as one more corner, the apex, above that simplex.  For two apexes, the Euclidean distance is never more
than the distance of the vectors, and the distance to the mirrored apex never less.  So a centroid whose
lower bound exceeds the least upper bound can't be the nearest one.  The centroids that are left are
compared by whole numbers, so the filter never changes a result.

Vectors and apexes are stored once and read in every round.  A round returns only the sums of each
cluster, and the centroids, a bounded number, travel with the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import vectors
from aerolake.llm.tables import stored

SCALE = 64
SIZE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
PIVOTS = 8
#: A pivot stands at least this share of the widest distance above the simplex of those before it.
HEIGHT = 0.1
#: Allowance for rounding in apex coordinates, as a share of the distances involved.
SLACK = 1e-3


class Simplex:
    """Apex coordinates over the simplex of some of the given points, the most upright ones."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        distances = vectors.squared_distances(points, points)
        chosen, self.corners = [0], np.zeros((0, 0))
        least = HEIGHT * np.sqrt(distances.max())
        while len(chosen) < most:
            apexes = self.apexes(distances[:, chosen])
            highest = int(apexes[:, -1].argmax())
            if apexes[highest, -1] <= least:
                break
            size = len(chosen)
            corners = np.zeros((size, size))
            corners[:-1, :-1] = self.corners
            corners[-1] = apexes[highest]
            self.corners = corners
            chosen.append(highest)
        self.pivots = points[chosen]

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """One row of coordinates per row of squared distances to the pivots; the last one is the height."""
        first, rest = squared[:, :1].astype(float), squared[:, 1:]
        sides = (first - rest + (self.corners ** 2).sum(axis=1)) / 2
        base = np.linalg.solve(self.corners, sides.T).T
        height = np.sqrt(np.maximum(first - (base ** 2).sum(axis=1, keepdims=True), 0))
        return np.concatenate([base, height], axis=1)

    def place(self, rows: np.ndarray) -> np.ndarray:
        return self.apexes(vectors.squared_distances(rows, self.pivots))


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be the nearest one of each vector, judged by apexes alone."""
    base = np.zeros((len(apexes), len(centroids)))
    for i in range(apexes.shape[1] - 1):
        base += (apexes[:, i, None] - centroids[:, i]) ** 2
    height, other = apexes[:, -1:], centroids[:, -1]
    lower, upper = np.sqrt(base + (height - other) ** 2), np.sqrt(base + (height + other) ** 2)
    slack = SLACK * (np.linalg.norm(apexes, axis=1) + np.linalg.norm(centroids, axis=1).max() + 1)
    return lower <= (upper.min(axis=1) + slack)[:, None]


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row and the squared distance to it; ties go to the smaller number."""
    left, numbers = np.nonzero(possible(apexes, corners))
    squared = ((rows[left].astype(np.int64) - centroids[numbers]) ** 2).sum(axis=1)
    starts = np.flatnonzero(np.diff(left, prepend=-1))
    least = np.minimum.reduceat(squared, starts) if len(starts) else squared
    hits = np.flatnonzero(squared == least[left])
    return numbers[hits[np.flatnonzero(np.diff(left[hits], prepend=-1))]], least


def _blocks(batches, centroids: np.ndarray, corners: np.ndarray):
    """Ids, vectors, nearest centroids and squared distances of blocks of rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, vectors.BLOCK):
            part = batch.slice(start, vectors.BLOCK)
            rows = vectors.matrix(part["vector"], centroids.shape[1])
            yield part["vec_id"], rows, *nearest(rows, vectors.matrix(part["apex"], corners.shape[1]), centroids, corners)


def clustered(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
              scale: int = SCALE, size: int = SIZE) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of each usable vector of ``table(vec_id, embedding)``, and the centroids.

    A vector is usable if it has ``size`` components, all finite; others get no row.  Components count as the floor of
    ``scale`` times their value.  The vectors with the least SHA-256 of ``<seed>:<vec_id>`` are the first
    centroids; equal hashes are ordered by the vectors, missing ids come last.  ``distance`` is squared.  Repeated
    rows count as often as they occur, other columns play no part, and an empty table gives no rows.
    """
    kept = vectors.whole_vectors(table.select(F.col("vec_id").cast("long"), "embedding").where(F.size("embedding") == size), scale)
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    first = kept.orderBy(F.col("vec_id").isNull(), order, "vector").limit(clusters).collect()
    if not first:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    centroids = np.array([row.vector for row in first], np.int64)
    simplex = Simplex(centroids)

    def placed(batches):
        for batch in batches:
            apexes = simplex.place(vectors.matrix(batch["vector"], size))
            lists = pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1], apexes.ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], lists], ["vec_id", "vector", "apex"])

    cached = stored(kept.mapInArrow(placed, "vec_id long, vector array<int>, apex array<double>"), "vectors-and-apexes")
    for _ in range(rounds):
        corners = simplex.place(centroids)

        def summed(batches, centroids=centroids, corners=corners):
            sums = vectors.Sums(*centroids.shape)
            for _, rows, cluster, _ in _blocks(batches, centroids, corners):
                sums.add(cluster, rows)
            yield sums.batch()

        centroids = vectors.moved(centroids, cached.mapInArrow(summed, vectors.Sums.schema))
    corners = simplex.place(centroids)

    def assigned(batches):
        for ids, _, cluster, squared in _blocks(batches, centroids, corners):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(squared)],
                                             ["vec_id", "cluster", "distance"])

    return cached.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark, root: str) -> DataFrame:
    """Cluster of every embedding under ``root``, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = clustered(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = stored(found, "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per cluster
    total = sum(row.cluster_inertia for row in inertia.collect())
    digests = F.array(*(F.lit(vectors.digest(centroid.tolist())) for centroid in centroids), F.lit(None).cast("string"))
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        F.get(digests, "cluster").alias("centroid_sha256"))
