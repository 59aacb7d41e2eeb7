"""Clusters and codes of vectors against plain Python versions that compare everything with everything."""

import hashlib
import math
import random

import numpy as np
import pytest

from aerolake.llm import centroids, vector_codes
from aerolake.llm.vectors import squared_distances

SCHEMA = "label int, vec_id long, embedding array<float>, vector string, cluster string, code string, extra int"


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(vector, points):
    return min(range(len(points)), key=lambda i: (squared(vector, points[i]), i))


def refined(vectors, points, rounds):
    for _ in range(rounds):
        groups = {}
        for vector in vectors:
            groups.setdefault(nearest(vector, points), []).append(vector)
        points = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else point
                  for i, point in enumerate(points)]
    return points


def floored(rows, scale, size):
    """Ids, labels and whole-number vectors of the usable rows."""
    return [(r[1], r[0], [math.floor(float(np.float32(x)) * scale) for x in r[2]]) for r in rows
            if r[2] is not None and len(r[2]) == size and all(x is not None and math.isfinite(x) for x in r[2])]


def made_up_rows(size, n=500):
    """Random vectors around a few points, with ties, copies and unusable rows (made up for the test)."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    found = [[x + rng.gauss(0, 0.2) for x in rng.choice(centres)] for _ in range(n)]
    found += [[0.5] * size] * 60 + [[rng.choice([-0.25, 0.25]) for _ in range(size)] for _ in range(80)]
    rng.shuffle(found)
    odd = [None, [], [1.0] * (size - 1), [None] + [0.0] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return [(rng.choice([None, 0, 1]), i * 7 % 1009, v, "x", "y", "z", 1) for i, v in enumerate(found + odd)]


def test_clusters(spark):
    rows = made_up_rows(8)
    found, centres = centroids.clustered(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=16, size=8)
    kept = floored(rows, 64, 8)
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]
    expected = refined([v for _, _, v in kept], [v for _, _, v in first], 3)
    assert centres.tolist() == expected
    plain = [(i, nearest(v, expected)) for i, _, v in kept]
    distances = {i: squared(v, expected[nearest(v, expected)]) for i, _, v in kept}
    assert sorted((r.vec_id, r.cluster) for r in found.collect()) == sorted(plain)
    assert {r.vec_id: r.distance for r in found.collect()} == distances


def test_codes(spark):
    rows = made_up_rows(8)
    found, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=40)
    kept = sorted(floored(rows, 1024, 8))
    for part in range(4):
        pieces = [v[2 * part:2 * part + 2] for _, _, v in kept]
        assert books[part].tolist() == refined(pieces, pieces[:40], 4)
    plain = {i: bytes(nearest(v[2 * p:2 * p + 2], books[p].tolist()) for p in range(4)) for i, _, v in kept}
    assert {r.vec_id: bytes(r.code) for r in found.collect()} == plain
    vectors = {i: v for i, _, v in kept}
    back = vector_codes.restored(found, books).collect()
    assert len(back) == len(kept) and all(r.error == squared(r.vector, vectors[r.vec_id]) for r in back)


def test_tree_finds_the_nearest_of_many_points():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-900, 900, (200, 16)), np.tile([[5] * 16], (30, 1)), rng.integers(0, 2, (26, 16))])
    queries = np.concatenate([points, rng.integers(-900, 900, (500, 16)), rng.integers(0, 2, (100, 16))])
    number, distance = vector_codes.Gnat(points).nearest(queries)
    plain = ((queries[:, None] - points) ** 2).sum(axis=2)
    assert number.tolist() == plain.argmin(axis=1).tolist() and distance.tolist() == plain.min(axis=1).tolist()


def test_apex_bounds_leave_out_far_centroids_only():
    rng = np.random.default_rng(2)
    centres = rng.integers(-40, 40, (16, 64))
    rows = centres[rng.integers(0, 16, 1000)] + rng.integers(-6, 6, (1000, 64))
    simplex = centroids.Simplex(centres)
    left = centroids.possible(simplex.place(rows), simplex.place(centres))
    plain = ((rows[:, None] - centres) ** 2).sum(axis=2)
    assert left[np.arange(1000), plain.argmin(axis=1)].all() and left.mean() < 0.5


def test_large_components_stay_exact():
    a, b = np.array([[2 ** 24 - 1, 3]]), np.array([[1 - 2 ** 24, 2]])
    assert squared_distances(a, b).tolist() == [[(2 ** 25 - 2) ** 2 + 1]]


@pytest.mark.parametrize("rows", [[], [(1, 5, None, "", "", "", 1)], [(1, 5, [0.5] * 64, "", "", "", 1)] * 3])
def test_few_or_no_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    usable = [r for r in rows if r[2]]
    found, _ = centroids.clustered(table)
    assert [(r.vec_id, r.cluster, r.distance) for r in found.collect()] == [(5, 0, 0)] * len(usable)
    codes, _ = vector_codes.compressed(table)
    assert [(r.vec_id, bytes(r.code), r.error) for r in codes.collect()] == [(5, bytes(4), 0)] * len(usable)


def test_queries_cover_the_table(spark, odd_root):
    table = spark.read.parquet(f"{odd_root}/embeddings.parquet").where("embedding IS NOT NULL")
    clusters = centroids.embedding_clusters(spark, odd_root).collect()
    codes = vector_codes.embedding_codes(spark, odd_root).collect()
    assert len(clusters) == len(codes) == table.count()
    assert sum(r.distance for r in clusters) == clusters[0].inertia
    assert sum({r.cluster: r.cluster_inertia for r in clusters}.values()) == clusters[0].inertia
    assert all(r.label_error >= r.error and len(r.code) == 8 for r in codes)
