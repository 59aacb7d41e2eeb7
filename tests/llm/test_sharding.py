"""Exact shard sizes, gapless slots, and counts that follow the law of a uniform shuffle."""

import numpy as np
import pytest

from aerolake.llm import sharding
from aerolake.llm.permutation import permuted


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000])
def test_permutations(size):
    a, b = (permuted(np.arange(size), size, key) for key in (1, 2))
    assert sorted(a) == sorted(b) == list(range(size))
    assert size < 60 or (a == b).mean() < 0.1


def test_permutations_of_several_sizes_at_once():
    sizes = np.repeat([4, 9, 100], [4, 9, 100])
    numbers = np.concatenate([np.arange(n) for n in (4, 9, 100)])
    found = permuted(numbers, sizes, sizes)
    assert [sorted(found[sizes == n]) for n in (4, 9, 100)] == [list(range(n)) for n in (4, 9, 100)]


def test_hypergeometric_law():
    rng = np.random.default_rng(0)
    ours = [sharding.hypergeometric(rng, 30, 100, 20) for _ in range(4000)]
    numpys = rng.hypergeometric(30, 70, 20, 4000)
    assert abs(np.mean(ours) - 6) < 0.15 and abs(np.std(ours) - np.std(numpys)) < 0.1
    large = sharding.hypergeometric(rng, 10**12, 16 * 10**12, 10**10)
    assert abs(large - 10**10 / 16) < 10 * (10**10 / 16) ** 0.5


def test_matrix_sums():
    matrix = sharding.communication_matrix([0, 7, 1000, 3, 0, 90], 8, seed=4)
    assert matrix.sum(axis=1).tolist() == [0, 7, 1000, 3, 0, 90]
    assert sorted(matrix.sum(axis=0)) == [137] * 4 + [138] * 4 and matrix.min() >= 0


def test_shards(spark):
    rows = [(i % 50, None if i % 7 == 0 else f"text {i % 3}", "clash", "x") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, count string")
    found = sharding.sharded(docs, shards=10).collect()
    assert sorted((r.doc_id, r.text or "", r["count"]) for r in found) == sorted((r[0], r[1] or "", "x") for r in rows)
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(10)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert sharding.sharded(docs.limit(0)).collect() == []


def test_same_rows_are_placed_alike(spark, small_root):
    first, second = (sharding.document_shards(spark, small_root).collect() for _ in range(2))
    assert sorted(first) == sorted(second) and len(first) == 200
    assert {r.law for r in first} == {"rows"}


def test_filtered_tables_fill_their_shards(spark, small_root):
    some = spark.read.parquet(f"{small_root}/documents.parquet").where("doc_id % 3 = 0")
    found = sharding.sharded(some, shards=4).collect()
    slots = [sorted(r.slot for r in found if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert len(found) == some.count()
