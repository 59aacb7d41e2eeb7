"""Held-out accuracy, a plain walk of the trees, and odd rows."""

import os
import zlib

import numpy as np

from aerolake.llm import quality_model

SCHEMA = "doc_id long, text string, numbers string, score int"


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = quality_model.document_scores(spark, root).collect()
    assert len(found) == 1000
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    tested = [(r.score, r.predicted, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in labels]
    assert len(tested) > 50
    assert np.mean([p == y for _, p, y in tested]) > 0.93
    good, bad = ([s for s, _, y in tested if y == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_trees_match_a_plain_walk():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 9, (500, 3)).astype(float)
    y = ((x[:, 0] > 4) ^ (x[:, 1] > 2)).astype(float)
    trees = quality_model.fit(x, y, rounds=30, depth=3)
    assert np.mean((trees.scores(x) > 0.5) == y) > 0.99
    for row, score in zip(x[:50], trees.scores(x[:50])):
        total = trees.prior
        for features, thresholds, leaves in zip(trees.features, trees.thresholds, trees.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_odd_rows(spark):
    texts = [None, "", "   ", "same", "same", "x" * 100000, "a b\n" * 50000]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(5)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_model.scored(docs, labels).collect()}
    assert len(found) == len(texts) and found[0] == found[1] and found[3] == found[4]
    assert {r.score for r in quality_model.scored(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.scored(docs.limit(0), labels).collect() == []
