"""Near-duplicate groups against a pairwise comparison in plain Python."""

import random

import numpy as np
import xxhash

from aerolake.llm import simhash
from aerolake.llm.components import connected_components

SCHEMA = "doc_id long, text string, bits string, component string"


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split() if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits):
    """Least id reachable over pairs at most three bits apart."""
    least = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= 3 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def made_up_texts():
    """Random words with exact copies, near copies, blank, null and very long texts (made up for the test)."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "Two words", "É É É", "x\x0by z", "a b c " * 20000]
    for _ in range(12):
        base = rng.choices(words, k=200)
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(200)] = rng.choice(words)
            texts.append("  ".join(base).upper() if rng.random() < 0.3 else " ".join(base))
    return texts + texts[9:12]


def test_groups_match_pairwise_comparison(spark):
    texts = made_up_texts()
    rows = [(i * 3 + 7, t, "other", "columns") for i, t in enumerate(texts)]
    found = {r.doc_id: (r.fingerprint, r.component_id)
             for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    bits = {i: plain_fingerprint(t) for i, t, *_ in rows}
    least = plain_groups(bits)
    assert found == {i: (f"{bits[i]:016x}", least[i]) for i in bits}
    assert len(set(least.values())) < len(texts) - 15


def test_every_close_pair_shares_a_key():
    rng = np.random.default_rng(1)
    for flips in range(4):
        a = rng.integers(-2**63, 2**63 - 1, 3000)
        b = a.copy()
        for row in range(len(a)):
            for bit in rng.choice(64, flips, replace=False):
                b[row] ^= np.uint64(1 << int(bit)).astype(np.int64)
        keys = [set(zip(*(x.tolist() for x in simhash.bucket_keys(side)))) for side in (a, b)]
        assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_large_buckets_are_connected_without_all_pairs():
    rng = np.random.default_rng(2)
    bits = np.unique(np.bitwise_or.reduce(1 << rng.integers(0, 12, (400, 3)), axis=1))
    keys = np.zeros(len(bits), np.int64)
    members, roots = simhash.bucket_links(keys, bits, 3)
    assert len(members) == len(set(members.tolist())) == len(bits) - 1 and set(roots.tolist()) == {0}


def test_very_large_buckets_lose_no_link(monkeypatch):
    rng = np.random.default_rng(3)
    start = rng.integers(-2**63, 2**63 - 1, 300)
    flips = np.bitwise_or.reduce(1 << rng.integers(0, 64, (300, 6, 3)), axis=2)
    flips[:, :3] &= 0x3FFFF  # many pairs differ in the third segment alone
    bits = np.unique(np.concatenate([start, (start[:, None] ^ flips).ravel()]))
    groups = []
    for limit in (10, len(bits)):
        monkeypatch.setattr(simhash, "SPLIT_BUCKET", limit)
        members, roots = simhash.bucket_links(np.zeros(len(bits), np.int64), bits, 3)
        least = list(range(len(bits)))
        for _ in range(len(bits)):
            before = list(least)
            for a, b in zip(members.tolist(), roots.tolist()):
                least[a] = least[b] = min(least[a], least[b])
            if least == before:
                break
        groups.append(least)
    assert groups[0] == groups[1] and len(set(groups[0])) < len(bits) - 300


def test_the_highest_bit_counts_as_one():
    bits = np.array([5, 5 - 2**63, 5 - 2**63 + 8 + 16 + 32], np.int64)
    for keys in (np.zeros(3, np.int64), np.array([1, 1, 1])):
        members, roots = simhash.bucket_links(keys, bits, 3)
        assert members.tolist() == [1, 2] and roots.tolist() == [0, 0]


def test_links_across_batches(spark, monkeypatch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        nodes = spark.createDataFrame([(i, 1 << i if i else 0) for i in range(40)], "node long, bits long")
        merged = connected_components(simhash.fingerprint_links(nodes))
        assert {tuple(r) for r in merged.collect()} == {(i, 0) for i in range(1, 40)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, 100), (70, 71), (71, 70)]
    found = connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 61)} | {(71, 70)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_without_an_id(spark):
    rows = [(None, "one two three four"), (7, "one two three four"), (5, "one two three four"), (None, "quite another text here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (7, 5)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
