"""Near-duplicate groups by SimHash fingerprints, found through Golay-code keys.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two texts are linked when their 64-bit fingerprints differ in at most three bits.

Finding these pairs uses the perfect binary Golay code: each 23-bit word lies
within three bits of exactly one of 4096 codewords.  A word's keys are the
codewords to which it and its 23 one-bit neighbours decode: one or six of them.
Two words at most two bits apart have a neighbour in common, and so a key.
A fingerprint is cut into segments of 23, 23 and 18 bits.  Of three differing bits,
either at most two fall into each of the first two segments, which then share a
key each, or all three fall into one of these and the other two segments agree
exactly.  One key per pair of codewords and one per pair of exact segments thus
meet every link.  Fingerprints with a common key are compared bit by bit, and
each bucket reports a spanning forest of its links instead of all its pairs.

Equal fingerprints count once, however many texts carry them.  Buckets grow with the
corpus, since a pair of codewords tells only 2^24 of them apart.  Large buckets are
therefore split again where they lie, by the codewords of the third segment and,
for three errors there, by the exact first two segments.  This takes no further shuffle
and leaves about one in 150 of their comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.tables import documents, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GENERATOR = 0b101011100011
#: Buckets up to this size are compared by shifting whole batches, larger ones point by point.
SMALL_BUCKET = 64
#: Buckets beyond this size are first split by the third segment.
SPLIT_BUCKET = 2048


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Majority of the shingle hashes of one UTF-8 text; 0 without a word."""
    found = text.lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(found) - words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(found)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, last)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` of every document; a null or blank text gives 0."""

    def run(batches):
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, bits long")


def _remainders() -> np.ndarray:
    """Remainder modulo the generator of each power x^0 .. x^22."""
    found, value = [], 1
    for _ in range(23):
        found.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    return np.array(found, np.int64)


def _error_patterns(powers: np.ndarray) -> np.ndarray:
    """For each of the 2048 remainders, the error of at most three bits that causes it."""
    bits = [(int(s), 1 << j) for j, s in enumerate(powers)]
    errors = np.zeros(2048, np.int64)
    for i, (s, e) in enumerate(bits):
        errors[s] = e
        for j, (t, f) in enumerate(bits[:i]):
            errors[s ^ t] = e | f
            for u, g in bits[:j]:
                errors[s ^ t ^ u] = e | f | g
    return errors


POWERS = _remainders()
ERRORS = _error_patterns(POWERS)


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """Up to six codeword numbers (0 to 4095) per 23-bit word, ascending; unused places hold -1."""
    remainder = np.zeros(len(words), np.int64)
    for j, power in enumerate(POWERS):
        remainder ^= ((words >> j) & 1) * power
    flips = np.concatenate(([0], 1 << np.arange(23)))
    near = words[:, None] ^ flips
    corrected = near ^ ERRORS[remainder[:, None] ^ np.concatenate(([0], POWERS))]
    numbers = np.sort(corrected >> 11, axis=1)
    numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = -1
    return np.sort(numbers, axis=1)[:, -6:]


def bucket_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and bucket keys of fingerprints, about thirty per fingerprint."""
    first, second, third = bits >> 41 & 0x7FFFFF, bits >> 18 & 0x7FFFFF, bits & 0x3FFFF
    a, b = codeword_keys(first), codeword_keys(second)
    pairs = np.where((a[:, :, None] >= 0) & (b[:, None, :] >= 0), a[:, :, None] << 12 | b[:, None, :], -1)
    exact = np.stack([1 << 60 | second << 18 | third, 1 << 61 | first << 18 | third], axis=1)
    keys = np.concatenate([pairs.reshape(len(bits), -1), exact], axis=1)
    rows, places = np.nonzero(keys >= 0)
    return rows, keys[rows, places]


def _forest(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links within one large bucket, as positions of members and their roots."""
    bits, left, members, roots = bits.view(np.uint64), np.arange(len(bits)), [], []
    while len(left):
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(bits[left] ^ bits[frontier.pop()]) <= most
            reached = left[near]
            left = left[~near]
            members.append(reached)
            roots.append(np.full(len(reached), root))
            frontier.extend(reached.tolist())
    return np.concatenate(members or [left]), np.concatenate(roots or [left])


def _split_links(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one very large bucket, found in smaller ones by the third segment."""
    codewords = np.concatenate([codeword_keys(bits[at:at + 4096] & 0x3FFFF) for at in range(0, len(bits), 4096)])
    keys = np.concatenate([codewords, (1 << 60 | bits >> 18 & 0x3FFFFFFFFFFF)[:, None]], axis=1)
    rows, places = np.nonzero(keys >= 0)
    keys = keys[rows, places]
    order = np.argsort(keys, kind="stable")
    rows = rows[order]
    members, roots = bucket_links(keys[order], bits[rows], most, split=False)
    return rows[members], rows[roots]


def bucket_links(keys: np.ndarray, bits: np.ndarray, most: int, split: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows in whole buckets (equal adjacent keys): each member and a root of its bucket.

    With ``split``, members of very large buckets may have a root in each of its parts.
    """
    signed, bits = bits, bits.view(np.uint64)  # bit counts of signed numbers would be those of their magnitude
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    members, roots = [], []
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        part = slice(starts[k], starts[k] + sizes[k])
        member, root = (_split_links(signed[part], most) if split and sizes[k] > SPLIT_BUCKET else _forest(bits[part], most))
        members.append(member + starts[k])
        roots.append(root + starts[k])
    size_of = np.repeat(sizes, sizes)
    small = np.flatnonzero((size_of > 1) & (size_of <= SMALL_BUCKET))
    near, far = [], []
    for step in range(1, int(sizes[sizes <= SMALL_BUCKET].max(initial=1))):
        small = small[small + step < len(keys)]
        small = small[keys[small] == keys[small + step]]
        linked = small[np.bitwise_count(bits[small] ^ bits[small + step]) <= most]
        near.append(linked)
        far.append(linked + step)
    if near and len(a := np.concatenate(near)):
        b = np.concatenate(far)
        root = np.arange(len(keys))
        while True:  # least position reachable, within each bucket
            least = np.minimum(root[a], root[b])
            moved = root.copy()
            np.minimum.at(moved, a, least)
            np.minimum.at(moved, b, least)
            moved = moved[moved]
            if np.array_equal(moved, root):
                break
            root = moved
        touched = np.flatnonzero(root != np.arange(len(keys)))
        members.append(touched)
        roots.append(root[touched])
    none = np.zeros(0, np.int64)
    return np.concatenate(members or [none]), np.concatenate(roots or [none])


def fingerprint_links(nodes: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``most`` (up to 3) bits apart.

    ``nodes(node, bits)`` holds each fingerprint once.  The links connect the
    same nodes as all close pairs would, with a few links per member and bucket at most.
    """
    if not 0 <= most <= 3:
        raise ValueError("the Golay keys find fingerprints at most three bits apart")

    def keyed(batches):
        for batch in batches:
            nodes_, bits = (batch[c].to_numpy(zero_copy_only=False) for c in ("node", "bits"))
            for start in range(0, len(bits), 4096):
                part = slice(start, start + 4096)
                rows, keys = bucket_keys(bits[part])
                yield pa.RecordBatch.from_pydict({"key": keys, "node": nodes_[part][rows], "bits": bits[part][rows]})

    def linked(batches):
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("key", "node", "bits")]
            if len(held[0]) and held[0][0] == rows[0][-1]:
                parts.append(rows)  # the bucket goes on; join its parts once it ends
                continue
            if len(held[0]):
                rows = [np.concatenate([p[i] for p in parts] + [rows[i]]) for i in range(3)]
            last = np.searchsorted(rows[0], rows[0][-1])
            held = [r[last:] for r in rows]
            parts = [held]
            yield from links_of([r[:last] for r in rows])
        if len(held[0]):
            yield from links_of([np.concatenate([p[i] for p in parts]) for i in range(3)])

    def links_of(rows):
        keys, nodes_, bits = rows
        if len(keys) > 1:
            members, roots = bucket_links(keys, bits, most)
            if len(members):
                yield pa.RecordBatch.from_pydict({"a": nodes_[members], "b": nodes_[roots]})

    return (nodes.mapInArrow(keyed, "key long, node long, bits long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the least
    ``doc_id`` that is reached over links between fingerprints at most ``most``
    bits apart, the document itself included.  Texts without a word (null, empty or
    blank) have fingerprint zero and are linked like any other.  Other columns
    of ``docs`` play no part; repeated rows are returned as often as they occur.
    A row without a ``doc_id`` is grouped like any other, but doesn't give its group an id.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    merged = connected_components(fingerprint_links(nodes.select(F.col("bits").alias("node"), "bits"), most))
    rooted = nodes.join(merged.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.select("bits", "root").join(least, "root").select("bits", "component_id")
    return (prints.join(components, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table under ``root``."""
    return near_duplicates(documents(spark, root))
