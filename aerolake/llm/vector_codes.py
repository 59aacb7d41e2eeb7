"""Vectors compressed to one byte per part, with a metric tree over each codebook.

A vector is cut into equal parts.  Each part position has a codebook of up to 256 entries, and a part is
written as the number of its nearest entry.  Codebooks are learnt from all vectors, by rounds of
assigning parts and averaging them.

The nearest entry is found through a GNAT (geometric near-neighbour access tree).  A node holds split points,
and every other entry belongs to the split point nearest to it.  For each split point and each such group,
the node knows the least and the greatest distance between them.  A query measures its distances to the
split points.  By the triangle inequality, a group whose range lies further from such a distance than the
best entry so far holds nothing nearer, and is passed over as a whole.  Only strictly worse groups are
passed over, with an allowance for rounding, and distances are compared as whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from aerolake.llm import vectors
from aerolake.llm.tables import stored
from aerolake.operators.joins import checked_small_side

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SPLITS = 16
#: Allowance for rounding when distances are compared with ranges, as a share of the distance.
SLACK = 1e-9
#: Rows that are searched for at once.
BLOCK = 8192


class Gnat:
    """Tree over numbered points that finds the nearest point of many queries at once."""

    def __init__(self, points: np.ndarray, numbers: np.ndarray | None = None, splits: int = SPLITS):
        numbers = np.arange(len(points)) if numbers is None else numbers
        far = vectors.squared_distances(points, points)
        chosen = [0]
        while len(chosen) < min(splits, len(points)):  # the point furthest from those chosen so far
            distance = far[:, chosen].min(axis=1)
            distance[chosen] = -1
            chosen.append(int(distance.argmax()))
        chosen.sort()
        self.points, self.numbers = points[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(points)), chosen)
        owner = far[np.ix_(rest, chosen)].argmin(axis=1)
        groups = [rest[owner == i] for i in range(len(chosen))]
        self.owners = [i for i, group in enumerate(groups) if len(group)]
        self.groups = [Gnat(points[groups[i]], numbers[groups[i]], splits) for i in self.owners]
        ranges = [np.sqrt(far[np.ix_(chosen, groups[i])]) for i in self.owners]
        self.middles = [(r.min(axis=1) + r.max(axis=1)) / 2 for r in ranges]
        self.halves = [(r.max(axis=1) - r.min(axis=1)) / 2 + SLACK * (r.max(axis=1) + 1) for r in ranges]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point of each query and the squared distance; ties go to the lower number."""
        best, found = np.full((2, len(queries)), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), best, found)
        return found, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        squared = vectors.squared_distances(queries[rows], self.points)
        first = squared.argmin(axis=1)
        least, number = squared[np.arange(len(rows)), first], self.numbers[first]
        better = (least < best[rows]) | (least == best[rows]) & (number < found[rows])
        best[rows[better]], found[rows[better]] = least[better], number[better]
        distances = np.sqrt(squared)
        # The group of the nearest split point comes first, since it narrows the search in the others.
        for own in (True, False):
            for owner, group, middle, half in zip(self.owners, self.groups, self.middles, self.halves):
                turn = np.flatnonzero((first == owner) == own)
                beyond = np.abs(distances[turn] - middle) - half  # from each distance to the range, below 0 inside it
                near = turn[beyond.max(axis=1) <= np.sqrt(best[rows[turn]]) * (1 + SLACK)]
                if len(near):
                    group._search(queries, rows[near], best, found)


def _coded(batches, trees: list[Gnat], width: int):
    """Ids, parts, entry numbers and squared distances of blocks of rows, the last three by row and part."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            parts = vectors.matrix(block["vector"], len(trees) * width).reshape(-1, len(trees), width)
            found = [tree.nearest(parts[:, i]) for i, tree in enumerate(trees)]
            numbers, squared = (np.stack(columns, axis=1) for columns in zip(*found))
            yield block, parts, numbers, squared


def compressed(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
               scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of each usable vector of ``table(vec_id, embedding, label)``, and the codebooks.

    ``code`` holds one byte per part, ``error`` the squared distance to what the code stands for.  The
    codebooks are an array by part, entry and component.  Components count as the floor of ``scale`` times their value.

    Vectors that are null or hold a null or non-finite component get no row, nor do those that can't be cut into equal
    parts or are not as long as the one with the least id.  The vectors with the least ids are the first entries; rows that
    repeat an id are ordered by the vectors, missing ids come last.  Repeated rows count as often as they occur,
    other columns play no part, and an empty table gives no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    usable = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    kept = vectors.whole_vectors(table.select(F.col("vec_id").cast("long"), "label", "embedding").where(usable), scale)
    order = [F.col("vec_id").isNull(), "vec_id", "vector"]
    first = kept.orderBy(*order).first()
    size = len(first.vector) if first else parts
    kept = stored(kept.where(F.size("vector") == size), "whole-vectors")
    label = kept.schema["label"].dataType.simpleString()
    start = np.array([row.vector for row in kept.orderBy(*order).limit(entries).collect()], np.int64)
    width = size // parts
    codebooks = start.reshape(-1, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        trees = [Gnat(book) for book in codebooks]

        def summed(batches, trees=trees, count=len(start)):
            sums = vectors.Sums(parts * count, width)
            for _, found, numbers, _ in _coded(batches, trees, width):
                sums.add((numbers + np.arange(parts) * count).ravel(), found.reshape(-1, width))
            yield sums.batch()

        flat = vectors.moved(codebooks.reshape(-1, width), kept.mapInArrow(summed, vectors.Sums.schema))
        codebooks = flat.reshape(codebooks.shape)
    trees = [Gnat(book) for book in codebooks] if len(start) else []

    def coded(batches):
        for block, _, numbers, squared in _coded(batches, trees, width):
            ends = pa.py_buffer(np.arange(len(numbers) + 1, dtype=np.int32) * parts)
            code = pa.Array.from_buffers(pa.binary(), len(numbers), [None, ends, pa.py_buffer(numbers.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays([block["vec_id"], block["label"], code, pa.array(squared.sum(axis=1))],
                                             ["vec_id", "label", "code", "error"])

    return kept.mapInArrow(coded, f"vec_id long, label {label}, code binary, error long"), codebooks


def restored(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with ``vector``, the whole-number vector that each code stands for."""

    def run(batches):
        for batch in batches:
            numbers = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, len(codebooks))
            found = codebooks[np.arange(len(codebooks)), numbers].reshape(len(numbers), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "vector"])

    return codes.mapInArrow(run, StructType([*codes.schema.fields, StructField("vector", ArrayType(LongType()))]))


def embedding_codes(spark, root: str) -> DataFrame:
    """Code and error of every embedding under ``root``, with the error summed over its label and a digest of the codebooks."""
    found, codebooks = compressed(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = stored(found, "vector-codes")
    errors = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "known_label")
    return found.join(checked_small_side(errors), F.col("label").eqNullSafe(F.col("known_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vectors.digest(codebooks.ravel().tolist())).alias("codebooks_sha256"))
