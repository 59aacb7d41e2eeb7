"""Best-fit packing: documents are put together into as few full token sequences as possible.

Best-fit decreasing takes the pieces from the longest to the shortest and puts each into the open sequence
with the least room that still takes it.  A segment tree over the remaining capacities finds that
sequence in logarithmic time.  Only lengths matter for this, and there are no more of them than a sequence
has places.  So Spark counts the pieces of each length, and equally long pieces are placed together: the
plan is that of the whole corpus, at the size of a table of lengths.

Every piece then finds its place alone.  It is the n-th of its length, which follows from its number in its
task and the counts of the tasks before, and the plan says where the n-th piece of a length goes.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm.tables import documents, stored
from aerolake.operators.joins import checked_small_side

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
#: The end mark, id 1, as it is written.
END_BYTES = array("I", [1]).tobytes()
#: Words up to this many bytes are remembered within a task, up to this many words.
SHORT_WORD, REMEMBERED_WORDS = 40, 500_000
#: Words of Latin letters, digits and signs, and the parts into which the vocabulary's pattern cuts them once in small letters.
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from U+0100 on.
UNSEEN = [byte for byte in range(256) if not (0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD)]
WRITTEN = {byte: 0x100 + i for i, byte in enumerate(UNSEEN)}
BATCH_BYTES = 4_000_000


class WordEncoder:
    """Token ids of texts for a vocabulary that ignores white space.

    No token reaches across white space, so words are encoded once and remembered.  Latin words go straight to
    the library's merge rules, part by part; all others take its whole path.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # control strings in a text are ordinary text
        self.merges = self.library.model
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a text, followed by the end mark."""
        words = text.split()
        new = {word for word in words if word not in self.words}
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words, self.parts, new = {}, {}, set(words)
        self.words.update((word, self._ids(word.decode())) for word in new)
        ids = b"".join(map(self.words.__getitem__, words))
        for word in new:
            if len(word) > SHORT_WORD:
                del self.words[word]
        return ids + END_BYTES

    def _ids(self, word: str) -> bytes:
        if len(word) > SHORT_WORD or not LATIN_WORD.fullmatch(word):
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        return b"".join([self.parts.get(part) or self._part_ids(part) for part in LATIN_PARTS.findall(word.lower())])

    def _part_ids(self, part: str) -> bytes:
        written = part.encode().decode("latin-1").translate(WRITTEN)
        self.parts[part] = array("I", [token.id for token in self.merges.tokenize(written)]).tobytes()
        return self.parts[part]


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that knows which capacities are in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, number: int) -> None:
        """Open ``number`` sequences from ``first`` on, with ``room`` places each."""
        if number and room:
            self.runs[room].append((first, number))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        """Remove a run of sequences with exactly ``room`` places."""
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """Least remaining capacity that takes ``length``."""
        node = length + self.leaves
        if not self.used[node]:
            while node > 1 and (node % 2 or not self.used[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, rank, first sequence, pieces in each, offset).

    A row holds for the pieces of that length from ``rank`` on, up to the next row.  Best fit puts the next
    piece of the same length into the sequence that has just taken one, for as long as it fits, since
    that one now has the least room.  So each sequence takes as many as fit before the next one does.
    """
    sequences, opened, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = sequences.tightest(length)
            each = (room or capacity) // length
            if room is None:
                room, first, number = capacity, opened, -(-(total - rank) // each)
                opened += number
            else:
                first, number = sequences.take(room)
            plan.append((length, rank, first, each, capacity - room))
            full, rest = divmod(min(total - rank, each * number), each)
            sequences.add(room, first + full + bool(rest), number - full - bool(rest))
            sequences.add(room - each * length, first, full)
            sequences.add(room - rest * length, first + full, bool(rest))
            rank += full * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids, part, number)``: every document's ids, cut where they exceed ``capacity``.

    ``number`` counts the pieces of equal length within the task ``part``.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches):
        encoder, part = WordEncoder(SparkFiles.get(name)), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)

        def rows(found):
            ids, piece, start, data = zip(*found)
            length = np.array([len(d) // 4 for d in data], np.int64)
            number = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
            np.add.at(seen, length, 1)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": length, "ids": pa.array(data, pa.binary()), "part": np.full(len(ids), part, np.int32), "number": number})

        found, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = encoder.encode(text.as_py() or b"")
                for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                    found.append((doc_id, piece, start // 4, data[start:start + 4 * capacity]))
                size += len(data)
                if size > BATCH_BYTES:
                    yield rows(found)
                    found, size = [], 0
        if found:
            yield rows(found)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, part int, number long")


def packed(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)``: every piece of every document at its place.

    ``ids`` are little-endian 32-bit token ids; each document ends with the end mark.  Only documents of more than
    ``capacity`` ids are cut, into pieces of that length and a rest.  ``start`` counts the ids of the document before the
    piece, ``offset`` those of the sequence.  A null or empty text leaves the end mark.  Repeated rows and ids are packed as
    often as they occur, other columns play no part, and an empty table gives no rows.
    """
    found = stored(pieces(docs, vocabulary, capacity), "token-pieces")
    counts = found.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = stored(counts.withColumn("before", before), "pieces-before")
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # a row per length
    plan = best_fit({row.length: row.n for row in lengths}, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]
    plan = plan[np.argsort(keys)]
    keys = np.sort(keys)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1]
        sequence, turn = np.divmod(rank.to_numpy() - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 2] + sequence, "offset": row[:, 4] + turn * length.to_numpy()})

    ranked = found.join(checked_small_side(counts.drop("n")), ["length", "part"])
    return (ranked.withColumn("place", place("length", F.col("before") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the pieces of each sequence put together in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def document_sequences(spark, root: str, folder: str | None = None) -> DataFrame:
    """Place of every piece of the documents under ``root``, with a checksum of its ids.

    ``folder`` holds the vocabulary (default TOKENIZER_DIR).
    """
    placed = packed(documents(spark, root), os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
