"""Byte-level BPE encoding and decoding with DuckDB queries inside each Spark partition.

The vocabulary is a file of ranks (base64 token, rank).  Two tables come from it:
the text of each token, and the merges ``(left, right) -> merged`` of token ids.
A text is cut into words by the split pattern.  The distinct words of a batch
become rows of token positions; a recursive query joins neighbouring tokens with
the merges and contracts each word's leftmost pair of minimum rank, until no
pair of any word is in the merge table.  Decoding joins the ids of whole texts
with the token table and puts the pieces together by an ordered aggregation.

Words recur across batches, so each task keeps a bounded memory of encoded
stretches of text.  It saves work and never changes a result.
"""

from __future__ import annotations

import base64
import os
import re
from contextlib import closing
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import documents

#: The split pattern of the 50,000-token byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

#: Stretches between blanks that a task remembers, and the most characters they and their ids may have together.
REMEMBERED, REMEMBERED_SIZE = 400_000, 20_000_000
#: Stretches that the split pattern leaves whole.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Bytes of words that one query contracts.
GROUP_BYTES = 500_000
#: Bytes of text that are encoded and decoded at once.  What this takes stays with the Python worker after its task.
BATCH_BYTES = 500_000
#: Words have fewer than 1024 bytes here, so rank and position fit one number, whose minimum is the leftmost pair of least rank.
#: Longer words (blobs, rulers of dashes) are cut where no token can span, and what stays long is contracted in bulk.
LONG_WORD = 300

ENCODE_WORDS = """
WITH RECURSIVE word(word_id, ids) AS (
    SELECT word_id, list(id ORDER BY position) FROM tokens GROUP BY word_id
    UNION ALL
    SELECT word_id, ids[:best % 1024 - 1] || [(best // 1024)::INTEGER] || ids[best % 1024 + 2:]
    FROM word JOIN (
        SELECT word_id, min(merged * 1024 + position) AS best
        FROM (
            SELECT word_id, unnest(ids[:-2]) AS left_id, unnest(ids[2:]) AS right_id, unnest(range(1, len(ids))) AS position
            FROM word
        ) JOIN merges USING (left_id, right_id)
        GROUP BY word_id
    ) USING (word_id)
)
SELECT word_id, array_to_string(arg_min(ids, len(ids)), ' ') AS ids FROM word GROUP BY word_id ORDER BY word_id
"""

#: One step for a single long word: every occurrence of its minimum-rank pair, leftmost first where they overlap.
#: A pair that arises from a merge ranks after it, so this equals contracting them one by one.
CONTRACT_LONG_WORD = """
WITH paired AS (
    SELECT row_number() OVER (ORDER BY position) AS place, position, id, lead(id) OVER (ORDER BY position) AS next_id
    FROM tokens
), ranked AS (
    SELECT place, position, id, merged, merged IS NOT NULL AND merged = min(merged) OVER () AS lowest
    FROM paired LEFT JOIN merges ON left_id = id AND right_id = next_id
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY lowest, run ORDER BY place) % 2 = 1 AND lowest AS contracted
    FROM (SELECT *, place - row_number() OVER (PARTITION BY lowest ORDER BY place) AS run FROM ranked)
)
SELECT position, CASE WHEN contracted THEN merged ELSE id END AS id
FROM (SELECT *, lag(contracted, 1, false) OVER (ORDER BY place) AS consumed FROM runs)
WHERE NOT consumed ORDER BY position
"""

#: A query in one thread adds the pieces in the order in which they come.
DECODE_TEXTS = """
SELECT text_id, string_agg(piece, '') AS text
FROM (SELECT text_id, piece FROM ids JOIN vocabulary USING (id) ORDER BY position) GROUP BY text_id ORDER BY text_id
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def joins_blank(stretch: str) -> bool:
    """Whether a blank beside ``stretch`` would belong to a longer run of white space."""
    return not stretch or stretch[0].isspace() or stretch[-1].isspace()


class Codec:
    """DuckDB tables of one vocabulary, and the stretches of text encoded so far."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.ranks = read_ranks(path)
        self.names = {token: str(rank) for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.stretches: dict[str, str] = {}
        self.size = 0
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.neighbours = np.zeros((256, 256), bool)
        for token in self.ranks:
            raw = np.frombuffer(token, np.uint8)
            self.neighbours[raw[:-1], raw[1:]] = True
        merges = [(self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
                  for token, rank in self.ranks.items() for cut in range(1, len(token))
                  if token[:cut] in self.ranks and token[cut:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        left, right, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        # Each byte of a token is one character here, so that pieces can be joined as strings.
        pieces = pa.array([token.decode("latin-1") for token in self.ranks])
        self._table("merges", left_id=left, right_id=right, merged=merged)
        self._table("vocabulary", id=pa.array(self.ranks.values(), pa.int32()), piece=pieces)

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def close(self) -> None:
        self.db.close()

    def encode(self, texts: list[str]) -> list[str]:
        """Token ids of each text, in decimal and separated by single spaces.

        A single blank between two other characters always starts a word, so the stretches
        between such blanks are encoded alone, and once.
        """
        split = [text.split(" ") for text in texts]
        new = set(chain.from_iterable(split)).difference(self.stretches)
        if len(self.stretches) + len(new) > REMEMBERED or self.size > REMEMBERED_SIZE:
            self.stretches, self.size, new = {}, 0, set(chain.from_iterable(split))
        joined = {part for part in new if joins_blank(part)}
        self._learn(new - joined)
        whole = [bool(joined) and not joined.isdisjoint(parts) for parts in split]
        heads = self._spelled([text if all_ else parts[0] for text, parts, all_ in zip(texts, split, whole)])
        return [head if all_ else " ".join([head, *map(self.stretches.__getitem__, parts[1:])])
                for head, parts, all_ in zip(heads, split, whole)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of each stretch with a blank before it."""
        parts = list(new)
        found = self._spelled([" " + part for part in parts])
        self.stretches.update(zip(parts, found))
        self.size += sum(map(len, parts)) + sum(map(len, found))

    def _spelled(self, texts: list[str]) -> list[str]:
        """Token ids of each text, split into words as it stands."""
        split = [[text] if LETTERS.fullmatch(text, text[:1] == " ") else self.pattern.findall(text) for text in texts]
        raw = {word: word.encode() for word in set(chain.from_iterable(split))}
        names, stretches = self.names, self.stretches
        ids = {word: names.get(token) or (stretches.get(word[1:]) if word[0] == " " else None) for word, token in raw.items()}
        new = [word for word, known in ids.items() if known is None]
        short = [word for word in new if len(raw[word]) <= LONG_WORD]
        found = dict(zip(short, self._contract([raw[word] for word in short])))
        stretches.update((word[1:], spelled) for word, spelled in found.items() if word[0] == " " and LETTERS.fullmatch(word, 1))
        if len(short) < len(new):
            cut = {word: self._uncrossed(raw[word]) for word in new if word not in found}
            pieces = iter(self._contract(list(chain.from_iterable(cut.values()))))
            found.update((word, " ".join([next(pieces) for _ in parts])) for word, parts in cut.items())
        ids.update(found)
        return [ids[parts[0]] if len(parts) == 1 else " ".join(map(ids.__getitem__, parts)) for parts in split]

    def _uncrossed(self, word: bytes) -> list[bytes]:
        """A long word cut between neighbouring bytes that stand together in no token."""
        raw = np.frombuffer(word, np.uint8)
        cuts = [0, *(np.flatnonzero(~self.neighbours[raw[:-1], raw[1:]]) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _contract(self, words: list[bytes]) -> list[str]:
        """Decimal ids of each word after contracting its pairs to the end."""
        found = [""] * len(words)
        short = [i for i, word in enumerate(words) if len(word) <= LONG_WORD]
        sizes = np.array([len(words[i]) for i in short], np.int64)
        # Groups of bounded total length, whatever a single text holds.
        for group in np.split(np.arange(len(short)), np.flatnonzero(np.diff(np.cumsum(sizes) // GROUP_BYTES)) + 1):
            if len(group):
                some = [short[g] for g in group]
                tokens = self.byte_ids[np.frombuffer(b"".join(words[i] for i in some), np.uint8)]
                ids = self._query(ENCODE_WORDS, "tokens", id=tokens, position=np.arange(len(tokens), dtype=np.int32),
                                  word_id=np.repeat(np.arange(len(some), dtype=np.int32), sizes[group]))["ids"]
                for i, text in zip(some, ids.to_pylist()):
                    found[i] = text
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                ids = pa.array(self.byte_ids[np.frombuffer(word, np.uint8)])
                size = None
                while size != len(ids):
                    size = len(ids)
                    ids = self._query(CONTRACT_LONG_WORD, "tokens", id=ids, position=np.arange(size))["id"]
                found[i] = " ".join(map(str, ids.to_pylist()))
        return found

    def decode(self, encoded: list[str]) -> list[bytes]:
        """UTF-8 bytes of each text from its token ids."""
        ids = [np.fromstring(text, np.int32, sep=" ") for text in encoded]
        sizes = [len(i) for i in ids]
        flat = np.concatenate([*ids, np.zeros(0, np.int32)])
        found = self._query(DECODE_TEXTS, "ids", id=flat, position=np.arange(len(flat), dtype=np.int64),
                            text_id=np.repeat(np.arange(len(ids), dtype=np.int32), sizes))
        texts = dict(zip(found["text_id"].to_pylist(), found["text"].to_pylist()))
        return [texts.get(i, "").encode("latin-1") for i in range(len(ids))]


def pieces_of(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES):
    """Cut a batch so that each part holds about ``most`` bytes of text, or a single row."""
    sizes = np.cumsum([len(v.as_buffer() or b"") if v.is_valid else 0 for v in batch[column]])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + most)))
        yield batch.slice(start, end - start)
        start = end


def encoded(docs: DataFrame, vocabulary: str, pattern: str = PATTERN) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)``: the token ids of every text and what they decode to.

    ``ids`` holds decimal ids separated by single spaces, ``decoded`` the bytes
    that the ids stand for, read back from the ids alone.  A null text counts as
    empty and has no ids.  ``vocabulary`` is a path that the driver can read; the file is
    handed to every executor.  Control strings of chat formats are ordinary text.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches):
        with closing(Codec(SparkFiles.get(name), pattern)) as own:  # Python workers outlive their tasks
            for batch in batches:
                for part in pieces_of(batch, "text"):
                    ids = own.encode([text or "" for text in part["text"].cast(pa.string()).to_pylist()])
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()),
                         pa.array(ids, pa.string()), pa.array(own.decode(ids), pa.binary())],
                        ["doc_id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids string, decoded binary"))


def document_tokens(spark, root: str, folder: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document under ``root``.

    ``folder`` holds the vocabulary file and defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = encoded(documents(spark, root), vocabulary)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
