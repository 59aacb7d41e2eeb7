"""Training order: token sequences of equal length, each at a global slot, in fixed-stride shards.

Documents become token ids, each followed by an end mark, and are packed without gaps into
sequences of equal length.  The sequences are numbered, and a keyed permutation assigns every
number a slot.  Shard k holds the slots from ``k * rows`` on, in order, and every record has
the same number of bytes.  A reader finds any slot by arithmetic, reads shards from
start to end, and resumes from the last slot it has seen.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.bpe import PATTERN, VOCABULARY, read_ranks
from aerolake.llm.permutation import permuted
from aerolake.llm.tables import documents, new_folder, stored

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 32_768
KEY = 7_919
#: Writer options of the table that holds the sequences until their number is known.
STORED_SEQUENCES = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}
#: Records that are read from a shard at once.
READ_RECORDS = 1024


def id_type(ranks: dict) -> np.dtype:
    """Little-endian type that holds every id of the vocabulary and the end mark."""
    return np.dtype("<u2" if len(ranks) < 2 ** 16 else "<u4")


class Encoder:
    """Token ids of texts as bytes."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.library = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.kind = id_type(ranks)
        self.end = np.array([len(ranks)], self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, then the end mark."""
        return self.library.encode_to_numpy(text, disallowed_special=()).astype(self.kind).tobytes() + self.end


def packed(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(part, number, ids)``: sequences of ``length`` ids as little-endian bytes, numbered within each task.

    The last sequence of a task is filled up with end marks.  A null text counts as empty and leaves one end mark.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches):
        encoder = Encoder(SparkFiles.get(name))
        stride = length * encoder.kind.itemsize
        part, number, held = TaskContext.get().partitionId(), 0, b""

        def rows(data):
            nonlocal number
            n = len(data) // stride
            ids = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * stride),
                                                         pa.py_buffer(data)])
            number += n
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part)), pa.array(np.arange(number - n, number)), ids], ["part", "number", "ids"])

        for batch in batches:
            found, size = [held], len(held)
            for text in batch["text"]:
                found.append(encoder.encode(text.as_py() or ""))
                size += len(found[-1])
                if size > 4_000_000:
                    held = b"".join(found)
                    yield rows(held[:len(held) // stride * stride])
                    held = held[len(held) // stride * stride:]
                    found, size = [held], len(held)
            held = b"".join(found)
        if held:
            full = -(-len(held) // stride) * stride
            yield rows(held + encoder.end * ((full - len(held)) // len(encoder.end)))

    return docs.select("text").mapInArrow(run, "part long, number long, ids binary")


def training_order(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """``(shard, slot, ids)``: every sequence at its slot, one partition per shard, in slot order.

    Written by any file format, each partition becomes one shard of equal records; ``write_shards``
    writes them as plain bytes.  Records are compressed one by one while they are shuffled.  No documents
    give no sequences.
    """
    sequences = stored(packed(docs, vocabulary, length), "sequences", STORED_SEQUENCES)
    parts = sequences.groupBy("part").count().toPandas().sort_values("part")  # one row per task that packed
    starts = np.zeros(int(parts["part"].max()) + 1 if len(parts) else 1, np.int64)
    starts[parts["part"]] = parts["count"].cumsum() - parts["count"]
    total = int(parts["count"].sum())

    record_bytes = length * id_type(read_ranks(vocabulary)).itemsize

    def placed(batches):
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            slots = permuted(starts[batch["part"].to_numpy()] + batch["number"].to_numpy(), total, key)
            small = pa.array([codec.compress(ids.as_buffer(), asbytes=True) for ids in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array((slots // shard_sequences).astype(np.int32)), pa.array(slots), small],
                                             ["shard", "slot", "ids"])

    def restored(batches):
        codec = pa.Codec("zstd")
        for batch in batches:
            ids = pa.array([codec.decompress(small.as_buffer(), record_bytes, asbytes=True) for small in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["shard"], batch["slot"], ids], ["shard", "slot", "ids"])

    schema = "shard int, slot long, ids binary"
    return (sequences.mapInArrow(placed, schema).repartitionById(max(1, -(-total // shard_sequences)), F.col("shard"))
            .mapInArrow(restored, schema).sortWithinPartitions("shard", "slot"))


def write_shards(ordered: DataFrame, folder: str) -> None:
    """Write the records as plain bytes, each followed by a line feed: one file in ``shard=<k>`` per shard.

    With ids of ``w`` bytes, slot ``s`` starts at byte ``(s % shard_sequences) * (length * w + 1)`` of its shard.
    """
    ordered.select("shard", F.col("ids").cast("string")).write.partitionBy("shard").text(folder)


def read_shards(spark, folder: str, record_bytes: int, shard_sequences: int = SHARD_SEQUENCES, first_slot: int = 0) -> DataFrame:
    """``(shard, slot, ids)`` of the records of ``record_bytes`` bytes in the shards that ``write_shards`` wrote.

    The records of a shard come in slot order.  A reader that has seen all slots before ``first_slot`` goes on from there: the
    bytes before it are skipped, not read.  A task holds ``READ_RECORDS`` records at a time, however large the shards are.
    """
    stride = record_bytes + 1
    files = spark.read.format("binaryFile").load(folder).select(
        F.regexp_replace("path", "^file:/+", "file:///").alias("path"), (F.col("length") / stride).cast("long").alias("records"),
        F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("int").alias("shard"))
    files = files.withColumn("skipped", F.greatest(F.lit(0).cast("long"), F.lit(first_slot) - F.col("shard").cast("long") * shard_sequences))

    def run(batches):
        for batch in batches:
            for file in batch.to_pylist():
                system, path = pyarrow.fs.FileSystem.from_uri(file["path"])
                with system.open_input_file(path) as records:
                    for start in range(file["skipped"], file["records"], READ_RECORDS):
                        n, slot = min(READ_RECORDS, file["records"] - start), file["shard"] * shard_sequences + start
                        ids = np.frombuffer(records.read_at(n * stride, start * stride), np.uint8).reshape(n, stride)[:, :-1]
                        ends = pa.py_buffer(np.arange(n + 1, dtype=np.int32) * record_bytes)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, file["shard"], np.int32)), pa.array(np.arange(slot, slot + n)),
                             pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(ids.tobytes())])],
                            ["shard", "slot", "ids"])

    return files.where("skipped < records").mapInArrow(run, "shard int, slot long, ids binary")


def document_order(spark, root: str, folder: str | None = None) -> DataFrame:
    """Training order of the documents under ``root``, written as shards and read back from them.

    ``folder`` holds the vocabulary (default TOKENIZER_DIR).
    """
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    shards = new_folder(spark, "shards")
    write_shards(training_order(documents(spark, root), vocabulary), shards)
    return read_shards(spark, shards, SEQUENCE_TOKENS * id_type(read_ranks(vocabulary)).itemsize)
