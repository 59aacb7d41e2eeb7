"""Packed sequences against a plain encoding, and reads of the written shards by slot."""

import os
from glob import glob

import numpy as np
import tiktoken

from aerolake.llm import training_order as order
from aerolake.llm.bpe import PATTERN, VOCABULARY, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
#: Made up for the test: blanks beside other white space, at the ends, and in long texts.
TEXTS = [None, "", " ", "one two  three", " lead", "trail ", "a\n b", "a \nb", "don't we'll", "x  y", "é 12 ab12",
         "<|endoftext|> now", "same text", "same text", "long words here " * 3000 + "end"]


def test_encoder():
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(PATH), special_tokens={})
    encoder = order.Encoder(PATH)
    for text in TEXTS[1:]:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == library.encode_ordinary(text) + [50256]


def test_shards_hold_every_sequence_once(spark, tmp_path):
    docs = spark.createDataFrame([(t, 1, "x") for t in TEXTS], "text string, slot int, part string").repartition(3)
    ordered = order.training_order(docs, PATH, length=16, shard_sequences=100)
    rows = ordered.collect()
    assert [r.slot for r in sorted(rows, key=lambda r: r.slot)] == list(range(len(rows)))
    assert all(r.shard == r.slot // 100 and len(r.ids) == 32 for r in rows)
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows), "<u2")
    encoder = order.Encoder(PATH)
    plain = np.frombuffer(b"".join(encoder.encode(t or "") for t in TEXTS), "<u2")
    counts = [np.bincount(found, minlength=50257)[:50256].tolist() for found in (ids, plain)]
    assert counts[0] == counts[1]
    one_task = spark.createDataFrame([(t,) for t in TEXTS], "text string").coalesce(1)
    packed = order.packed(one_task, PATH, length=16).orderBy("number").collect()
    assert b"".join(bytes(r.ids) for r in packed).startswith(b"".join(encoder.encode(t or "") for t in TEXTS))
    folder = str(tmp_path / "shards")
    order.write_shards(ordered, folder)
    for row in rows[::37]:
        path, = glob(f"{folder}/shard={row.shard}/part-*")
        with open(path, "rb") as shard:
            shard.seek(row.slot % 100 * 33)
            assert shard.read(33) == bytes(row.ids) + b"\n"
    assert sorted(order.read_shards(spark, folder, 32, 100).collect()) == sorted(rows)
    rest = order.read_shards(spark, folder, 32, 100, first_slot=137)
    assert sorted(rest.collect()) == sorted(r for r in rows if r.slot >= 137)


def test_documents_are_read_from_their_shards(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = order.document_order(spark, root)
    assert all("/shards-" in path and "/shard=" in path for path in found.inputFiles()) and found.inputFiles()
    assert sorted(found.collect()) == sorted(order.training_order(order.documents(spark, root), PATH).collect())


def test_empty_table(spark, tmp_path):
    ordered = order.training_order(spark.createDataFrame([], "text string"), PATH)
    assert ordered.collect() == []
    order.write_shards(ordered, str(tmp_path / "shards"))
    assert order.read_shards(spark, str(tmp_path / "shards"), 32).collect() == []
