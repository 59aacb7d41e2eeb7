"""Packed sequences against the plain algorithm and against whole texts encoded by the library."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
#: Made up for the test: white space of all kinds, control strings, marks, and long words and texts.
TEXTS = [None, "", " \n ", "One two", "same", "same", "it's  1234\tÜber uns x\x1cy\x85z", "a\0b \0 c\0", "<|endoftext|> now",
         "é e ́x", "İstanbul ΣΑΣ", "x" * 9000, "many words here, " * 700, "日本語のテキスト" * 40]


def plain(text):
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    return library.encode(text or "", add_special_tokens=False).ids + [1]


def plain_best_fit(lengths, capacity):
    """Sequences that best-fit decreasing opens when it looks at every open one for every piece."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def placed_lengths(counts, capacity):
    """Offsets and lengths of the pieces in each sequence, as the plan places them."""
    plan, found = packing.best_fit(counts, capacity).tolist(), {}
    for row, after in zip(plan, [*plan[1:], None]):
        length, rank, first, each, offset = row
        last = after[1] if after and after[0] == length else counts[length]
        for turn in range(last - rank):
            found.setdefault(first + turn // each, []).append((offset + turn % each * length, length))
    return found


@pytest.mark.parametrize("seed", range(8))
def test_plan_is_that_of_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(rng.choice([0.02, 0.3])))) for _ in range(rng.choice([1, 50, 700]))]
    found = placed_lengths(Counter(lengths), capacity)
    assert sorted(found) == list(range(len(found)))
    for members in found.values():
        members.sort()
        assert [offset for offset, _ in members] == [sum(n for _, n in members[:i]) for i in range(len(members))]
    assert sorted(capacity - sum(n for _, n in members) for members in found.values()) == plain_best_fit(lengths, capacity)


def test_words_are_encoded_as_in_whole_texts():
    encoder = packing.WordEncoder(PATH)
    found = [encoder.encode((text or "").encode()) for text in TEXTS * 2]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain(text) for text in TEXTS * 2]


def test_documents_come_back_from_their_sequences(spark):
    rows = [(i % 11, text, 5, "x") for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, part string").repartition(4)
    placed = packing.packed(docs, PATH, capacity=128)
    whole = {row.sequence_id: bytes(row.ids) for row in packing.sequences(placed).collect()}
    found = []
    for row in placed.collect():
        assert whole[row.sequence_id][4 * row.offset:][:4 * row.length] == bytes(row.ids)
        found.append((row.doc_id, row.piece, row.start, row.length, bytes(row.ids)))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(plain(text), "<u4")
        expected += [(doc_id, k, s, len(ids[s:s + 128]), ids[s:s + 128].tobytes()) for k, s in enumerate(range(0, len(ids), 128))]
    assert sorted(found) == sorted(expected)
    assert sum(map(len, whole.values())) == sum(len(piece[-1]) for piece in expected)
    assert max(map(len, whole.values())) <= 4 * 128
    assert len(whole) == len(plain_best_fit([piece[3] for piece in expected], 128))


def test_documents_of_the_catalog(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    found = packing.document_sequences(spark, odd_root).collect()
    assert sum(row.piece == 0 for row in found) == docs.count()
    sizes = Counter()
    for row in found:
        sizes[row.sequence_id] += row.length
    assert max(sizes.values()) <= 4096 and len(sizes) == len(plain_best_fit([row.length for row in found], 4096))


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
