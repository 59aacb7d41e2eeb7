"""Token ids against the tiktoken library, and exact round trips."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
#: Made up for the test: odd spacing, contractions, control strings, digits, marks and unusual letters.
TEXTS = ["", " ", "\n\n  x", "Don't we'll  they've", "a\u0301e ½²③ 一二三 ١٢", "<|endoftext|>", "\x00\x1c\x85\u2028 \u3000z",
         "🤷🏽‍♀️ naïve ÀÉ", "0123456789" * 50, "word " * 3000, "ab" * 3000, "a" * 5001, "-=" * 400 + "aaab" * 200, "".join(map(chr, range(33, 900))) * 3, "\t\t\tif x:\r\n", " lead", "trail ", "x \u2009y z", "a\n b c", "a \x1cb c d"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(PATH), special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(PATH)


def test_documents(spark, library):
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, None, *TEXTS[:3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in bpe.encoded(docs, PATH).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert (found[i].ids, found[i].n_tokens) == (" ".join(map(str, ids)), len(ids))
        assert bytes(found[i].decoded) == (text or "").encode()
    assert bpe.encoded(docs.limit(0), PATH).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=4))
def test_any_text(codec, library, texts):
    ids = codec.encode(texts)
    assert ids == [" ".join(map(str, library.encode_ordinary(t))) for t in texts]
    assert codec.decode(ids) == [t.encode() for t in texts]


def test_forgetting_words_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    codec = bpe.Codec(PATH)
    for text in ("alphabetical zebrafish", "one two three four five six", "alphabetical zebrafish again"):
        assert codec.encode([text]) == [" ".join(map(str, library.encode_ordinary(text)))]
