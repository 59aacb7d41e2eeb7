"""Counts against plain Python, and verdicts on texts made up for the test."""

import random
import re

import pytest

from aerolake.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, kept string, bin int"
WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(3)
    common = {"en": "the of and to in is that it was for".split(), "de": "der die und den von das mit sich ist ein".split()}

    def prose(lang, n):
        return " ".join(rng.choice(common[lang]) if rng.random() < 0.5 else "".join(rng.choices("abcdefgr", k=6))
                        for _ in range(n))

    texts = [(prose(lang, rng.randrange(60, 400)), lang) for lang in common for _ in range(60)]
    texts += [(prose("en", 300).upper(), "en"), (prose("de", 300).replace(" ", "%%% "), "de"),
              (prose("de", 300), None), (prose("de", 300), "xx"), ("same words again " * 80, "en"),
              (None, "en"), ("", None), (" \n\t ", "en"), ("a\nb\na\n\n\n a\na\x0bé ü\na\x0bé ü", "en"), (" x\x1cy", "de"),
              ("line\n" * 30000, "en"), ("x" * 200000, "de"), (prose("en", 49), "en"), (prose("en", 50), "en")]
    rows = [(i, text, lang, "clash", 1) for i, (text, lang) in enumerate(texts + texts[:2])]
    found = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    return rows, found


def test_counts(judged):
    rows, found = judged
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        if text is None or len(text) < 10000:
            r = found[i]
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_verdicts(judged):
    _, found = judged
    assert all(found[i].kept for i in range(120))
    assert [found[i].kept for i in range(120, 134)] == [False, False, True, True] + [False] * 9 + [True]


def test_empty_table(spark):
    assert quality_rules.judged(spark.createDataFrame([], SCHEMA)).collect() == []
