"""Deleted lines against a search over all pairs of runs in plain Python."""

import random

import pytest

from aerolake.llm import line_dedup

SCHEMA = "doc_id long, text string, deleted_lines string, line int"


def plain(rows, min_words):
    """Text and number of deleted lines per document, by comparing every run with all earlier positions."""
    documents = sorted({(i, text) for i, text, *_ in rows if text is not None and i is not None})
    lines = [(d, k, line) for d, (_, text) in enumerate(documents) for k, line in enumerate(text.split("\n"))]
    gone = set()
    for b in range(len(lines)):
        for a in range(b):
            size = 0
            while (b + size < len(lines) and lines[a + size][2] == lines[b + size][2]
                   and lines[a + size][0] == lines[a][0] and lines[b + size][0] == lines[b][0]):
                size += 1
            if sum(len(line.split()) for *_, line in lines[b:b + size]) >= min_words:
                gone |= set(range(b, b + size))
    left = {(i, None): (None, 0) for i, text, *_ in rows if text is None}
    left |= {(i, text): (text, 0) for i, text, *_ in rows if i is None}
    for d, (i, text) in enumerate(documents):
        kept = [line for n, (e, _, line) in enumerate(lines) if e == d and n not in gone]
        left[i, text] = ("\n".join(kept), text.count("\n") + 1 - len(kept))
    return left


@pytest.mark.parametrize(("seed", "common_keys"), [(0, 100_000), (1, 20), (2, 1)])
def test_matches_plain_search(spark, monkeypatch, seed, common_keys):
    monkeypatch.setattr(line_dedup, "COMMON_KEYS", common_keys)  # all, some or no lines count as common
    rng = random.Random(seed)
    lines = ["", "a", "b c", "d e f", "é g h i", "j k l m n o p q", "r  s", "\t"]
    rows = [(rng.randrange(-50, 50) * 3 + 1, "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))) for _ in range(40)]
    rows += rows[:5] + [(500 + i, text) for i, (_, text) in enumerate(rows[:5])]
    rows += [(600, None), (601, ""), (602, "\n\n\n"), (None, rows[0][1]), (603, "only here " * 9000)]
    rows = [(*r, "clash", 1) for r in rows]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words=9).collect()
    expected = plain(rows, 9)
    assert sorted(((r.doc_id or 0), r.text or "", r.deleted_lines) for r in found) == \
        sorted(((r[0] or 0), expected[r[0], r[1]][0] or "", expected[r[0], r[1]][1]) for r in rows)
    assert sum(r.deleted_lines for r in found) > 20 and found[0].line == 1


def test_long_passages_go_and_short_lines_stay(spark):
    passage = " ".join(f"word{i}" for i in range(51))
    texts = [f"Start.\n{passage}\nEnd.", f"Other.\n{passage}\nEnd.", "Start.\nEnd.", f"{passage}\n{passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == [texts[0], "Other.", "Start.\nEnd.", ""]


def test_no_python_runs_on_executors(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "a\nb")], "doc_id long, text string")
    plan = line_dedup.without_repeated_lines(docs, 1)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert line_dedup.without_repeated_lines(docs.limit(0)).collect() == []


def test_blank_lines_are_no_passage(spark):
    rows = [(1, "a" + "\n" * 60 + "b"), (2, "c" + "\n" * 60 + "d")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.deleted_lines) for r in found) == [(*row, 0) for row in rows]


def test_plan_does_not_grow_with_the_length_of_passages(spark):
    joins = []
    for n in (2, 40):
        passage = "\n".join(f"word{i}" for i in range(n))
        docs = spark.createDataFrame([(1, passage), (2, f"new\n{passage}")], "doc_id long, text string")
        found = line_dedup.without_repeated_lines(docs, n)
        joins.append(found._jdf.queryExecution().executedPlan().toString().count("Join "))
        assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, passage), (2, "new")]
    assert joins[0] == joins[1]
