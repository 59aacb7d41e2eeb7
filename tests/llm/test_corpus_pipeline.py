"""Each stage's decisions on documents made up for the test, and the whole run on a small catalog."""

import os

import corpus_pipeline

ITEM = "Ann has 3 red apples and 4 green pears, and she gives half of all her fruit to Bob and his sister."
PASSAGE = " ".join(f"the passage of word{i}" for i in range(20))


def text(start, n=120):
    return " ".join(f"the {i * i} and of that{i} this" for i in range(start, start + n))


def test_decisions(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = [(1, text(0)), (2, text(0)), (3, f"{text(5000)}\n{PASSAGE}"), (4, f"{text(9000)}\n{PASSAGE}"), (5, None), (6, "12 34 --"),
            (7, f"{text(20000)} {ITEM}"), (8, text(30000)), (9, text(30000) + " more")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    left = docs
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, root), "stage")
        assert left.schema.simpleString() == docs.schema.simpleString()
        kept.append({r.doc_id: (r.text, r.n_chars) for r in left.collect()})
    assert [sorted(k) for k in kept] == [[1, 2, 3, 4, 7, 8, 9]] * 2 + [[1, 2, 3, 4, 7, 8], [1, 2, 3, 4, 8]]
    assert kept[1][2] == ("", 0) and kept[1][4] == (text(9000), len(text(9000)))
    assert {r.doc_id: r.text for r in corpus_pipeline.run(spark, root).collect()} == {i: t for i, (t, _) in kept[3].items()}


def test_one_is_left_of_each_group_with_repeated_or_null_ids(spark):
    rows = [(None, text(0)), (1, text(0)), (1, text(0)), (None, text(5000)), (None, text(5000)), (2, text(9000)), (2, text(20000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[1], rows[3], rows[5], rows[6]], key=str)


def test_small_catalog(spark, data_dir):
    found = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert 500 < found.count() < 1000


def test_rows_are_judged_one_by_one_with_repeated_or_null_ids(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    clean, leaking = text(0), f"{text(5000)} {ITEM}"
    rows = [(1, clean), (1, leaking), (None, leaking), (None, clean), (2, "12 34 --")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.without_benchmarks(spark, docs, root).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(1, clean), (0, clean), (2, "12 34 --")])
    left = corpus_pipeline.known_language(spark, docs, root).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1, 1]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).collect() == []
