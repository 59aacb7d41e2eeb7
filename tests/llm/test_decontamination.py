"""Planted benchmark items, re-parameterised ones and clean texts, all made up for the test."""

import os
import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from aerolake.llm import decontamination, words

ITEM = ("Yesterday morning Anna bought 12 apples for 3 dollars at the market near the river. "
        "Later that day Anna sold 5 apples to Boris and kept the other apples for herself.")
NEW_VALUES = ITEM.replace("Anna", "Émile").replace("Boris", "Carla").replace("12", "40").replace("5 ", "7 ").replace("3 dollars", "9 euros")
MIXED_UP = NEW_VALUES.replace("day Émile", "day Boris")
DOCS = "doc_id long, text string, item_id string, template int"


def found(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.exact for r in decontamination.contaminated(docs, bench).collect()}


def test_copies_and_new_parameters(spark, monkeypatch):
    rng = random.Random(2)
    filler = [" ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(60)) for _ in range(6)]
    texts = [f"{filler[0]} {ITEM} {filler[1]}", f"{filler[2]}\n{NEW_VALUES}\n{filler[3]}", f"{filler[4]}. {MIXED_UP}",
             filler[5], None, "", ITEM[:90], ITEM.upper()[:40], f"{ITEM} {NEW_VALUES}", ITEM, "5 6 7 8 9 " * 30000]
    items = [ITEM, None, "", "four words are few", ITEM, "1 2 3 4 5 6 7 8 9", filler[0]]
    texts.append(ITEM.replace("day Anna", "day Dora"))  # a near copy: one of three mentions differs
    expected = {(11, 0): False, (0, 0): True, (1, 0): False, (8, 0): False, (9, 0): True, (0, 6): True}
    expected |= {(doc, 4): exact for (doc, item), exact in expected.items() if item == 0}
    assert found(spark, texts, items) == expected
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 10)
    assert found(spark, texts, items) == expected
    assert found(spark, texts, []) == found(spark, [], items) == {}


def test_copies_in_one_case(spark):
    noun = "Der Hund trägt den Ball über die Wiese, und die Katze sieht dem Hund vom Zaun aus zu."
    texts = [ITEM.upper(), ITEM.lower(), noun.lower(), noun.upper(), ITEM.upper().replace("12", "40"), ITEM, NEW_VALUES]
    assert found(spark, texts, [ITEM, noun, ITEM.upper()]) == {
        (0, 0): True, (1, 0): True, (2, 1): True, (3, 1): True, (4, 0): False, (5, 0): True, (6, 0): False,
        (0, 2): True, (1, 2): True, (4, 2): False, (5, 2): True}


def test_new_numbers_may_coincide(spark):
    item = "The farmer puts 3 apples and 5 pears into a basket, then takes 5 apples out and adds 2 kg of plums."
    equal = item.replace("3", "4").replace("5", "4")
    apart = item.replace("5 pears", "7 pears").replace("5 apples", "9 apples").replace("kg", "pounds")
    assert found(spark, [equal, apart, item], [item, equal]) == {
        (0, 0): False, (1, 0): False, (2, 0): True, (0, 1): True, (1, 1): False, (2, 1): False}


def test_new_names_at_sentence_starts(spark):
    item = ("Anna walks along the old canal every morning before work and counts the boats. "
            "Anna writes all of the totals into a small book that she keeps at home.")
    other_word = item.replace("Anna writes", "Then writes")
    texts = [item.replace("Anna", "Émile"), f"Question: {item.replace('Anna', 'Émile')}", f"so {item.replace('Anna', 'Émile')}",
             item.replace("Anna walks", "Émile walks").replace("Anna writes", "Boris writes"), other_word]
    assert found(spark, texts, [item]) == {(0, 0): False, (1, 0): False, (2, 0): False, (4, 0): False}


def test_planted_passages_match_a_plain_search(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    items = spark.read.parquet(f"{root}/benchmark.parquet").collect()
    plain = {(d.doc_id, b.item_id) for d in docs for b in items if b.text.lower() in d.text.lower()}
    assert plain == {(r.doc_id, r.item_id) for r in decontamination.document_leaks(spark, root).collect()}


def test_common_phrases_are_no_leak(spark):
    items = spark.createDataFrame([(1, "At the end of the day")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "They met at the end of the day and went home again.")], "doc_id long, text string")
    assert decontamination.contaminated(docs, items).collect() == []


def test_common_phrases_find_no_candidates(spark):
    phrase = "at the end of the long day we all went home again"
    tails = [" ".join(f"{w}{'abcdefghij'[i]}" for w in ("river", "stone", "cloud", "grass", "lamp")) for i in range(10)]
    items = spark.createDataFrame([(i, f"{phrase} {tail}") for i, tail in enumerate(tails)], "item_id long, text string")
    texts = [phrase] * 200 + [f"so {phrase} {tails[3]} indeed", tails[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = decontamination.benchmark_windows(items)
    matches = decontamination.benchmark_windows(docs.withColumnRenamed("doc_id", "item_id"))
    rarest = decontamination.rarest_windows(wanted, matches, 0.8)
    common = decontamination.benchmark_windows(items.select("item_id", F.lit(phrase).alias("text")))
    assert rarest.count() == 10 * 3 and rarest.join(common, "template").count() == 0
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()] == [(200, 3)]


def test_search_holds_the_windows_of_few_texts_at_once():
    # Made-up text of 3 MB in a thousand documents.
    batch = pa.record_batch({"text": pa.array([b"Some plain words about the 12 rivers of Norland. " * 60] * 1000)})
    tracemalloc.start()
    for part in words.slices(batch, decontamination.SEARCHED_BYTES):
        decontamination.windows(words.Texts(part["text"]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30e6
