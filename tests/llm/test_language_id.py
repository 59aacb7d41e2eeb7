"""Accuracy on held-out documents, the pull of each kind of evidence, and odd rows."""

import os

import pytest

from aerolake.llm import language_id

TEXTS = "id long, text string, declared string, suffix string, domain string, host string"


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return language_id.learnt(documents.where("doc_id % 4 <> 0"))


def test_held_out_documents(documents, model):
    langs = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    found = language_id.identified(language_id.of_documents(documents.where("doc_id % 4 = 0")), model).collect()
    assert len(found) == 250
    assert sum(r.language == langs[r.id.doc_id] for r in found) >= 247
    assert sum(r.kept for r in found) >= 249


@pytest.mark.parametrize("lang", ["de", "en", "es", "fr"])
def test_texts_in_an_unknown_language(documents, lang):
    others = language_id.learnt(documents.where(f"lang <> '{lang}'"))
    long = documents.where("length(text) > 300")
    langs = {r.doc_id: r.lang for r in long.select("doc_id", "lang").collect()}
    kept = {True: [], False: []}
    for r in language_id.identified(language_id.of_documents(long), others).collect():
        kept[langs[r.id.doc_id] == lang].append(r.kept)
    assert len(kept[True]) > 50 and sum(kept[True]) <= 0.02 * len(kept[True])
    assert sum(kept[False]) >= 0.99 * len(kept[False])


def test_evidence_around_a_doubtful_text(spark, model):
    plain = [(i, text, lang, suffix, f"site.{suffix}", f"{lang}.site.{suffix}") for i, (text, lang, suffix) in enumerate(
        [("the and of that with this was from", "en", "uk"), ("der die und nicht eine von sich mit", "de", "at")] * 30)]
    odd = [(100, "a", None, None, None, None), (101, "an", "de", "at", "site.at", "de.site.at"),
           (102, "an", "en", "uk", "site.uk", "en.site.uk"), (103, None, "de", "at", "site.at", "de.site.at"), (104, "", None, None, None, None),
           (105, "12 %% 34 \n", "en", "uk", "site.uk", "en.site.uk"), (106, "der die und " * 20000, "en", "uk", "site.uk", "en.site.uk")]
    found = {r.id: r for r in language_id.identified(spark.createDataFrame(plain + odd + odd[:1], TEXTS), model).collect()}
    assert len(found) == 67
    assert [found[i].language for i in (0, 1, 101, 102, 106)] == ["en", "de", "de", "en", "de"]
    assert all((found[i].language, found[i].confidence, found[i].kept) == (None, 0.0, False) for i in (100, 103, 104, 105))


def test_pages(spark, model):
    html = '<!DOCTYPE html><HTML class="x" lang="EN-gb"><head><script>var der = "die";</script></head><p>the &amp; and<br>of</p>'
    pages = spark.createDataFrame([(1, "https://user@www.Example.co.uk:80/fr/?q", html), (2, None, None), (3, "odd", "<p>der die")],
                                  "page_id long, url string, html string")
    rows = {r.id.page_id: r for r in language_id.of_pages(pages).collect()}
    assert bytes(rows[1].text).split() == b"the &amp; and of".split()
    assert tuple(rows[1])[2:] == ("en", "uk", "co.uk", "www.example.co.uk")
    assert tuple(rows[2])[1:] == (b"", None, None, None, None)
    assert {r.id.page_id for r in language_id.identified(language_id.of_pages(pages), model).collect()} == {1, 2, 3}


def test_nothing_to_learn_from(spark, documents, model):
    empty = language_id.learnt(documents.limit(0))
    found = language_id.identified(language_id.of_documents(documents), empty)
    assert found.where("kept OR language IS NOT NULL").count() == 0 and found.count() == 1000
    assert language_id.identified(language_id.of_documents(documents.limit(0)), model).collect() == []
