"""Language identification: the text, its declared language, its address and its host, weighed together.

Four kinds of evidence meet as log-probabilities per language:

- the text: frequencies of byte trigrams, learnt from documents of known language;
- the language that the markup declares;
- the suffix of the address (the top-level domain);
- the host, whose share of each language is smoothed towards its domain, that towards the
  suffix, and that towards all texts, so that a host seen once says little.

What a declaration, suffix or host says about the language is estimated from the corpus itself,
by grouped sums of the probabilities that the texts alone give.  A text without letters shows nothing
and is rejected, whatever surrounds it, and so is one whose best language stays doubtful.
So is a text in none of the known languages: even if each trigram counts for the language that it
suits best, such a text stays far less likely than the language's own texts.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import documents, stored
from aerolake.llm.words import Texts, slices

BINS = 2 ** 15
#: Neighbouring trigrams overlap, so each counts for less than independent evidence would.
TEXT_WEIGHT = 0.3
#: Observations that the wider level is worth when it smooths a narrower one.
SMOOTHING = 5.0
MIN_LETTERS = 2
#: How far a text's mean log-probability of a trigram may lie below what is usual for its language,
#: and by how many standard errors more, since short texts vary.
UNUSUAL, STANDARD_ERRORS = 1.5, 3.0
MIN_CONFIDENCE = 0.5

HIDDEN = re.compile(rb"<(script|style|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.IGNORECASE | re.DOTALL)


def _folded() -> np.ndarray:
    """Small letters for capitals, bytes beyond ASCII as they are, and a blank for all others."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


FOLDED = _folded()


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bin of the trigram at each byte, and whether it counts: inside its text and not blank in the middle."""
    raw = FOLDED[texts.raw].astype(np.int64)
    padded = np.concatenate((raw, [32, 32]))
    code = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    counts = padded[1:-1] != 32
    for back in (1, 2):
        last = texts.offsets[1:][texts.sizes >= back] - back
        counts[last] = False
    return (code * 0x9E3779B1 >> 11) % BINS, counts


class TextModel:
    """Log-probability of each trigram bin per language."""

    def __init__(self, sums: pd.DataFrame):
        self.languages = sorted(sums["lang"].unique())
        table = np.zeros((len(self.languages), BINS))
        table[sums["lang"].map({lang: i for i, lang in enumerate(self.languages)}), sums["bin"]] = sums["total"]
        sizes = table.sum(axis=1, keepdims=True)
        # Mean and spread over the language's own trigrams, each judged by all others, as in a new text.
        share, others = table / sizes, np.log((np.maximum(table - 1, 0) + 0.5) / (sizes + 0.5 * BINS))
        self.usual = (share * others).sum(axis=1)
        self.spread = np.sqrt((share * others ** 2).sum(axis=1) - self.usual ** 2)
        self.weights = TEXT_WEIGHT * np.log((table + 0.5) / (sizes + 0.5 * BINS)).astype(np.float32)

    def evidence(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text per language, relative to the best one, and whether any known language fits."""
        bins, counts = trigrams(texts)
        *found, closest = (np.diff(np.concatenate(([0], np.cumsum(weights[bins] * counts, dtype=float)))[texts.offsets])
                           for weights in (*self.weights, self.weights.max(axis=0)))
        found = np.stack(found, axis=1)
        best, n = found.argmax(axis=1), np.maximum(texts.per_text(counts), 1)
        least = self.usual[best] - UNUSUAL - STANDARD_ERRORS * self.spread[best] / np.sqrt(TEXT_WEIGHT * n)
        return found - found.max(axis=1, keepdims=True), closest / TEXT_WEIGHT / n >= least


def learnt(docs: DataFrame) -> TextModel:
    """Trigram model of the languages that label ``docs``; ``BINS`` sums per language reach the driver."""

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part["text"])
                bins, counts = trigrams(texts)
                names, codes = np.unique(np.array(part["lang"].to_pylist(), object).astype(str), return_inverse=True)
                owner = np.repeat(codes, texts.sizes)[counts]
                totals = np.bincount(owner * BINS + bins[counts], minlength=len(names) * BINS).reshape(-1, BINS)
                for name, total in zip(names.tolist(), totals):
                    sums[name] = sums.get(name, 0) + total
        for name, total in sums.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(some), "bin": some, "total": total[some]})

    known = docs.where("lang IS NOT NULL").select("lang", F.col("text").cast("binary"))
    sums = known.mapInArrow(run, "lang string, bin long, total long").groupBy("lang", "bin").agg(F.sum("total").alias("total"))
    return TextModel(sums.toPandas())


def _chance_sums(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Expected number of texts per language for each value of ``keys``, and the number of texts."""
    return rows.groupBy(*keys).agg(F.array(*(F.sum(F.col("chances")[i]) for i in range(n))).alias("sums"),
                                   F.count("*").alias("n"))


def _smoothed(wider: Column) -> Column:
    """Shares of the languages, with the wider level's shares as a few more observations."""
    return F.zip_with("sums", wider, lambda s, w: (s + SMOOTHING * w) / (F.col("n") + SMOOTHING))


def host_priors(rows: DataFrame, overall: list[float]) -> DataFrame:
    """``(suffix, domain, host, prior)``: language shares of each host, smoothed level by level."""
    levels, prior = ["suffix", "domain", "host"], F.array(*map(F.lit, overall))
    hosts = _chance_sums(rows, levels, len(overall))
    found = None
    for depth in (1, 2, 3):
        keys = levels[:depth]
        sums = hosts.groupBy(*keys).agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(len(overall)))).alias("sums"),
                                        F.sum("n").alias("n")) if depth < 3 else hosts
        sums = sums.join(found, keys[:-1]) if found is not None else sums.withColumn("prior", prior)
        found = sums.select(*keys, _smoothed(F.col("prior")).alias("prior"))
    return found


def declarations(rows: DataFrame, overall: list[float]) -> DataFrame:
    """``(declared, told)``: the probability of each declared value given each language, up to a factor."""
    share = F.array(*map(F.lit, overall))
    sums = _chance_sums(rows.where("declared IS NOT NULL"), ["declared"], len(overall))
    return sums.select("declared", F.zip_with(_smoothed(share), share, lambda a, b: a / b).alias("told"))


def identified(texts: DataFrame, model: TextModel) -> DataFrame:
    """``(id, language, confidence, kept)`` for every row of ``texts(id, text, declared, suffix, domain, host)``.

    ``id`` may have any type.  A null declaration says nothing; null parts of an address count as one
    value of their own.  Texts with fewer than two letters (null and empty ones included) and texts in a
    language unknown to the model get language null, confidence 0 and ``kept`` false.  Others
    are kept from a confidence of one half.  Repeated rows are returned as often as they occur.
    """
    n = len(model.languages)
    nothing = [F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept")]
    if not n:
        return texts.select("id", *nothing)
    around = ["declared", "suffix", "domain", "host"]

    def read(batches):
        for batch in batches:
            for part in slices(batch):
                found = Texts(part["text"])
                evidence, known = model.evidence(found)
                chances = np.exp(evidence)
                chances /= chances.sum(axis=1, keepdims=True)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), n).cast(pa.list_(pa.float64()))
                         for v in (evidence, chances)]
                telling = known & (found.per_text(FOLDED[found.raw] != 32) >= MIN_LETTERS)
                yield pa.RecordBatch.from_arrays([part["id"], *(part[c] for c in around), pa.array(telling), *lists],
                                                 ["id", *around, "telling", "evidence", "chances"])

    schema = ", ".join([f"id {texts.schema['id'].dataType.simpleString()}", *(f"{c} string" for c in around),
                        "telling boolean, evidence array<double>, chances array<double>"])
    rows = stored(texts.select("id", F.col("text").cast("binary"), "declared",
                               *(F.coalesce(c, F.lit("")).alias(c) for c in around[1:])).mapInArrow(read, schema),
                  "language-evidence")
    telling = rows.where("telling")
    sums = telling.agg(*(F.sum(F.col("chances")[i]) for i in range(n)), F.count("*")).first()
    overall = [((total or 0.0) + SMOOTHING / n) / (sums[-1] + SMOOTHING) for total in sums[:-1]]
    score = F.zip_with(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)),
                       F.coalesce("told", F.array_repeat(F.lit(1.0), n)), lambda e, t: e + F.log(t))
    best = F.array_max("score")
    scored = (telling.join(host_priors(telling, overall), around[1:]).join(declarations(telling, overall), "declared", "left")
              .withColumn("score", score)
              .withColumn("confidence", 1 / F.aggregate("score", F.lit(0.0), lambda total, s: total + F.exp(s - best)))
              .withColumn("language", F.array(*map(F.lit, model.languages))[F.array_position("score", best).cast("int") - 1]))
    return (scored.select("id", "language", "confidence", (F.col("confidence") >= MIN_CONFIDENCE).alias("kept"))
            .union(rows.where("NOT telling").select("id", *nothing)))


def of_documents(docs: DataFrame) -> DataFrame:
    """Evidence of documents: their text, and their source in place of a host."""
    none = F.lit(None).cast("string")
    return docs.select(F.struct(F.col("doc_id"), none.cast("long").alias("page_id")).alias("id"), "text",
                       none.alias("declared"), none.alias("suffix"), none.alias("domain"), F.col("source").alias("host"))


def of_pages(pages: DataFrame) -> DataFrame:
    """Evidence of web pages: visible text, declared language, and the parts of the host name.

    The domain is the last two parts of the host name.  A missing part is null.
    """

    @F.pandas_udf("binary")
    def visible(html: pd.Series) -> pd.Series:
        return html.map(lambda page: HIDDEN.sub(b" ", page) if page else b"")

    def found(text: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    host = F.lower(found("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"))
    return pages.select(
        F.struct(F.lit(None).cast("long").alias("doc_id"), "page_id").alias("id"), visible(F.col("html").cast("binary")).alias("text"),
        F.lower(found("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), F.substring_index(host, ".", -2).alias("domain"), host.alias("host"))


def corpus_languages(spark, root: str) -> DataFrame:
    """``(doc_id, page_id, language, confidence, kept)`` of all documents and web pages under ``root``."""
    docs = documents(spark, root)
    texts = of_documents(docs).unionByName(of_pages(spark.read.parquet(f"{root}/pages.parquet")))
    return identified(texts, learnt(docs)).select("id.doc_id", "id.page_id", "language", "confidence", "kept")
