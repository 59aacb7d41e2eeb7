"""Quality rules: how far a document's characters and common words lie from its language.

Two histograms describe a document: the shares of eight classes of bytes, and
the shares of the words that are common in its language (all others share one
bin).  Each is compared with the same histogram over all documents of the language by the
Jensen-Shannon distance (0 equal, 1 nothing in common).  Short texts scatter
more, so the allowed distance shrinks with the number of words, and below a
minimum length no distance is judged.

The language histograms are sums over every document, gathered as one row per
language, kind and bin.  Words fall into a fixed number of bins by hash, so the
size of these sums depends on the number of languages only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import documents
from aerolake.llm.words import BLANK, Texts, mixed, repeated, slices

SYMBOLS = b"#*$%&|<>"
WORD_BINS = 8192
#: Total weight of a document in the sums of its language, whatever its length.
DOCUMENT_WEIGHT = 10_000_000
#: A bin is common from this share of a language's words.
COMMON_SHARE = 0.002

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Allowed distance: a base, plus a margin over the square root of the number of words.
CLASS_LIMIT = (0.12, 2.0)
WORD_LIMIT = (0.20, 2.2)


def _byte_classes() -> np.ndarray:
    """Class of each byte: small and capital letters, digits, blanks, punctuation, symbols, others, beyond ASCII."""
    classes = np.full(256, 6)
    for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), np.flatnonzero(BLANK),
                                      b".,;:!?'\"()-", SYMBOLS)):
        classes[list(members)] = number
    classes[128:] = 7
    return classes


CLASSES = _byte_classes()
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """The basic counts of each text."""
    starts, ends = texts.words
    row = texts.word_text
    hashes = texts.hashes(starts, ends)
    n = len(texts)
    line_start, line_end = texts.lines
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_row = texts.text_of(line_start)
    _, again = repeated(texts.hashes(line_start, line_end) ^ mixed(line_row.astype(np.uint64)))
    in_window = np.zeros(len(starts), bool)
    if len(starts) > 2:
        windows = mixed(mixed(mixed(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) ^ mixed(row[:-2].astype(np.uint64))
        within = np.flatnonzero(row[:-2] == row[2:])
        several = within[repeated(windows[within])[0]]
        for step in range(3):
            in_window[several + step] = True
    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": texts.per_text(~BLANK[texts.raw] & (texts.raw & 0xC0 != 0x80)),
        "n_symbols": texts.per_text(IS_SYMBOL[texts.raw]),
        "n_dup_lines": np.bincount(line_row[again], minlength=n),
        "n_repeat_words": np.bincount(row[in_window], minlength=n),
    }


def class_histograms(texts: Texts) -> np.ndarray:
    owner = np.repeat(np.arange(len(texts)), texts.sizes)
    return np.bincount(owner * 8 + CLASSES[texts.raw], minlength=8 * len(texts)).reshape(-1, 8)


def word_bins(texts: Texts) -> np.ndarray:
    """Bin of every word, capital letters counted as small ones."""
    raw = texts.raw | ((CLASSES[texts.raw] == 1) * np.uint8(32))
    return (texts.hashes(*texts.words, raw) % np.uint64(WORD_BINS)).astype(np.int64)


def language_sums(docs: DataFrame) -> DataFrame:
    """``(lang, bin, total)``: weight of words per bin, and of byte classes in the bins from ``WORD_BINS``.

    Every document weighs the same, so that a few very long ones don't stand for the language.
    """

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part["text"])
                names, codes = np.unique(np.array(part["lang"].to_pylist(), object).astype(str), return_inverse=True)
                size = WORD_BINS + 8
                row = texts.word_text
                weight = DOCUMENT_WEIGHT // np.maximum(np.bincount(row, minlength=len(texts)), 1)
                totals = np.bincount(codes[row] * size + word_bins(texts), weight[row], size * len(names))
                totals = totals.astype(np.int64).reshape(-1, size)
                classes = class_histograms(texts)
                np.add.at(totals[:, WORD_BINS:], codes,
                          classes * DOCUMENT_WEIGHT // np.maximum(texts.sizes[:, None], 1))
                for name, total in zip(names.tolist(), totals):
                    sums[name] = sums.get(name, 0) + total
        for name, total in sums.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(bins), "bin": bins, "total": total[bins]})

    known = docs.where("lang IS NOT NULL").select("lang", F.col("text").cast("binary"))
    return known.mapInArrow(run, "lang string, bin long, total long").groupBy("lang", "bin").agg(F.sum("total").alias("total"))


class Language:
    """Reference histograms of one language."""

    def __init__(self, bins: np.ndarray, totals: np.ndarray):
        sums = np.zeros(WORD_BINS + 8)
        sums[bins] = totals
        words = sums[:WORD_BINS] / max(sums[:WORD_BINS].sum(), 1)
        common = np.flatnonzero(words >= COMMON_SHARE)
        self.place = np.full(WORD_BINS, len(common))
        self.place[common] = np.arange(len(common))
        self.words = np.concatenate((words[common], [1 - words[common].sum()]))
        self.classes = sums[WORD_BINS:] / max(sums[WORD_BINS:].sum(), 1)


def references(docs: DataFrame) -> dict[str, Language]:
    """Reference histograms by language; at most ``WORD_BINS + 8`` sums per language reach the driver."""
    sums = language_sums(docs).toPandas()
    return {lang: Language(rows["bin"].to_numpy(), rows["total"].to_numpy()) for lang, rows in sums.groupby("lang")}


def distance(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row's shares from the reference; rows without counts give 0."""
    total = found.sum(axis=1, keepdims=True)
    shares = found / np.maximum(total, 1)
    middle = (shares + reference) / 2

    def divergence(p):
        p = np.broadcast_to(p, middle.shape)
        return (p * np.log2(np.divide(p, middle, out=np.ones_like(middle), where=p > 0))).sum(axis=1)

    return np.sqrt(np.maximum(divergence(shares) + divergence(reference), 0) / 2) * (total[:, 0] > 0)


def distances(texts: Texts, langs: list, known: dict[str, Language]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of classes and of common words; without a known language, those to the nearest one."""
    classes, bins, n = class_histograms(texts), word_bins(texts), len(texts)
    found = np.full((2, n), np.inf)
    unknown = np.array([lang not in known for lang in langs])
    for name, language in known.items():
        rows = unknown | np.array([lang == name for lang in langs])
        if rows.any():
            mine = rows[texts.word_text]
            place = (np.cumsum(rows) - 1)[texts.word_text[mine]]
            size = len(language.words)
            words = np.bincount(place * size + language.place[bins[mine]], minlength=size * rows.sum()).reshape(-1, size)
            new = np.stack([distance(classes[rows], language.classes), distance(words, language.words)])
            closer = new.sum(axis=0) < found[:, rows].sum(axis=0)
            found[:, rows] = np.where(closer, new, found[:, rows])
    return tuple(np.where(np.isinf(found), 0, found))


def judged(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every document.

    A document fails the base rules with fewer than 50 words, or when more than
    half of its words lie in repeated three-word windows; it is kept when it
    passes them and both distances are within their limits.  A null text has no
    words and fails.  A null or unknown language is compared with the
    nearest one; without any reference, distances are 0.
    """
    known = references(docs)
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part["text"])
                found = counts(texts)
                classes, words = distances(texts, part["lang"].to_pylist(), known)
                n = found["n_words"]
                failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                root = np.sqrt(np.maximum(n, 1))
                far = (classes > CLASS_LIMIT[0] + CLASS_LIMIT[1] / root) | (words > WORD_LIMIT[0] + WORD_LIMIT[1] / root)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **{k: found[k] for k in numbers},
                                                  "base_failed": failed, "kept": ~failed & ~far,
                                                  "class_distance": classes, "word_distance": words})

    schema = ", ".join(["doc_id long", *(f"{k} long" for k in numbers), "base_failed boolean", "kept boolean",
                        "class_distance double", "word_distance double"])
    return docs.select(F.col("doc_id").cast("long"), "lang", F.col("text").cast("binary")).mapInArrow(run, schema)


def document_quality(spark, root: str) -> DataFrame:
    """Quality verdict of every document under ``root``."""
    return judged(documents(spark, root))
