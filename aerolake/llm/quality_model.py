"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Every text is reduced to twenty numbers once, in parallel.  Trees are fitted on the
labelled ones (at most ``sample`` rows, chosen by a hash of their id): features are
binned by quantile, each level of a tree sums gradients per node and bin, and
the best cut of each node comes from the running sums.  All trees have the same
depth and are kept as flat arrays of features, thresholds and leaf values, so
scoring walks every row of a batch down a tree level by level in numpy.

The inputs are counts and shares of the text alone; ids, sources, languages and
labels are never among them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.quality_rules import class_histograms, counts
from aerolake.llm.tables import documents, stored
from aerolake.llm.words import Texts, mixed, repeated, slices

#: Most labelled rows that a fit gathers.
SAMPLE = 50_000
HOLDOUT_FOLDS = 5
THRESHOLD = 0.3


def statistics(texts: Texts) -> np.ndarray:
    """Twenty numbers per text; all zero for one without bytes."""
    found = counts(texts)
    starts, ends = texts.words
    row, n = texts.word_text, len(texts)
    words = np.maximum(found["n_words"], 1)
    size = np.maximum(texts.sizes, 1)
    _, again = repeated(texts.hashes(starts, ends) ^ mixed(row.astype(np.uint64)))
    lines = texts.text_of(texts.lines[0])
    n_lines = np.maximum(np.bincount(lines, minlength=n), 1)
    lengths = ends - starts
    mean = np.bincount(row, lengths, n) / words
    capital = (texts.raw[starts] >= 65) & (texts.raw[starts] <= 90)
    return np.column_stack([
        np.log1p(found["n_words"]), found["word_chars"] / words, found["n_symbols"] / words,
        found["n_dup_lines"] / n_lines, found["n_repeat_words"] / words, class_histograms(texts) / size[:, None],
        np.log1p(n_lines), words / n_lines, np.bincount(row[again], minlength=n) / words,
        np.bincount(row[capital], minlength=n) / words, np.bincount(row[lengths == 1], minlength=n) / words,
        np.sqrt(np.maximum(np.bincount(row, lengths.astype(float) ** 2, n) / words - mean ** 2, 0)),
        np.bincount(row[lengths > 20], minlength=n) / words,
    ]) * (texts.sizes[:, None] > 0)


@dataclass
class Trees:
    """Trees of equal depth; node k has the children 2k+1 and 2k+2, and rows above the threshold go to the second."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, bins: int = 48,
        rate: float = 0.15, ridge: float = 1.0) -> Trees:
    """Boost ``rounds`` trees on the log loss of labels ``y`` (0 or 1).

    The first guess is the smoothed share of label 1, and without both labels it stays the only one.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    trees = Trees(prior, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return trees
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower")
    codes = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])])
    total = np.full(len(y), prior)
    grown = []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - y, chance * (1 - chance)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first) * bins
            left = np.stack([[np.bincount(place + codes[:, f], weight, width * bins).reshape(width, bins).cumsum(axis=1)
                              for f in range(x.shape[1])] for weight in (slope, curve)])
            whole = left[..., -1:]
            gain = (left[0] ** 2 / (left[1] + ridge) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + ridge)
                    - whole[0] ** 2 / (whole[1] + ridge))[..., :-1]
            gain = gain.transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            worth = gain[np.arange(width), best] > 1e-6
            feature, cut = np.divmod(best, bins - 1)
            features[first:first + width] = feature
            thresholds[first:first + width] = np.where(worth, cuts[cut, feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += leaves[leaf]
        grown.append((features, thresholds, leaves))
    return Trees(prior, *map(np.stack, zip(*grown)))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept back from fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLDOUT_FOLDS == 0


def scored(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    ``labels(doc_id, quality)`` marks good documents with 1.  Labels of held-out documents and
    null labels are not used.  A null text is scored like an empty one.  With one kind of label
    only, or none, every document gets the smoothed share of label 1.
    """

    def measure(batches):
        for batch in batches:
            for part in slices(batch):
                numbers = statistics(Texts(part["text"]))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(numbers.ravel()), numbers.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "numbers"])

    measured = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                      .mapInArrow(measure, "doc_id long, numbers array<double>"), "text-statistics")
    marks = labels.where("quality IS NOT NULL").select(F.col("doc_id").cast("long"), "quality")
    known = (marks.where(~held_out()).join(measured, "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample).select("numbers", "quality").toPandas())
    trees = fit(np.stack(known["numbers"]) if len(known) else np.zeros((0, 1)), known["quality"].to_numpy(float))

    def score(batches):
        for batch in batches:
            rows = batch["numbers"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(trees.scores(rows))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_scores(spark, root: str) -> DataFrame:
    """Quality score of every document under ``root``, learnt from its labels table."""
    return scored(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
