"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)``: the documents that the stage before has kept, and the catalog
folder with the other tables.  All but the last return the columns of the documents table.
``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import bpe, decontamination, language_id, line_dedup, simhash
from aerolake.llm.tables import documents, stored
from aerolake.operators.joins import checked_small_side


def _numbered(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number per ``row``, and the same rows with that number as their id.

    Stages judge rows by this number, since ids may repeat or be null.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), name)
    return rows, rows.drop("doc_id").withColumnRenamed("row", "doc_id")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without the numbers in ``dropped``; few numbers are sent to the documents instead of the reverse."""
    return rows.join(checked_small_side(dropped), "row", "left_anti").drop("row")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    rows, named = _numbered(docs, "documents-to-identify")
    found = language_id.identified(language_id.of_documents(named), language_id.learnt(named))
    return _without(rows, found.where("NOT kept").select(F.col("id.doc_id").alias("row"))).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of repeated line runs from the texts; every document stays."""
    found = line_dedup.without_repeated_lines(docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the least id, or any if no id is known."""
    rows, named = _numbered(docs, "documents-to-group")
    found = simhash.near_duplicates(named.select("doc_id", "text"))
    groups = stored(found.select(F.col("doc_id").alias("row"), "component_id"), "document-groups")
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("hash"), "row")
    first = (groups.join(rows.select("row", rank.alias("rank")), "row")
             .groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("component_id", F.col("first.row").alias("first")))
    dropped = groups.join(checked_small_side(first), "component_id").where("row <> first").select("row")
    return _without(rows, dropped).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, named = _numbered(docs, "documents-to-search")
    found = decontamination.contaminated(named, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(rows, found.select(F.col("doc_id").alias("row")).distinct()).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    found = bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return found.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_passages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
