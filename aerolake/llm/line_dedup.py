"""Line deduplication: later copies of repeated runs of lines are deleted.

All lines stand in one sequence, ordered by document id and line number, with a
gap after each document.  Prefix doubling ranks the suffixes of this sequence:
suffixes that start with the same 2^k lines share a rank, the position of the
first of them, and pairs of ranks 2^k lines apart give the ranks for 2^(k+1) lines.
Suffixes of one rank form an interval of the suffix array whose common prefix has
at least that length.  A run of any length m is identified by the ranks of its
first and its last 2^k lines, for the largest 2^k up to m.

A repeated run counts when it holds at least ``min_words`` words.  Every line of such
a run lies in a shortest stretch with that many words that starts or ends in the
run, so it is enough to look these stretches up, and the union of those with an earlier
copy is the union of all maximal repeated runs.  The first copy of a run stays.

Everything is built from DataFrame functions.  Only line hashes and positions are
shuffled for the search, ranks are minima that combine before the shuffle, copies of
very common lines are spread over all tasks, and lines that occur once drop out at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import documents, stored

MIN_WORDS = 50
#: A key is common if it has more than one in this many of all lines; at most twice as many keys are.
COMMON_KEYS = 100_000
WORD = r"[^\x20\t-\r]+"
ID = ["doc_id", "text_key"]


def _text_key():
    """Tells apart rows that carry the same id but different texts."""
    return F.xxhash64("text")


def line_sequence(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every line with its position in the sequence of all lines, and the stretches at it.

    ``next_full`` is the position after the shortest stretch of ``min_words`` words that starts here,
    ``last_full`` the start of the shortest one that ends before this line.  An extra row
    without a hash follows each document's last line.
    """
    lines = docs.select("doc_id", _text_key().alias("text_key"),
                        F.posexplode(F.concat(F.split("text", "\n"), F.array(F.lit(None).cast("string")))).alias("line", "text"))
    narrow = stored(lines.select(
        *ID, "line", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hash"),
        F.when(F.col("text").isNotNull(), F.xxhash64(F.lit(1), "text")).alias("check"),
        F.regexp_count("text", F.lit(WORD)).alias("words")), "lines")
    document = Window.partitionBy(*ID)
    before = F.coalesce(F.sum("words").over(document.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (narrow.repartitionByRange("doc_id").dropDuplicates([*ID, "line"])
              .withColumn("before", before)
              .withColumn("next_full", F.min("line").over(
                  document.orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words)))
              .withColumn("last_full", F.max("line").over(
                  document.orderBy("before").rangeBetween(Window.unboundedPreceding, -min_words)))
              .sortWithinPartitions(*ID, "line").withColumn("position", F.monotonically_increasing_id()))
    shift = F.col("position") - F.col("line")
    return stored(placed.select(*ID, "line", "hash", "check", "position", (F.col("next_full") + shift).alias("next_full"),
                                (F.col("last_full") + shift).alias("last_full")), "line-sequence")


def _with_first(runs: DataFrame, key: list[str], position: str, limit: int) -> DataFrame:
    """``runs`` whose ``key`` occurs more than once, with the ``first`` position of that key.

    Keys of more than ``limit`` runs are few: their first positions are broadcast, and their runs are
    spread over all tasks by position, so that no task takes all copies of a very common line.
    """
    firsts = runs.groupBy(*key).agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1")
    common = firsts.where(F.col("n") > limit).select(*key, F.col("first").alias("common_first"))
    rare = firsts.where(F.col("n") <= limit).select(*(F.col(k).alias(f"rare_{k}") for k in key), "first")
    is_rare = F.col("common_first").isNull()
    lookup = [F.when(is_rare, F.col(key[0])).otherwise(F.col(position)), *(F.when(is_rare, F.col(k)) for k in key[1:])]
    matches = [value == F.col(f"rare_{k}") for value, k in zip(lookup, key)]
    return (runs.join(F.broadcast(common), key, "left").join(rare, matches, "left")
            .withColumn("first", F.coalesce("common_first", "first")).where("first IS NOT NULL")
            .select(*runs.columns, "first"))


def _ranked(runs: DataFrame, key: list[str], limit: int) -> DataFrame:
    """``(position, rank)`` of the runs whose ``key`` occurs more than once; the rank is the first position."""
    return _with_first(runs, key, "position", limit).select("position", F.col("first").alias("rank"))


def repeated_stretches(sequence: DataFrame) -> DataFrame:
    """``(start, end)`` of the stretches that have an earlier copy.

    All lengths are looked up together, so that the plan doesn't grow with the longest stretch.
    """
    starts = sequence.where("next_full IS NOT NULL").select(F.col("position").alias("start"), F.col("next_full").alias("end"))
    ends = sequence.where("last_full IS NOT NULL").select(F.col("last_full").alias("start"), F.col("position").alias("end"))
    level = F.floor(F.log2(F.col("end") - F.col("start"))).cast("int")
    limit = sequence.count() // COMMON_KEYS
    lines = sequence.where("hash IS NOT NULL").select("position", "hash", "check")
    ranks = stored(_ranked(lines, ["hash", "check"], limit), "ranks-1")
    # Only stretches between repeated lines can repeat.
    once = ranks.select("position")
    stretches = stored(starts.union(ends).distinct()
                       .join(once.withColumnRenamed("position", "start"), "start", "left_semi")
                       .join(once.select((F.col("position") + 1).alias("end")), "end", "left_semi")
                       .withColumn("level", level), "stretches")
    top = stretches.agg(F.max("level")).first()[0]
    if top is None:
        return stretches.select("start", "end")
    all_ranks = ranks.withColumn("level", F.lit(0))
    for k in range(1, top + 1):
        half = 2 ** (k - 1)
        ahead = ranks.select((F.col("position") - half).alias("position"), F.col("rank").alias("next_rank"))
        pairs = ranks.withColumnRenamed("rank", "first_rank").join(ahead, "position")
        ranks = stored(_ranked(pairs, ["first_rank", "next_rank"], limit), f"ranks-{2 * half}")
        all_ranks = all_ranks.union(ranks.withColumn("level", F.lit(k)))
    last = F.col("end") - F.pow(F.lit(2), "level").cast("long")
    runs = stored(stretches.withColumn("last", last)
                  .join(all_ranks.select(F.col("position").alias("start"), "level", F.col("rank").alias("head")), ["start", "level"])
                  .join(all_ranks.select(F.col("position").alias("last"), "level", F.col("rank").alias("tail")), ["last", "level"])
                  .select("start", "end", "head", "tail", (F.col("end") - F.col("start")).alias("size")), "runs")
    return _with_first(runs, ["head", "tail", "size"], "start", limit).where("first < start").select("start", "end")


def deleted_lines(sequence: DataFrame) -> DataFrame:
    """``(doc_id, text_key, cuts)``: the ranges of lines to delete, as ascending ``(first, after)`` pairs."""
    copies = (repeated_stretches(sequence)
              .join(sequence.select(F.col("position").alias("start"), *ID, "line"), "start")
              .select(*ID, F.col("line").alias("first"), (F.col("line") + F.col("end") - F.col("start")).cast("int").alias("after")))
    document = Window.partitionBy(*ID).orderBy("first", "after")
    reached = F.max("after").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("first") > F.coalesce(reached, F.lit(-1))).cast("int")
    return (copies.withColumn("opens", opens).withColumn("cut", F.sum("opens").over(document))
            .groupBy(*ID, "cut").agg(F.min("first").alias("first"), F.max("after").alias("after"))
            .groupBy(*ID).agg(F.array_sort(F.collect_list(F.struct("first", "after"))).alias("cuts")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated line runs, and with the number of ``deleted_lines``.

    Documents are ordered by ``doc_id``; within a document, repeats after the first go too.  Every row
    stays, with an empty text if all its lines were copies.  Null and empty texts are left as they are,
    and so are rows without an id.  Rows equal in id and text count as one document and are treated alike.  Blank
    lines hold no words.  Other columns are kept; a column ``deleted_lines`` is replaced.
    """
    cuts = deleted_lines(line_sequence(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), min_words))
    cuts = cuts.select(F.struct(*ID).alias("__document"), F.col("cuts").alias("__cuts"))
    joined = docs.join(cuts, F.struct(F.col("doc_id"), _text_key().alias("text_key")) == F.col("__document"), "left")
    lines = F.split("text", "\n")
    edges = F.concat(F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("after"))), "__cuts",
                     F.array(F.struct(F.size(lines).alias("first"), F.size(lines).alias("after"))))
    kept = F.flatten(F.zip_with(F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1),
                                lambda cut, following: F.slice(lines, cut["after"] + 1, following["first"] - cut["after"])))
    number = F.aggregate("__cuts", F.lit(0), lambda total, cut: total + cut["after"] - cut["first"])
    return (joined.withColumns({"text": F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
                                "deleted_lines": F.coalesce(number, F.lit(0))})
            .drop("__document", "__cuts"))


def document_lines(spark, root: str) -> DataFrame:
    """Documents under ``root`` without later copies of repeated line runs."""
    return without_repeated_lines(documents(spark, root))
