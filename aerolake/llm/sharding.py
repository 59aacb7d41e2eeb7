"""Sharding: a uniform shuffle into shards whose row counts differ by one at most.

The input lies in groups of files.  How many rows each group sends to each shard is drawn
first, as a matrix with the group sizes as row sums and the shard sizes as column
sums, from the multivariate hypergeometric law that a uniform shuffle would
produce.  Each group permutes its rows and cuts them by its row of the matrix; the rows
are exchanged; each shard permutes what it received.

A row is known by its file and its number in it, and permutations are computed number
by number.  So every task places its rows alone, a repeated task places them alike,
and rows move once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.permutation import permuted
from aerolake.llm.tables import documents, stored
from aerolake.operators.joins import checked_small_side

SHARDS = 16
GROUPS = 256
SEED = 20_240_501
#: Rows of one shard that share a task after the exchange.
BLOCK_ROWS = 50_000


def hypergeometric(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """How many of ``draws`` rows out of ``total`` fall among the ``good`` ones, for counts of any size.

    Sums the probabilities outwards from the mean over twelve standard deviations.
    """
    low, high = max(0, draws - (total - good)), min(good, draws)
    if low == high:
        return low
    share = good / total
    mean, spread = draws * share, np.sqrt(draws * share * (1 - share)) + 1
    low, high = max(low, int(mean - 12 * spread)), min(high, int(mean + 12 * spread) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (total - good - draws + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(groups: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each group sends to each shard."""
    rng = np.random.default_rng(seed)
    rows = sum(groups)
    room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    matrix = np.zeros((len(groups), shards), np.int64)
    for i, size in enumerate(groups):
        left = sum(room)
        for j in range(shards):
            matrix[i, j] = hypergeometric(rng, room[j], left, size)
            size -= matrix[i, j]
            left -= room[j]
            room[j] -= matrix[i, j]
    return matrix


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, exchanged so that a shard's rows lie in slot order.

    Slots count from 0 without gaps.  Equal and repeated rows are placed separately, nulls don't matter, and an empty
    table gives no rows.  The rows are written first, since their places come from where they lie in files;
    ``sharded_table`` saves that for a table as it lies.  Columns ``shard`` and ``slot`` of the input are replaced.
    """
    return sharded_table(stored(docs, "rows-to-shard"), shards, seed)


def sharded_table(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Like ``sharded``, for a table just read from files, with every row of them.

    The result depends on the files, their rows and the seed.
    """
    docs = docs.drop("shard", "slot")
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = placed.groupBy("__file").count().withColumn("__group", F.pmod(F.xxhash64("__file"), F.lit(GROUPS)).cast("int"))
    files = checked_small_side(files)  # as many rows as the scan lists files
    sizes = files.groupBy("__group").agg(F.sum("count").alias("rows")).toPandas().set_index("__group")["rows"]
    sizes = sizes.reindex(range(GROUPS), fill_value=0).to_numpy(np.int64)
    matrix = communication_matrix(sizes.tolist(), shards, seed)
    cuts = np.cumsum(matrix, axis=1)
    before = np.cumsum(matrix, axis=0) - matrix
    room = matrix.sum(axis=0)

    @F.pandas_udf("shard int, slot long")
    def place(group: pd.Series, number: pd.Series) -> pd.DataFrame:
        group = group.to_numpy()
        local = permuted(number.to_numpy(), sizes[group], seed + 1 + group)
        shard = (cuts[group] <= local[:, None]).sum(axis=1)
        received = before[group, shard] + local - (cuts[group, shard] - matrix[group, shard])
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": permuted(received, room[shard], seed - 1 - shard)})

    start = F.sum("count").over(Window.partitionBy("__group").orderBy("__file")) - F.col("count")
    starts = checked_small_side(files.select("__file", "__group", start.alias("__start")))
    found = placed.join(starts, "__file").withColumn("__place", place("__group", F.col("__start") + F.col("__row")))
    return (found.select(*(F.col(f"`{c}`") for c in docs.columns), "__place.shard", "__place.slot")
            .repartition("shard", F.floor(F.col("slot") / BLOCK_ROWS)).sortWithinPartitions("shard", "slot"))


def document_shards(spark, root: str) -> DataFrame:
    """Shard and slot of every document under ``root``, with the size and checksum of the text that moved."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharded_table(documents(spark, root)).select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
