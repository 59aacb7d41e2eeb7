"""Joins against a side whose size is checked before it is broadcast.

Several steps join a large table (documents, reading lines) with a narrow key
set whose size is bounded by calendar hours or files, not by data volume: the
winning file per hour, the files already loaded.  Broadcasting that side keeps
the large side from being shuffled at all.  The size is checked at run time;
beyond the limit the join falls back to a regular shuffle join, so nothing
unbounded is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.plans.storage import ensure_checkpoint_dir

# Upper bound on the estimated in-memory size of a broadcast side.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_CONF_KEY = "spark.aerolake.broadcast.maxBytes"


# Estimated bytes per value; strings are keys and names here, rarely long.
_TYPE_BYTES = {"string": 48, "decimal": 16, "array": 96, "struct": 64, "map": 96}


def _row_bytes(df: DataFrame) -> int:
    total = 16
    for field in df.schema.fields:
        total += _TYPE_BYTES.get(field.dataType.typeName(), 8)
    return total


def broadcast_limit(df: DataFrame) -> int:
    spark = df.sparkSession
    value = spark.conf.get(_CONF_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def checked_small_side(small: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Return ``small`` marked for broadcast when its measured size fits, else as is.

    The side is materialised once with a reliable checkpoint (in the session's
    checkpoint folder), so it is computed a single time, survives the loss of
    executors, and is never confused with a later read of tables that have
    changed since.  Counting the checkpointed rows is then cheap.
    """
    limit = limit_bytes if limit_bytes is not None else broadcast_limit(small)
    ensure_checkpoint_dir(small.sparkSession)
    small = materialize(small)
    rows = small.count()
    if rows * _row_bytes(small) <= limit:
        return F.broadcast(small)
    return small


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably into the session's checkpoint folder.

    Every input this library checkpoints ends in a shuffle (an aggregate or a
    distinct), so the checkpoint's second pass re-reads that shuffle's output
    instead of scanning the sources again.  Nothing is cached in executor
    memory, which matters when the input is large (the pivoted rows of a star
    join), and the result no longer depends on the source tables.
    """
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit_bytes: int | None = None) -> DataFrame:
    """Join ``big`` with a key set whose size is checked before broadcasting."""
    return big.join(checked_small_side(small, limit_bytes), on=on, how=how)
