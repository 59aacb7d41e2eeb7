"""Array helpers that behave the same under every session setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_length(arr: Column) -> Column:
    """Number of elements as bigint; NULL for a NULL array (never -1, whatever the ANSI setting)."""
    return F.when(arr.isNotNull(), F.size(arr)).cast("bigint")
