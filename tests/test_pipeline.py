"""Edge cases of the snapshot pipeline on small made-up documents."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aerolake.functions.timestamps import parse_day_first_timestamp
from aerolake.functions.keys import location_key
from aerolake.operators import pivot, snapshots, wide


def _wide(raw):
    return wide.gold_wide(pivot.silver_pivoted(snapshots.silver_long(raw)))


def test_day_first_parsing(spark):
    df = spark.createDataFrame([("01-03-2024 09:00:00",), ("1-3-2024 9:00:00",), ("31-02-2024 09:00:00",),
                                ("NA",), (None,), ("01-03-2024 24:00:00",), ("01-03-2024 09:00:60",)], "t string")
    got = [r.ts for r in df.select(parse_day_first_timestamp(F.col("t")).alias("ts")).collect()]
    march1 = dt.datetime(2024, 3, 1, 9)
    assert got == [march1, march1, None, None, None, None, None]


def test_keys_keep_null_positions_apart(spark):
    one = Decimal("1")
    df = spark.createDataFrame([(one, None), (None, one), (one, None)], "a decimal(12,7), b decimal(12,7)")
    keys = [r.k for r in df.select(location_key(F.col("a"), F.col("b")).alias("k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and None not in keys
