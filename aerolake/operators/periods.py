"""Statistics per state for any period, from stored daily summaries.

A day's summary holds exact counts and two sketches per country and state: one of the AQI values (KLL, for
percentiles) and one of the stations (HyperLogLog, for distinct counts).  Sketches of several days merge into
the sketch of the whole period, so a question about any dates reads a row per state and day and no readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.plans.storage import PARTITION_COLUMN, Warehouse

SUMMARIES = "state_day_summaries"
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Sizes of the sketches: rank errors stay near 0.3 % and errors of distinct counts near 0.8 %, for merged ones too.
KLL_SIZE, HLL_BITS = 1000, 14
PERIODS = ("month", "quarter", "year", "all")


def day_summaries(wide: DataFrame) -> DataFrame:
    """One mergeable summary per date, country and state of scored station-hours."""
    station = F.to_json(F.struct("station", "latitude", "longitude"), {"ignoreNullFields": "false"})
    scored = F.when(F.col("aqi") > 0, F.col("aqi"))
    return wide.groupBy(F.to_date("index_record_ts").alias("day"), "country", "state").agg(
        F.count("*").alias("station_hours"), F.count(scored).alias("scored_hours"),
        F.hll_sketch_agg(station, HLL_BITS).alias("stations"), F.kll_sketch_agg_bigint(scored, KLL_SIZE).alias("scores"))


def store_summaries(wide: DataFrame, wh: Warehouse, dates: list[dt.date] | None = None) -> None:
    """Write the summaries of ``wide``; with ``dates``, replace those of these dates only."""
    if dates is not None:
        wide = wide.where(F.to_date("index_record_ts").isin(*dates))
    wh.write_dated(day_summaries(wide), SUMMARIES, ts_column="day", dynamic=dates is not None, keep_ts=False)


def merged(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Counts, distinct stations and AQI percentiles of each group of daily summaries."""
    found = summaries.groupBy(*keys, "country", "state").agg(
        F.min(PARTITION_COLUMN).alias("first_day"),
        F.sum("station_hours").alias("station_hours"), F.sum("scored_hours").alias("scored_hours"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_approx"),
        F.kll_merge_agg_bigint("scores", KLL_SIZE).alias("scores"))
    percentiles = {name: F.when(F.col("scored_hours") > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(rank)))
                   for name, rank in PERCENTILES.items()}
    return found.withColumns(percentiles).drop("scores")


def date_range_statistics(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Statistics per country and state over the dates ``first`` to ``last``, both included."""
    days = wh.read(SUMMARIES).where(F.col(PARTITION_COLUMN).between(F.lit(first), F.lit(last)))
    return merged(days).drop("first_day")


def period_statistics(wh: Warehouse) -> DataFrame:
    """Statistics of every calendar month, quarter and year with data, and of all dates together."""
    days = wh.read(SUMMARIES)
    start = {p: F.trunc(PARTITION_COLUMN, p) for p in PERIODS[:3]} | {"all": F.lit(None).cast("date")}
    periods = F.array(*(F.struct(F.lit(p).alias("period"), start[p].alias("period_start")) for p in PERIODS))
    found = merged(days.withColumn("p", F.explode(periods)), "p")
    earliest = days.agg(F.min(PARTITION_COLUMN)).first()[0]
    return found.select("p.period", F.coalesce("p.period_start", F.lit(earliest).cast("date")).alias("period_start"), "country", "state",
                        "station_hours", "scored_hours", "stations_approx", *PERCENTILES)
