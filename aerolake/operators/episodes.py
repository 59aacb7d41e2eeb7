"""Pollution episodes: runs of network hours in which a city's AQI stays high."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.readings import READINGS_CITY_WITH

HIGH_AQI = 100
CITY = ["country", "state", "city"]


def pollution_episodes(city_hours: DataFrame, hours: DataFrame, threshold: int = HIGH_AQI) -> DataFrame:
    """One row per maximal run of consecutive network hours with a city AQI above ``threshold``.

    ``hours`` are the numbered network hours.  An hour without a row of the city
    ends its run; hours in which the whole network is silent don't exist here.  The
    peak is the earliest hour with the greatest AQI.
    """
    last = hours.agg(F.max("hour_idx")).first()[0]
    high = city_hours.where(F.col("aqi") > threshold).join(hours, F.col("index_record_ts") == F.col("hour_ts"))
    run = F.col("hour_idx") - F.row_number().over(Window.partitionBy(*CITY).orderBy("hour_idx"))
    peak = F.min(F.struct((-F.col("aqi")).alias("falling"), "hour_ts", "prominent_pollutant"))
    episodes = high.withColumn("run", run).groupBy(*CITY, "run").agg(
        F.min("hour_ts").alias("start_hour"), F.max("hour_ts").alias("end_hour"), F.count("*").alias("hours"),
        F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("peak_aqi"), peak.alias("peak"),
        (F.max("hour_idx") == F.lit(last)).alias("ongoing"))
    return episodes.select(*CITY, "start_hour", "end_hour", "hours", "mean_aqi", "peak_aqi",
                           F.col("peak.hour_ts").alias("peak_hour"), "peak.prominent_pollutant", "ongoing")


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

POLLUTION_EPISODES_SQL = READINGS_CITY_WITH.rstrip() + f""",
network_hours AS (
  SELECT index_record_ts, row_number() OVER (ORDER BY index_record_ts) AS n
  FROM (SELECT DISTINCT index_record_ts FROM readings_city_hour)),
high AS (
  SELECT c.*, n, n - row_number() OVER (PARTITION BY country, state, city ORDER BY n) AS run
  FROM readings_city_hour c JOIN network_hours USING (index_record_ts) WHERE aqi > {HIGH_AQI})
SELECT country, state, city, min(index_record_ts) AS start_hour, max(index_record_ts) AS end_hour,
       CAST(count(*) AS BIGINT) AS hours, avg(aqi) AS mean_aqi, max(aqi) AS peak_aqi,
       first(index_record_ts ORDER BY aqi DESC, n) AS peak_hour,
       first(prominent_pollutant ORDER BY aqi DESC, n) AS prominent_pollutant,
       max(n) = (SELECT max(n) FROM network_hours) AS ongoing
FROM high GROUP BY country, state, city, run
"""
