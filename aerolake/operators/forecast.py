"""AQI forecast from a station's usual level and the hour of the day.

The model is multiplicative: an hour of the day scales the AQI by a factor that all
stations share, and each station has a level.  Levels are means of logarithms, so
single peaks count little.  A station with few hours leans on its city, a city on
all stations; that also covers stations and cities that are new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import checked_small_side
from aerolake.plans.storage import Warehouse

STATION = ["station", "latitude", "longitude"]
CITY = ["country", "state", "city"]
#: Hours that the wider level is worth when it smooths a narrower one.
SMOOTHING = 2.0
OVERALL_LEVEL, HOUR_FACTORS = "overall_level", "hour_factors"
STATION_LEVELS, CITY_LEVELS = "station_levels", "city_levels"


def _matched(rows: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, null as a value; the columns of ``small`` other than its keys are added."""
    renamed = checked_small_side(small.withColumnsRenamed({c: f"__{c}" for c in keys}))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys))
    return rows.join(renamed, same, "left").drop(*(f"__{c}" for c in keys))


def fit_forecast(rows: DataFrame, model: Warehouse) -> None:
    """Learn from scored station-hours (AQI above 0) and store the model's tables in ``model``."""
    logs = rows.select(*STATION, *CITY, F.hour("index_record_ts").alias("hour"), F.log("aqi").alias("log_aqi"))
    model.write(logs.agg(F.coalesce(F.avg("log_aqi"), F.lit(0.0)).alias("overall")), OVERALL_LEVEL)
    overall = model.read(OVERALL_LEVEL).first()["overall"]
    model.write(logs.groupBy("hour").agg((F.avg("log_aqi") - overall).alias("factor")), HOUR_FACTORS)
    levels = _matched(logs, model.read(HOUR_FACTORS), ["hour"]).withColumn("level", F.col("log_aqi") - F.col("factor"))
    model.write(levels.groupBy(*STATION).agg(F.sum("level").alias("total"), F.count("*").alias("hours")), STATION_LEVELS)
    city_level = (F.sum("level") + SMOOTHING * overall) / (F.count("*") + SMOOTHING)
    model.write(levels.groupBy(*CITY).agg(city_level.alias("city_level")), CITY_LEVELS)


def forecast(places: DataFrame, model: Warehouse) -> DataFrame:
    """``places`` with ``predicted_aqi``, from each row's own place and hour and the stored model."""
    overall = model.read(OVERALL_LEVEL).first()["overall"]
    rows = _matched(places.withColumn("hour", F.hour("index_record_ts")), model.read(HOUR_FACTORS), ["hour"])
    rows = _matched(_matched(rows, model.read(STATION_LEVELS), STATION), model.read(CITY_LEVELS), CITY)
    city_level = F.coalesce("city_level", F.lit(overall))
    level = (F.coalesce("total", F.lit(0.0)) + SMOOTHING * city_level) / (F.coalesce("hours", F.lit(0)) + SMOOTHING)
    return rows.select(*places.columns, F.exp(level + F.coalesce("factor", F.lit(0.0))).alias("predicted_aqi"))
