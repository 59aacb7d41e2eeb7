"""City-by-hour aggregates over the star join.

Means include zero readings.  The published table rounds each mean half away
from zero and scores those rounded means again; it does not average station
AQIs.  Grouping keys compare text exactly, so a city written with a trailing
blank is a city of its own.  Averages are partial aggregates, so one very
large city does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.scoring import score_columns
from aerolake.functions.timestamps import hour_start
from aerolake.operators import sqltext as _S
from aerolake.operators.star import STAR_WITH
from aerolake.operators.wide import PUBLISHED_READINGS


def city_hour_averages(star: DataFrame) -> DataFrame:
    """Mean of each reading per city and hour, as double, with the row count."""
    hour = hour_start(F.col("measurement_time")).alias("measurement_hour")
    return star.groupBy(hour, "country", "state", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        *[F.avg(c).cast("double").alias(c) for c in PUBLISHED_READINGS],
    )


def round_half_away(col) -> F.Column:
    """Round a mean to a whole number, halves away from zero, as bigint."""
    return F.round(col, 0).cast("bigint")


def score_rounded_means(grouped: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Round mean readings and score them again."""
    rounded = grouped.select(*keys, *extra, *[round_half_away(F.col(c)).alias(c) for c in PUBLISHED_READINGS])
    return rounded.select(*keys, *extra, *PUBLISHED_READINGS, *score_columns())


def city_hour_aqi(star: DataFrame) -> DataFrame:
    """Rounded city-hour means with prominent pollutant and AQI recomputed from them."""
    means = city_hour_averages(star).withColumnRenamed("measurement_hour", "measurement_time")
    return score_rounded_means(means, ["measurement_time", "country", "state", "city"])


def state_day_prominent_pollutant(star: DataFrame) -> DataFrame:
    """Rounded state-day means scored again, with the station-hours behind each row.

    The state-level counterpart of the city-hour table: the prominent pollutant
    and AQI come from the day's rounded means, not from station AQIs.  Means are
    partial aggregates, so a state holding most stations still spreads its work
    over every map task.
    """
    day = F.to_date(F.col("measurement_time")).alias("measurement_date")
    means = star.groupBy(day, "country", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("station_hours"),
        *[F.avg(c).cast("double").alias(c) for c in PUBLISHED_READINGS],
    )
    return score_rounded_means(means, ["measurement_date", "country", "state"], ["station_hours"])


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

CITY_HOUR_AVERAGES_SQL = STAR_WITH + """
SELECT date_trunc('hour', measurement_time) AS measurement_hour, country, state, city,
       CAST(count(*) AS BIGINT) AS stations,
       avg(pm10_avg)::DOUBLE AS pm10_avg, avg(pm25_avg)::DOUBLE AS pm25_avg, avg(so2_avg)::DOUBLE AS so2_avg,
       avg(no2_avg)::DOUBLE AS no2_avg, avg(nh3_avg)::DOUBLE AS nh3_avg, avg(co_avg)::DOUBLE AS co_avg,
       avg(o3_avg)::DOUBLE AS o3_avg
FROM star_join GROUP BY ALL
"""


def rounded_means_select(keys: str, source: str, count_as: str | None = None) -> str:
    """Round mean readings per group and score the rounded means; optionally count rows."""
    means = ", ".join(f"CAST(round(avg({c})) AS BIGINT) AS {c}" for c in PUBLISHED_READINGS)
    count_inner = f", CAST(count(*) AS BIGINT) AS {count_as}" if count_as else ""
    count_outer = f", {count_as}" if count_as else ""
    return (f"SELECT {keys}{count_outer}, {_S.PUBLISHED_READINGS_TEXT}, {_S.prominent()} AS prominent_pollutant, "
            f"{_S.aqi()} AS aqi FROM (SELECT {keys}{count_inner}, {means} FROM {source} GROUP BY {keys})")


CITY_HOUR_AQI_SELECT = rounded_means_select(
    "measurement_time, country, state, city",
    "(SELECT date_trunc('hour', measurement_time) AS measurement_time, * EXCLUDE (measurement_time) FROM star_join)")

CITY_HOUR_AQI_SQL = STAR_WITH + CITY_HOUR_AQI_SELECT

STATE_DAY_PROMINENT_POLLUTANT_SQL = STAR_WITH + rounded_means_select(
    "measurement_date, country, state",
    "(SELECT CAST(measurement_time AS DATE) AS measurement_date, * FROM star_join)",
    count_as="station_hours")
