"""Air quality of cities, states and countries by hour, day and month, in one table.

Every level is a mean over station-hours.  Station-hours are first summed per city and hour, and the levels
above add up these sums, so the large input is shuffled once and no level is a mean of means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.scoring import score_columns
from aerolake.functions.timestamps import hour_start
from aerolake.operators import sqltext as _S
from aerolake.operators.city import round_half_away
from aerolake.operators.readings import READINGS_WITH
from aerolake.operators.wide import PUBLISHED_READINGS

PLACE_LEVELS = {"city": ["country", "state", "city"], "state": ["country", "state"], "country": ["country"]}
TIME_LEVELS = ("hour", "day", "month")
ROLLUP_COLUMNS = ("place_level", "time_level", "period_start", "country", "state", "city", "station_hours",
                  *PUBLISHED_READINGS, "prominent_pollutant", "aqi", "max_aqi")


def aqi_rollup(wide: DataFrame) -> DataFrame:
    """All nine combinations of place and time level, each row with its level names.

    A null place in the data is a group of its own at its level.
    """
    sums = wide.groupBy(hour_start(F.col("index_record_ts")).alias("hour"), "country", "state", "city").agg(
        F.count("*").alias("station_hours"), F.max("aqi").alias("max_aqi"), *(F.sum(c).alias(c) for c in PUBLISHED_READINGS))
    at = F.col("hour")
    day = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.lit(0), F.lit(0), F.lit(0))
    month = F.make_timestamp_ntz(F.year(at), F.month(at), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    sums = sums.withColumns({"day": day, "month": month})
    sets = [[F.col(c) for c in (*place, time)] for place in PLACE_LEVELS.values() for time in TIME_LEVELS]
    grouped = sums.groupingSets(sets, *PLACE_LEVELS["city"], *TIME_LEVELS).agg(
        F.when(F.grouping("state") == 1, "country").when(F.grouping("city") == 1, "state").otherwise("city").alias("place_level"),
        F.when(F.grouping("hour") == 0, "hour").when(F.grouping("day") == 0, "day").otherwise("month").alias("time_level"),
        F.sum("station_hours").alias("station_hours"), F.max("max_aqi").alias("max_aqi"),
        *(F.sum(c).alias(f"{c}_sum") for c in PUBLISHED_READINGS))
    means = grouped.withColumn("period_start", F.coalesce(*TIME_LEVELS)).withColumns(
        {c: round_half_away(F.col(f"{c}_sum") / F.col("station_hours")) for c in PUBLISHED_READINGS})
    return means.select("*", *score_columns()).select(*ROLLUP_COLUMNS)


# --- the same rows as SQL (embedded engine, DuckDB dialect): each level straight from the station-hours ------


def _level_sql(place: str, time: str) -> str:
    names = ", ".join(c if c in PLACE_LEVELS[place] else f"CAST(NULL AS VARCHAR) AS {c}" for c in PLACE_LEVELS["city"])
    means = ", ".join(f"CAST(round(avg({c})) AS BIGINT) AS {c}" for c in PUBLISHED_READINGS)
    period = f"CAST(date_trunc('{time}', index_record_ts) AS TIMESTAMP)"
    return (f"SELECT '{place}' AS place_level, '{time}' AS time_level, {period} AS period_start, {names}, "
            f"CAST(count(*) AS BIGINT) AS station_hours, {means}, CAST(max(aqi) AS BIGINT) AS max_aqi "
            f"FROM readings_wide GROUP BY {period}, {', '.join(PLACE_LEVELS[place])}")


AQI_ROLLUP_SQL = READINGS_WITH.rstrip() + ",\nlevels AS (" + "\nUNION ALL ".join(
    _level_sql(place, time) for place in PLACE_LEVELS for time in TIME_LEVELS) + f""")
SELECT place_level, time_level, period_start, country, state, city, station_hours, {_S.PUBLISHED_READINGS_TEXT},
       {_S.prominent()} AS prominent_pollutant, {_S.aqi()} AS aqi, max_aqi
FROM levels
"""
