"""Histories: place names with the periods in which they were in use, and stations hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.keys import location_key
from aerolake.functions.readings import reading_to_int
from aerolake.functions.scoring import score_columns
from aerolake.operators import sqltext as _S
from aerolake.operators.joins import join_small
from aerolake.operators.pivot import READING_COLUMNS, SILVER_PIVOTED_WITH, greatest_texts, normalize_state
from aerolake.operators.snapshots import PLACE_COLUMNS, SILVER_LONG_CTE, WINNING_DOCUMENTS_CTE
from aerolake.operators.wide import PUBLISHED_READINGS

COORDINATE = ["latitude", "longitude"]


def first_in_order(columns) -> Column:
    """Aggregate: the least combination of ``columns`` by code point, nulls last, as a struct with these fields."""
    return F.min(F.struct(*(field for c in columns for field in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c)))))


def location_history(pivoted: DataFrame) -> DataFrame:
    """One row per period in which a coordinate kept its place name.

    Periods of a coordinate follow each other without gaps: each ends where the
    next begins, the last one is open.  Rows are reduced to one per coordinate and hour first,
    so no window holds more than the hours of the calendar.
    """
    places = pivoted.groupBy(*COORDINATE, "index_record_ts").agg(first_in_order(PLACE_COLUMNS).alias("place"))
    hours = Window.partitionBy(*COORDINATE).orderBy("index_record_ts")
    starts = places.withColumn("before", F.lag("place").over(hours)).where(~F.col("place").eqNullSafe(F.col("before")))
    periods = starts.withColumn("valid_to", F.lead("index_record_ts").over(hours))
    return periods.select(location_key(*map(F.col, COORDINATE)).alias("location_id"), *COORDINATE,
                          *(F.col(f"place.{c}") for c in PLACE_COLUMNS), F.col("index_record_ts").alias("valid_from"),
                          "valid_to", F.col("valid_to").isNull().alias("is_current"))


def fact_place_at_hour(fact: DataFrame, dates: DataFrame, periods: DataFrame) -> DataFrame:
    """Each fact row with its time and the place name in use then; neither drops nor repeats facts.

    ``periods`` is the location history.  The periods of a coordinate and the hours of its facts stand in one time
    line, along which each hour takes the last period that began.  A time line holds no more than the hours of
    the calendar, however many stations share a coordinate, and facts meet their hour by equal keys.
    """
    facts = join_small(fact, dates.select("date_id", "measurement_time"), "date_id")
    hours = facts.select("location_id", "measurement_time").distinct()
    period = F.struct(*COORDINATE, *PLACE_COLUMNS, "valid_from")
    begins = periods.select("location_id", F.col("valid_from").alias("measurement_time"), period.alias("period"))
    marks = begins.unionByName(hours, allowMissingColumns=True)
    line = Window.partitionBy("location_id").orderBy("measurement_time", F.col("period").isNull())
    carried = (marks.withColumn("in_use", F.last("period", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)))
               .where("period IS NULL").select("location_id", "measurement_time", "in_use.*"))
    return facts.join(carried, ["location_id", "measurement_time"]).select(
        "measurement_time", *COORDINATE, *PLACE_COLUMNS, "valid_from", *PUBLISHED_READINGS, "prominent_pollutant", "aqi")


def station_hour_history(long_rows: DataFrame) -> DataFrame:
    """One scored row per station, coordinate and hour, however its records spell the place.

    The place is the first spelling among the station's records of the hour.
    """
    names = PLACE_COLUMNS[:3]
    grouped = long_rows.groupBy("station", *COORDINATE, "index_record_ts").agg(
        first_in_order(names).alias("place"), *greatest_texts())
    cleaned = grouped.select("station", *COORDINATE, "index_record_ts", *(F.col(f"place.{c}") for c in names),
                             *(reading_to_int(F.col(c)).alias(c) for c in READING_COLUMNS))
    return cleaned.select("station", *COORDINATE, "index_record_ts", "country", normalize_state(F.col("state")).alias("state"),
                          "city", *PUBLISHED_READINGS, *score_columns())


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

_PERIODS_WITH = SILVER_PIVOTED_WITH.rstrip() + """,
places AS (
  SELECT * FROM silver_pivoted
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, index_record_ts
                             ORDER BY country NULLS LAST, state NULLS LAST, city NULLS LAST, station NULLS LAST) = 1),
starts AS (
  SELECT * FROM places
  WINDOW hours AS (PARTITION BY latitude, longitude ORDER BY index_record_ts)
  QUALIFY row_number() OVER hours = 1 OR (country, state, city, station) IS DISTINCT FROM
          (lag(country) OVER hours, lag(state) OVER hours, lag(city) OVER hours, lag(station) OVER hours)),
periods AS (
  SELECT *, lead(index_record_ts) OVER (PARTITION BY latitude, longitude ORDER BY index_record_ts) AS valid_to FROM starts)
"""

LOCATION_HISTORY_SQL = _PERIODS_WITH + f"""
SELECT {_S.location_key('latitude', 'longitude')} AS location_id, latitude, longitude, country, state, city, station,
       index_record_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
"""

FACT_PLACE_AT_HOUR_SQL = _PERIODS_WITH + f"""
SELECT f.index_record_ts AS measurement_time, p.latitude, p.longitude, p.country, p.state, p.city, p.station,
       p.index_record_ts AS valid_from, {", ".join(f"f.{c}" for c in PUBLISHED_READINGS)},
       {_S.prominent("f.")} AS prominent_pollutant, {_S.aqi("f.")} AS aqi
FROM silver_pivoted f JOIN periods p
  ON f.latitude IS NOT DISTINCT FROM p.latitude AND f.longitude IS NOT DISTINCT FROM p.longitude
 AND f.index_record_ts >= p.index_record_ts AND (p.valid_to IS NULL OR f.index_record_ts < p.valid_to)
"""

STATION_HOUR_HISTORY_SQL = f"""WITH {WINNING_DOCUMENTS_CTE},
{SILVER_LONG_CTE},
stations AS (
  SELECT station, latitude, longitude, index_record_ts,
         first({{'country': country, 'state': state, 'city': city}}
               ORDER BY country NULLS LAST, state NULLS LAST, city NULLS LAST) AS place, {_S.pivot_max_text()}
  FROM silver_long GROUP BY station, latitude, longitude, index_record_ts),
cleaned AS (
  SELECT station, latitude, longitude, index_record_ts, place.country AS country, replace(place.state, '_', ' ') AS state,
         place.city AS city, {_S.cleaned_readings()} FROM stations)
SELECT station, latitude, longitude, index_record_ts, country, state, city, {_S.PUBLISHED_READINGS_TEXT},
       {_S.prominent()} AS prominent_pollutant, {_S.aqi()} AS aqi
FROM cleaned
"""

NAMED_STATION_HOURS_SQL = f"SELECT * FROM ({STATION_HOUR_HISTORY_SQL}) WHERE station IS NOT NULL"
