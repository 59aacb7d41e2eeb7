"""Star schema: date and location dimensions and the air-quality fact.

Keys are hashes computed from each row (see ``aerolake.functions.keys``), so the
fact is a pure projection of the pivoted rows and needs no lookup join.  The
location key covers coordinates only: two names at one coordinate (a renamed
station) give two dimension rows with one key.  The star join therefore joins
each key to one chosen location row, the first in country, state, city,
station order, so it never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.keys import date_key, location_key, reading_key
from aerolake.functions.timestamps import calendar_parts
from aerolake.operators import sqltext as _S
from aerolake.operators.joins import join_small
from aerolake.operators.pivot import SILVER_PIVOTED_WITH
from aerolake.operators.snapshots import PLACE_COLUMNS
from aerolake.operators.wide import PUBLISHED_READINGS
from aerolake.functions.scoring import score_columns

FACT_COLUMNS = ("aqi_id", "date_id", "location_id", *PUBLISHED_READINGS, "prominent_pollutant", "aqi")
CALENDAR_COLUMNS = ("aqi_year", "aqi_month", "aqi_quarter", "aqi_day", "aqi_hour")


def date_dim(pivoted: DataFrame, ordered: bool = True) -> DataFrame:
    """One row per distinct snapshot time, hour of day counted 1 to 24."""
    ts = F.col("measurement_time")
    dates = pivoted.select(F.col("index_record_ts").alias("measurement_time")).distinct()
    dims = dates.select(date_key(ts).alias("date_id"), "measurement_time", *calendar_parts(ts, one_based_hour=True))
    if ordered:
        dims = dims.orderBy("aqi_year", "aqi_month", "aqi_day", "aqi_hour")
    return dims


def location_dim(pivoted: DataFrame, ordered: bool = True) -> DataFrame:
    """One row per distinct place (coordinates and four names), keyed by coordinates."""
    places = pivoted.select("latitude", "longitude", *PLACE_COLUMNS).distinct()
    dims = places.select(
        location_key(F.col("latitude"), F.col("longitude")).alias("location_id"),
        "latitude", "longitude", *PLACE_COLUMNS,
    )
    if ordered:
        dims = dims.orderBy(*[F.col(c).asc_nulls_last() for c in PLACE_COLUMNS])
    return dims


def surrogate_keys(pivoted: DataFrame) -> DataFrame:
    """The three keys of each pivoted row."""
    ts, lat, lon = F.col("index_record_ts"), F.col("latitude"), F.col("longitude")
    return pivoted.select(
        "index_record_ts", "latitude", "longitude",
        date_key(ts).alias("date_id"), location_key(lat, lon).alias("location_id"),
        reading_key(ts, lat, lon).alias("aqi_id"),
    )


def _fact_projection(pivoted: DataFrame, keep_time: bool) -> DataFrame:
    ts, lat, lon = F.col("index_record_ts"), F.col("latitude"), F.col("longitude")
    time = ["index_record_ts"] if keep_time else []
    return pivoted.select(
        *time,
        reading_key(ts, lat, lon).alias("aqi_id"),
        date_key(ts).alias("date_id"),
        location_key(lat, lon).alias("location_id"),
        *PUBLISHED_READINGS, *score_columns(),
    )


def air_quality_fact(pivoted: DataFrame) -> DataFrame:
    """Three keys, seven readings, prominent pollutant and AQI per pivoted row."""
    return _fact_projection(pivoted, keep_time=False)


def fact_with_time(pivoted: DataFrame) -> DataFrame:
    """Fact rows that still carry ``index_record_ts``, for writing by snapshot date."""
    return _fact_projection(pivoted, keep_time=True)


def first_location_per_key(locations: DataFrame) -> DataFrame:
    """The first location row of each key in country, state, city, station order, nulls last."""
    order = []
    for c in PLACE_COLUMNS:
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    chosen = locations.groupBy("location_id").agg(
        F.min(F.struct(*order, "latitude", "longitude")).alias("first")
    )
    return chosen.select("location_id", "first.latitude", "first.longitude", *[f"first.{c}" for c in PLACE_COLUMNS])


def star_join(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Each fact row with its date and its chosen location; never adds rows."""
    date_side = dates.select("date_id", "measurement_time", *CALENDAR_COLUMNS)
    joined = join_small(fact, date_side, "date_id", "inner")
    joined = join_small(joined, first_location_per_key(locations), "location_id", "inner")
    return joined.select(
        "measurement_time", *CALENDAR_COLUMNS, "latitude", "longitude", *PLACE_COLUMNS,
        *PUBLISHED_READINGS, "prominent_pollutant", "aqi",
    )


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

DATE_DIM_CTE = f"""date_dim AS (
  SELECT {_S.date_key('measurement_time')} AS date_id, measurement_time, {_S.calendar('measurement_time', True)}
  FROM (SELECT DISTINCT index_record_ts AS measurement_time FROM silver_pivoted))"""

LOCATION_DIM_CTE = f"""location_dim AS (
  SELECT {_S.location_key('latitude', 'longitude')} AS location_id, latitude, longitude, country, state, city, station
  FROM (SELECT DISTINCT latitude, longitude, country, state, city, station FROM silver_pivoted))"""

AIR_QUALITY_FACT_CTE = f"""air_quality_fact AS (
  SELECT {_S.reading_key('index_record_ts', 'latitude', 'longitude')} AS aqi_id,
         {_S.date_key('index_record_ts')} AS date_id,
         {_S.location_key('latitude', 'longitude')} AS location_id,
         {_S.PUBLISHED_READINGS_TEXT}, {_S.prominent()} AS prominent_pollutant, {_S.aqi()} AS aqi
  FROM silver_pivoted)"""

STAR_JOIN_CTE = """star_join AS (
  SELECT d.measurement_time, d.aqi_year, d.aqi_month, d.aqi_quarter, d.aqi_day, d.aqi_hour,
         l.latitude, l.longitude, l.country, l.state, l.city, l.station,
         f.pm10_avg, f.pm25_avg, f.so2_avg, f.no2_avg, f.nh3_avg, f.co_avg, f.o3_avg,
         f.prominent_pollutant, f.aqi
  FROM air_quality_fact f
  JOIN date_dim d ON f.date_id = d.date_id
  JOIN (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY country ASC NULLS LAST,
                 state ASC NULLS LAST, city ASC NULLS LAST, station ASC NULLS LAST) AS rn
          FROM location_dim) WHERE rn = 1) l ON f.location_id = l.location_id)"""

STAR_WITH = (SILVER_PIVOTED_WITH.rstrip() + ",\n" + ",\n".join(
    [DATE_DIM_CTE, LOCATION_DIM_CTE, AIR_QUALITY_FACT_CTE, STAR_JOIN_CTE]) + "\n")

DATE_DIM_SQL = SILVER_PIVOTED_WITH.rstrip() + ",\n" + DATE_DIM_CTE + "\nSELECT * FROM date_dim"
LOCATION_DIM_SQL = SILVER_PIVOTED_WITH.rstrip() + ",\n" + LOCATION_DIM_CTE + "\nSELECT * FROM location_dim"
AIR_QUALITY_FACT_SQL = SILVER_PIVOTED_WITH.rstrip() + ",\n" + AIR_QUALITY_FACT_CTE + "\nSELECT * FROM air_quality_fact"
STAR_JOIN_SQL = STAR_WITH + "SELECT * FROM star_join"
SURROGATE_KEYS_SQL = SILVER_PIVOTED_WITH + (
    f"SELECT index_record_ts, latitude, longitude, {_S.date_key('index_record_ts')} AS date_id, "
    f"{_S.location_key('latitude', 'longitude')} AS location_id, "
    f"{_S.reading_key('index_record_ts', 'latitude', 'longitude')} AS aqi_id FROM silver_pivoted")
