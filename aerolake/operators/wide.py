"""Scored wide table: calendar parts, prominent pollutant and AQI per station-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.scoring import SCORING_ORDER, gas_count, particulate_ok, score_columns, sub_index_criteria
from aerolake.functions.timestamps import calendar_parts
from aerolake.operators import sqltext as _S
from aerolake.operators.pivot import SILVER_PIVOTED_WITH

# Reading columns in the order the published tables list them.
PUBLISHED_READINGS = ("pm10_avg", "pm25_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg")

WIDE_COLUMNS = (
    "index_record_ts", "aqi_year", "aqi_month", "aqi_quarter", "aqi_day", "aqi_hour",
    "country", "state", "city", "station", "latitude", "longitude",
    *PUBLISHED_READINGS, "prominent_pollutant", "aqi",
)


def gold_wide(pivoted: DataFrame) -> DataFrame:
    """One scored row per pivoted row; a projection, no shuffle."""
    ts = F.col("index_record_ts")
    return pivoted.select(
        "index_record_ts", *calendar_parts(ts),
        "country", "state", "city", "station", "latitude", "longitude",
        *PUBLISHED_READINGS, *score_columns(),
    )


def aqi_criteria(pivoted: DataFrame) -> DataFrame:
    """How many of the AQI's data conditions each station-hour meets."""
    r = {c: F.col(c) for c in SCORING_ORDER}
    return pivoted.select(
        "index_record_ts", "state", "station", "latitude", "longitude",
        particulate_ok(r["pm25_avg"], r["pm10_avg"]).alias("pm_ok"),
        gas_count(r["so2_avg"], r["no2_avg"], r["nh3_avg"], r["co_avg"], r["o3_avg"]).alias("gases"),
        sub_index_criteria(*[r[c] for c in SCORING_ORDER]).alias("criteria"),
    )


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------


def wide_select(source: str) -> str:
    """SELECT of the wide table over a relation with the pivoted silver columns."""
    return (f"SELECT index_record_ts, {_S.calendar('index_record_ts')}, country, state, city, station, "
            f"latitude, longitude, {_S.PUBLISHED_READINGS_TEXT}, {_S.prominent()} AS prominent_pollutant, "
            f"{_S.aqi()} AS aqi FROM {source}")


GOLD_WIDE_SQL = SILVER_PIVOTED_WITH + wide_select("silver_pivoted")

AQI_CRITERIA_SQL = SILVER_PIVOTED_WITH + (
    f"SELECT index_record_ts, state, station, latitude, longitude, {_S.pm_ok()} AS pm_ok, "
    f"{_S.gases()} AS gases, {_S.criteria()} AS criteria FROM silver_pivoted")
