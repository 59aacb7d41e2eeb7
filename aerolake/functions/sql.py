"""Scoring rules as SQL-callable functions.

``register_scoring_functions(spark)`` creates temporary SQL functions whose
bodies are SQL expressions, so Catalyst inlines them into the calling query
(no Python worker, full codegen).  Arguments come in the scoring order
``pm25, pm10, so2, no2, nh3, co, o3``, which is not the wide table's column
order, so callers pass columns by name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from aerolake.functions.readings import EXCESS_DIGITS, MISSING_MARKER
from aerolake.functions.scoring import PROMINENT_LABELS, REQUIRED_CRITERIA

_ARGS = ("pm25", "pm10", "so2", "no2", "nh3", "co", "o3")
_SIGNATURE = ", ".join(f"{a} BIGINT" for a in _ARGS)


def _prominent_sql() -> str:
    values = [f"coalesce({a}, 0)" for a in _ARGS]
    top = f"greatest({', '.join(values)})"
    whens = " ".join(f"WHEN {v} = {top} THEN '{label}'" for v, label in zip(values, PROMINENT_LABELS))
    return f"CASE {whens} END"


def _criteria_sql() -> str:
    pm_ok = "CASE WHEN pm25 > 0 OR pm10 > 0 THEN 1 ELSE 0 END"
    gases = " + ".join(f"CASE WHEN {g} <> 0 THEN 1 ELSE 0 END" for g in _ARGS[2:])
    return f"CAST({pm_ok} + least({gases}, 2) AS BIGINT)"


def _aqi_sql() -> str:
    return (
        f"CAST(CASE WHEN three_sub_index_criteria({', '.join(_ARGS)}) >= {REQUIRED_CRITERIA} "
        f"THEN greatest({', '.join(_ARGS)}) ELSE 0 END AS BIGINT)"
    )


def _get_int_sql() -> str:
    return (
        f"CASE WHEN input_value IS NULL OR input_value = '{MISSING_MARKER}' THEN CAST(0 AS BIGINT) "
        f"ELSE CAST(round(CAST(regexp_replace(input_value, r'{EXCESS_DIGITS}', '$1') AS DECIMAL(38,10)), 0) AS BIGINT) END"
    )


SCORING_FUNCTION_DDL = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION prominent_index({_SIGNATURE}) RETURNS STRING RETURN {_prominent_sql()}",
    f"CREATE OR REPLACE TEMPORARY FUNCTION three_sub_index_criteria({_SIGNATURE}) RETURNS BIGINT RETURN {_criteria_sql()}",
    f"CREATE OR REPLACE TEMPORARY FUNCTION air_quality_index({_SIGNATURE}) RETURNS BIGINT RETURN {_aqi_sql()}",
    f"CREATE OR REPLACE TEMPORARY FUNCTION get_int(input_value STRING) RETURNS BIGINT RETURN {_get_int_sql()}",
)


def register_scoring_functions(spark: SparkSession) -> list[str]:
    """Register prominent_index, three_sub_index_criteria, air_quality_index and get_int."""
    for ddl in SCORING_FUNCTION_DDL:
        spark.sql(ddl)
    return ["prominent_index", "three_sub_index_criteria", "air_quality_index", "get_int"]


STATION_HISTORY_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION station_history(name STRING, from_time TIMESTAMP_NTZ, to_time TIMESTAMP_NTZ)
RETURNS TABLE
RETURN SELECT station, latitude, longitude, index_record_ts, country, state, city, pm10_avg, pm25_avg, so2_avg, no2_avg,
              nh3_avg, co_avg, o3_avg, prominent_pollutant, aqi
       FROM parquet.`{folder}`
       WHERE station = name AND (from_time IS NULL OR index_record_ts >= from_time)
         AND (to_time IS NULL OR index_record_ts < to_time)
"""


def register_station_history(spark: SparkSession, folder: str) -> None:
    """Register ``station_history(name, from_time, to_time)``, which SQL queries use like a table.

    It returns the station-hours in ``folder`` with exactly that station name, from ``from_time`` on and before
    ``to_time``; a null time leaves its side open, a null name gives no rows.
    """
    spark.sql(STATION_HISTORY_SQL.format(folder=folder))
