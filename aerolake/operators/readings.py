"""The line-mode feed: reading lines already flattened, one row per record line.

This is the largest input.  For each hour the newest file wins, exactly as for
documents: a partial aggregate over four narrow columns picks the winning file
per hour (one row per hour, bounded by the calendar, not by data volume), and
the lines are semi-joined to it with a size-checked broadcast, so the reading
lines are never shuffled to choose winners.  Pivot, cleanup and scoring then
reuse the snapshot pipeline's operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.readings import reading_to_int
from aerolake.operators import sqltext as _S
from aerolake.operators.city import rounded_means_select, score_rounded_means
from aerolake.operators.joins import checked_small_side
from aerolake.operators.pivot import clean_pivot, pivot_pollutants
from aerolake.operators.snapshots import winner_order
from aerolake.operators.wide import PUBLISHED_READINGS, gold_wide, wide_select

CITY_HOUR_KEYS = ["index_record_ts", "country", "state", "city"]


def winning_files(lines: DataFrame) -> DataFrame:
    """One row per hour: the winning file's modified time, name and MD5."""
    return (
        lines.where(F.col("index_record_ts").isNotNull())
        .groupBy("index_record_ts")
        .agg(F.max(winner_order("_stg_file_load_ts", "_stg_file_name", "_stg_file_md5")).alias("w"))
        .select(
            F.col("index_record_ts").alias("w_ts"),
            F.col("w.load_ts").alias("w_load_ts"),
            F.col("w.file_name").alias("w_file_name"),
            F.col("w.md5").alias("w_md5"),
        )
    )


def readings_latest_file(lines: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Every line of each hour's newest file, unchanged, exact repeats kept.

    ``winners`` are the winning files where the caller has them already.
    """
    winners = winners if winners is not None else checked_small_side(winning_files(lines))
    cond = (
        (F.col("index_record_ts") == F.col("w_ts"))
        & (F.col("_stg_file_load_ts") == F.col("w_load_ts"))
        & (F.col("_stg_file_name") == F.col("w_file_name"))
        & F.col("_stg_file_md5").eqNullSafe(F.col("w_md5"))
    )
    return lines.join(winners, cond, "left_semi")


def readings_pivoted(lines: DataFrame) -> DataFrame:
    """Winning lines pivoted and cleaned into the silver layout."""
    return clean_pivot(pivot_pollutants(readings_latest_file(lines)))


def wide_from_winning(winning: DataFrame) -> DataFrame:
    """Scored station-hours from lines that are already the winning files' lines."""
    return gold_wide(clean_pivot(pivot_pollutants(winning)))


def readings_wide(lines: DataFrame) -> DataFrame:
    """Scored station-hours of the line-mode feed, in the wide-table layout."""
    return gold_wide(readings_pivoted(lines))


def readings_city_hour(wide_rows: DataFrame) -> DataFrame:
    """City-hour means, rounded and scored again, with the number of station rows."""
    grouped = wide_rows.groupBy(*CITY_HOUR_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        *[F.avg(c).alias(c) for c in PUBLISHED_READINGS],
    )
    return score_rounded_means(grouped, CITY_HOUR_KEYS, ["stations"])


def sentinel_to_int(lines: DataFrame) -> DataFrame:
    """The feed's text-to-integer rule applied to minimum, maximum and average text."""
    return lines.select(
        "pollutant_min", "pollutant_max", "pollutant_avg",
        reading_to_int(F.col("pollutant_min")).alias("min_value"),
        reading_to_int(F.col("pollutant_max")).alias("max_value"),
        reading_to_int(F.col("pollutant_avg")).alias("avg_value"),
    )


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

READINGS_LATEST_FILE_CTE = f"""readings_latest_file AS (
  SELECT l.* FROM station_readings l
  JOIN (SELECT index_record_ts, _stg_file_load_ts, _stg_file_name, _stg_file_md5 FROM (
          SELECT index_record_ts, _stg_file_load_ts, _stg_file_name, _stg_file_md5,
                 row_number() OVER (PARTITION BY index_record_ts ORDER BY _stg_file_load_ts DESC,
                                    _stg_file_name DESC, _stg_file_md5 DESC NULLS LAST) AS rn
          FROM (SELECT DISTINCT index_record_ts, _stg_file_load_ts, _stg_file_name, _stg_file_md5
                FROM station_readings WHERE index_record_ts IS NOT NULL))
        WHERE rn = 1) w
    ON l.index_record_ts = w.index_record_ts AND l._stg_file_load_ts = w._stg_file_load_ts
   AND l._stg_file_name = w._stg_file_name AND l._stg_file_md5 IS NOT DISTINCT FROM w._stg_file_md5)"""

READINGS_PIVOTED_CTE = f"""readings_pivoted AS (
  SELECT index_record_ts, country, replace(state, '_', ' ') AS state, city, station, latitude, longitude,
         {_S.cleaned_readings()}
  FROM (SELECT index_record_ts, country, state, city, station, latitude, longitude, {_S.pivot_max_text()}
        FROM readings_latest_file GROUP BY ALL))"""

READINGS_WIDE_CTE = f"readings_wide AS ({wide_select('readings_pivoted')})"

READINGS_CITY_HOUR_CTE = (
    "readings_city_hour AS ("
    + rounded_means_select("index_record_ts, country, state, city", "readings_wide", count_as="stations") + ")")

READINGS_WITH = "WITH " + ",\n".join([READINGS_LATEST_FILE_CTE, READINGS_PIVOTED_CTE, READINGS_WIDE_CTE]) + "\n"
READINGS_CITY_WITH = READINGS_WITH.rstrip() + ",\n" + READINGS_CITY_HOUR_CTE + "\n"

READINGS_LATEST_FILE_SQL = "WITH " + READINGS_LATEST_FILE_CTE + "\nSELECT * FROM readings_latest_file"
READINGS_WIDE_SQL = READINGS_WITH + "SELECT * FROM readings_wide"
READINGS_CITY_HOUR_SQL = READINGS_CITY_WITH + "SELECT * FROM readings_city_hour"

SENTINEL_TO_INT_SQL = (
    f"SELECT pollutant_min, pollutant_max, pollutant_avg, {_S.reading_int('pollutant_min')} AS min_value, "
    f"{_S.reading_int('pollutant_max')} AS max_value, {_S.reading_int('pollutant_avg')} AS avg_value "
    "FROM station_readings")

READINGS_STAR_FACT_SQL = READINGS_WITH + (
    f"SELECT {_S.reading_key('index_record_ts', 'latitude', 'longitude')} AS aqi_id, "
    f"{_S.date_key('index_record_ts')} AS date_id, {_S.location_key('latitude', 'longitude')} AS location_id, "
    f"{_S.PUBLISHED_READINGS_TEXT}, prominent_pollutant, aqi FROM readings_wide")
