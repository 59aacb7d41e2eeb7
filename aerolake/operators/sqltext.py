"""Expression text for the SQL statements kept beside each query.

Several queries carry a plain-SQL statement of what they return, written for
an embedded SQL engine (DuckDB dialect) over the same feed tables registered
as views under their names.  Tests run both and compare the rows.  This module
builds the repeated expressions of those statements from the same constants
the Spark code uses, so the two cannot drift apart.
"""

from __future__ import annotations

from aerolake.functions.keys import KEY_HEX_DIGITS, NULL_TOKEN, SEPARATOR
from aerolake.functions.readings import EXCESS_DIGITS, MISSING_MARKER, POLLUTANT_COLUMNS
from aerolake.functions.scoring import PROMINENT_LABELS, REQUIRED_CRITERIA, SCORING_ORDER

PUBLISHED_READINGS_TEXT = "pm10_avg, pm25_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg"


def reading_int(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} = '{MISSING_MARKER}' THEN CAST(0 AS BIGINT) "
            f"ELSE CAST(round(CAST(regexp_replace({col}, '{EXCESS_DIGITS}', '\\1') AS DECIMAL(38,10)), 0) AS BIGINT) END")


def key(*parts: tuple[str, str]) -> str:
    texts = []
    for col, kind in parts:
        text = f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp" else f"CAST({col} AS VARCHAR)"
        texts.append(f"coalesce({text}, '{NULL_TOKEN}')")
    return f"CAST('0x' || substr(md5(concat_ws('{SEPARATOR}', {', '.join(texts)})), 1, {KEY_HEX_DIGITS}) AS BIGINT)"


def date_key(ts: str) -> str:
    return key((ts, "timestamp"))


def location_key(lat: str, lon: str) -> str:
    return key((lat, "decimal"), (lon, "decimal"))


def reading_key(ts: str, lat: str, lon: str) -> str:
    return key((ts, "timestamp"), (lat, "decimal"), (lon, "decimal"))


def prominent(prefix: str = "") -> str:
    values = [f"coalesce({prefix}{c}, 0)" for c in SCORING_ORDER]
    top = f"greatest({', '.join(values)})"
    whens = " ".join(f"WHEN {v} = {top} THEN '{label}'" for v, label in zip(values, PROMINENT_LABELS))
    return f"CASE {whens} END"


def pm_ok(prefix: str = "") -> str:
    return f"CAST(CASE WHEN {prefix}pm25_avg > 0 OR {prefix}pm10_avg > 0 THEN 1 ELSE 0 END AS BIGINT)"


def gases(prefix: str = "") -> str:
    terms = " + ".join(f"CASE WHEN {prefix}{c} <> 0 THEN 1 ELSE 0 END" for c in SCORING_ORDER[2:])
    return f"CAST({terms} AS BIGINT)"


def criteria(prefix: str = "") -> str:
    return f"CAST({pm_ok(prefix)} + least({gases(prefix)}, 2) AS BIGINT)"


def aqi(prefix: str = "") -> str:
    cols = ", ".join(f"{prefix}{c}" for c in SCORING_ORDER)
    return f"CAST(CASE WHEN {criteria(prefix)} >= {REQUIRED_CRITERIA} THEN greatest({cols}) ELSE 0 END AS BIGINT)"


def calendar(ts: str, one_based_hour: bool = False) -> str:
    hour = f"hour({ts}) + 1" if one_based_hour else f"hour({ts})"
    return (f"CAST(year({ts}) AS BIGINT) AS aqi_year, CAST(month({ts}) AS BIGINT) AS aqi_month, "
            f"CAST(quarter({ts}) AS BIGINT) AS aqi_quarter, CAST(day({ts}) AS BIGINT) AS aqi_day, "
            f"CAST({hour} AS BIGINT) AS aqi_hour")


def pivot_max_text() -> str:
    return ", ".join(f"max(CASE WHEN pollutant_id = '{pid}' THEN pollutant_avg END) AS {col}"
                     for pid, col in POLLUTANT_COLUMNS)


def cleaned_readings() -> str:
    return ", ".join(f"{reading_int(col)} AS {col}" for _, col in POLLUTANT_COLUMNS)


def winner_rank(partition: str) -> str:
    """Row number of the winning delivery within ``partition`` (1 = winner)."""
    return (f"row_number() OVER (PARTITION BY {partition} ORDER BY _stg_file_load_ts DESC, "
            f"_stg_file_name DESC, _stg_file_md5 DESC NULLS LAST, id ASC)")


def record_field(rec: str, name: str) -> str:
    return f"json_extract_string({rec}, '$.{name}')"


def record_columns(rec: str) -> str:
    cols = []
    for name in ("country", "state", "city", "station"):
        cols.append(f"{record_field(rec, name)} AS {name}")
    for name in ("latitude", "longitude"):
        cols.append(f"TRY_CAST({record_field(rec, name)} AS DECIMAL(12,7)) AS {name}")
    for name in ("pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg"):
        cols.append(f"{record_field(rec, name)} AS {name}")
    return ", ".join(cols)
