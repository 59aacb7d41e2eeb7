"""Data-quality audits of the bronze documents and the line-mode feed.

Per-document facts (array length, distinct stations) are computed inside the
document's own row with array functions, so no record is shuffled to count
them.  Grouped audits use partial aggregation; sets are only collected for
groups that are small by nature (the distinct names at one coordinate, the
distinct texts of one station-pollutant in one file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.arrays import array_length
from aerolake.functions.readings import KNOWN_POLLUTANT_IDS, is_missing, reading_to_double
from aerolake.functions.timestamps import epoch_micros
from aerolake.operators.hours import numbered_hours
from aerolake.operators.joins import checked_small_side
from aerolake.operators.pivot import SILVER_PIVOTED_WITH
from aerolake.operators.readings import (
    READINGS_LATEST_FILE_CTE,
    READINGS_WITH,
    readings_latest_file,
    winning_files,
)
from aerolake.operators.snapshots import COORDINATE_TYPE, WINNING_DOCUMENTS_CTE, latest_snapshot

STATION_KEYS = ["station", "latitude", "longitude"]
MINUTE_MICROS = 60 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000

_STATION_RECORDS = T.StructType([T.StructField("records", T.ArrayType(T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])))])


def station_records(json_col: str = "json_data") -> F.Column:
    """The records array of a document, with station and coordinate text only."""
    return F.from_json(F.col(json_col), _STATION_RECORDS).getField("records")


def _distinct_stations(records: F.Column) -> F.Column:
    sites = F.transform(records, lambda r: F.struct(
        r.getField("station").alias("station"),
        r.getField("latitude").try_cast(COORDINATE_TYPE).alias("latitude"),
        r.getField("longitude").try_cast(COORDINATE_TYPE).alias("longitude"),
    ))
    return array_length(F.array_distinct(sites))


def _is_known(pid: F.Column) -> F.Column:
    return F.coalesce(pid.isin(*KNOWN_POLLUTANT_IDS), F.lit(False))


def _minutes(start: F.Column, end: F.Column) -> F.Column:
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(MINUTE_MICROS)).cast("double")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> F.Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


# --- bronze documents ----------------------------------------------------------------------------

def bronze_replays(raw: DataFrame) -> DataFrame:
    """Files loaded into bronze more than once."""
    grouped = raw.groupBy("_stg_file_name", "_stg_file_load_ts").agg(
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.min("id").alias("first_id"),
        F.min("_copy_data_ts").alias("first_copy_ts"),
        F.max("_copy_data_ts").alias("last_copy_ts"),
    )
    return grouped.where(F.col("loads") >= 2)


def redelivery_audit(raw: DataFrame) -> DataFrame:
    """For hours delivered by two or more files: each file's size and whether it won."""
    deliveries = F.count_distinct(F.struct("_stg_file_name", "_stg_file_load_ts"))
    repeated = (raw.where(F.col("index_record_ts").isNotNull()).groupBy("index_record_ts").agg(deliveries.alias("n"))
                .where("n >= 2").select("index_record_ts"))
    docs = raw.join(checked_small_side(repeated), "index_record_ts", "left_semi").select(
        "index_record_ts", "_stg_file_name", "_stg_file_load_ts",
        array_length(station_records()).alias("records"),
        _distinct_stations(station_records()).alias("stations"),
    )
    files = docs.groupBy("index_record_ts", "_stg_file_name", "_stg_file_load_ts").agg(
        F.max("records").alias("records"), F.max("stations").alias("stations"))
    per_hour = Window.partitionBy("index_record_ts")
    per_time = Window.partitionBy("index_record_ts", "_stg_file_load_ts")
    files = files.select(
        "*", F.count(F.lit(1)).over(per_hour).alias("files"), F.count(F.lit(1)).over(per_time).alias("same_time"))
    winners = latest_snapshot(raw).select(
        F.col("index_record_ts").alias("w_ts"), F.col("_stg_file_name").alias("w_name"),
        F.col("_stg_file_load_ts").alias("w_load_ts"))
    joined = files.where(F.col("files") >= 2).join(
        checked_small_side(winners), F.col("index_record_ts") == F.col("w_ts"), "left")
    return joined.select(
        "index_record_ts", "_stg_file_name", "_stg_file_load_ts", "records", "stations",
        F.coalesce((F.col("_stg_file_name") == F.col("w_name")) & (F.col("_stg_file_load_ts") == F.col("w_load_ts")),
                   F.lit(False)).alias("is_winner"),
        (F.col("same_time") >= 2).alias("tied"),
    )


def delivery_latency(raw: DataFrame) -> DataFrame:
    """Per day: how late files arrive after their hour and how long loading takes after that."""
    rows = raw.where(F.col("index_record_ts").isNotNull()).select(
        F.to_date(F.col("index_record_ts")).alias("day"),
        _minutes(F.col("index_record_ts"), F.col("_stg_file_load_ts")).alias("file_delay"),
        _minutes(F.col("_stg_file_load_ts"), F.col("_copy_data_ts")).alias("load_delay"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.avg("file_delay").cast("double").alias("mean_file_delay_min"),
        F.max("file_delay").cast("double").alias("max_file_delay_min"),
        F.avg("load_delay").cast("double").alias("mean_load_delay_min"),
        F.count(F.when(F.col("file_delay") > 24 * 60, 1)).cast("bigint").alias("late_files"),
    )


def record_count_mismatch(raw: DataFrame) -> DataFrame:
    """Bronze documents whose declared total differs from their records array length."""
    winners = latest_snapshot(raw).select(F.col("id").alias("w_id"))
    docs = raw.select("id", "index_record_ts", "_stg_file_name", "record_count",
                      array_length(station_records()).alias("n_records"))
    docs = docs.where(~F.col("record_count").eqNullSafe(F.col("n_records")))
    flagged = docs.join(checked_small_side(winners), F.col("id") == F.col("w_id"), "left")
    return flagged.select("id", "index_record_ts", "_stg_file_name", "record_count", "n_records",
                          F.col("w_id").isNotNull().alias("is_winner"))


def shared_coordinates(pivoted: DataFrame) -> DataFrame:
    """Coordinates that carry more than one place name."""
    grouped = pivoted.groupBy("latitude", "longitude").agg(
        F.count_distinct(F.struct("country", "state", "city", "station")).cast("bigint").alias("names"),
        F.min("index_record_ts").alias("first_seen"),
        F.max("index_record_ts").alias("last_seen"),
        F.sort_array(F.collect_set("station")).alias("stations"),
    )
    return grouped.where(F.col("names") >= 2)


# --- line-mode feed ----------------------------------------------------------------------------------

def conflicting_readings(lines: DataFrame) -> DataFrame:
    """Readings reported more than once with different values in one file and hour.

    One partially aggregated shuffle; the set collected per group holds the
    distinct texts of one station's pollutant in one file, small by nature.
    """
    keys = ["_stg_file_name", "index_record_ts", "station", "latitude", "longitude", "pollutant_id"]
    numeric = F.when(F.col("pollutant_avg") == F.lit("NA"), F.lit(0.0)).otherwise(
        F.col("pollutant_avg").try_cast("double"))
    grouped = lines.where(F.col("pollutant_avg").isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.collect_set("pollutant_avg")).alias("values"),
        F.max("pollutant_avg").alias("text_max"),
        F.max(numeric).cast("double").alias("numeric_max"),
    )
    return grouped.where(F.size("values") >= 2)


def unknown_pollutant_ids(lines: DataFrame) -> DataFrame:
    """Lines whose pollutant id is none of the seven known ids, counted by id."""
    unknown = lines.where(~_is_known(F.col("pollutant_id")))
    return unknown.groupBy("pollutant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct(F.struct(*STATION_KEYS)).cast("bigint").alias("stations"),
        F.min("index_record_ts").alias("first_seen"),
        F.max("index_record_ts").alias("last_seen"),
    )


def station_day_coverage(winning: DataFrame, wide: DataFrame) -> DataFrame:
    """Per station and day: hours reported, lines, missing and unknown readings, hours scorable.

    ``winning`` are the winning-file lines and ``wide`` the station-hours scored
    from them, so the winners are chosen once for both.
    """
    day = F.to_date(F.col("index_record_ts")).alias("day")
    pid = F.col("pollutant_id")
    coverage = winning.groupBy(*STATION_KEYS, day).agg(
        F.count_distinct("index_record_ts").cast("bigint").alias("hours_reported"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(_is_known(pid) & is_missing(F.col("pollutant_avg")), 1)).cast("bigint").alias("missing"),
        F.count(F.when(~_is_known(pid), 1)).cast("bigint").alias("unknown_ids"),
    )
    scorable = wide.where(F.col("aqi") > 0).groupBy(*STATION_KEYS, day).agg(
        F.count_distinct("index_record_ts").cast("bigint").alias("hours_scorable"))
    keys = STATION_KEYS + ["day"]
    joined = coverage.join(scorable, _null_safe_on(coverage, scorable, keys), "left")
    return joined.select(*[coverage[c] for c in keys], "hours_reported", "lines", "missing", "unknown_ids",
                         F.coalesce(scorable["hours_scorable"], F.lit(0)).cast("bigint").alias("hours_scorable"))


def missing_station_hours(lines: DataFrame) -> DataFrame:
    """Each station's runs of network hours in which it sent nothing."""
    winners = checked_small_side(winning_files(lines))
    hours = checked_small_side(numbered_hours(winners.select(F.col("w_ts").alias("index_record_ts"))))
    winning = readings_latest_file(lines, winners)
    present = winning.select(*STATION_KEYS, "index_record_ts").distinct()
    present = present.join(hours, present["index_record_ts"] == hours["hour_ts"]).select(*STATION_KEYS, "hour_idx")
    prev = F.lag("hour_idx").over(Window.partitionBy(*STATION_KEYS).orderBy("hour_idx"))
    gaps = present.select(*STATION_KEYS, prev.alias("prev_idx"), "hour_idx").where(
        F.col("hour_idx") - F.col("prev_idx") > 1)
    gaps = gaps.select(*STATION_KEYS, (F.col("prev_idx") + 1).alias("start_idx"), (F.col("hour_idx") - 1).alias("end_idx"))
    start = hours.select(F.col("hour_idx").alias("start_idx"), F.col("hour_ts").alias("gap_start"))
    end = hours.select(F.col("hour_idx").alias("end_idx"), F.col("hour_ts").alias("gap_end"))
    out = gaps.join(start, "start_idx").join(end, "end_idx")
    return out.select(*STATION_KEYS, "gap_start", "gap_end",
                      (F.col("end_idx") - F.col("start_idx") + 1).cast("bigint").alias("missing_hours"))


def canonical_place(col: F.Column) -> F.Column:
    """'_' to a space, then leading and trailing blanks trimmed; no case folding."""
    return F.trim(F.replace(col, F.lit("_"), F.lit(" ")))


def place_spelling_variants(lines: DataFrame) -> DataFrame:
    """Stations whose (state, city) appears under several spellings of one canonical form."""
    keyed = lines.select(*STATION_KEYS, "state", "city",
                         canonical_place(F.col("state")).alias("state_canonical"),
                         canonical_place(F.col("city")).alias("city_canonical"))
    grouped = keyed.groupBy(*STATION_KEYS, "state_canonical", "city_canonical").agg(
        F.count_distinct(F.struct("state", "city")).cast("bigint").alias("spellings"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return grouped.where(F.col("spellings") >= 2)


def readings_late_files(lines: DataFrame) -> DataFrame:
    """Line-mode files that arrived over a day after their hour, whether they won, stations dropped."""
    timed = lines.where(F.col("index_record_ts").isNotNull())
    files = timed.groupBy("_stg_file_name", "index_record_ts").agg(
        F.max("_stg_file_load_ts").alias("_stg_file_load_ts"), F.count(F.lit(1)).cast("bigint").alias("lines"))
    late = files.where(
        epoch_micros(F.col("_stg_file_load_ts")) - epoch_micros(F.col("index_record_ts")) > DAY_MICROS)
    late = checked_small_side(late)
    late_hours = checked_small_side(late.select("index_record_ts").distinct())
    presence = (timed.join(late_hours, "index_record_ts", "left_semi")
                .select("index_record_ts", "_stg_file_name", *STATION_KEYS).distinct())
    other = presence.alias("o").join(
        late.select(F.col("_stg_file_name").alias("late_name"), F.col("index_record_ts").alias("late_ts")),
        (F.col("o.index_record_ts") == F.col("late_ts")) & (F.col("o._stg_file_name") != F.col("late_name")),
    ).select("late_name", "late_ts", *STATION_KEYS).distinct()
    own = presence.select(F.col("_stg_file_name").alias("late_name"), F.col("index_record_ts").alias("late_ts"),
                          *STATION_KEYS)
    dropped = other.join(own, _null_safe_on(other, own, ["late_name", "late_ts", *STATION_KEYS]), "left_anti")
    dropped = dropped.groupBy("late_name", "late_ts").agg(F.count(F.lit(1)).cast("bigint").alias("stations_dropped"))
    winners = checked_small_side(winning_files(lines))
    out = late.join(winners, late["index_record_ts"] == winners["w_ts"], "left").join(
        dropped, (late["_stg_file_name"] == dropped["late_name"]) & (late["index_record_ts"] == dropped["late_ts"]),
        "left")
    return out.select(
        "_stg_file_name", "index_record_ts", "_stg_file_load_ts", "lines",
        F.coalesce((F.col("_stg_file_name") == F.col("w_file_name")) & (F.col("_stg_file_load_ts") == F.col("w_load_ts")),
                   F.lit(False)).alias("won"),
        F.coalesce(F.col("stations_dropped"), F.lit(0)).cast("bigint").alias("stations_dropped"),
    )


def station_month_stats(lines: DataFrame) -> DataFrame:
    """Monthly statistics per station and known pollutant over the winning lines."""
    winning = readings_latest_file(lines).where(_is_known(F.col("pollutant_id")))
    ts = F.col("index_record_ts")
    value = reading_to_double(F.col("pollutant_avg"))
    return winning.groupBy(*STATION_KEYS, "pollutant_id", F.year(ts).cast("bigint").alias("year"),
                           F.month(ts).cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(is_missing(F.col("pollutant_avg")), 1)).cast("bigint").alias("missing"),
        F.avg(value).cast("double").alias("mean_value"),
        F.min(value).cast("double").alias("min_value"),
        F.max(value).cast("double").alias("max_value"),
    )


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

_KNOWN_IDS_SQL = ", ".join(f"'{p}'" for p in KNOWN_POLLUTANT_IDS)
_UNKNOWN_SQL = f"(pollutant_id IS NULL OR pollutant_id NOT IN ({_KNOWN_IDS_SQL}))"

BRONZE_REPLAYS_SQL = """
SELECT _stg_file_name, _stg_file_load_ts, CAST(count(*) AS BIGINT) AS loads, min(id) AS first_id,
       min(_copy_data_ts) AS first_copy_ts, max(_copy_data_ts) AS last_copy_ts
FROM raw_snapshots GROUP BY 1, 2 HAVING count(*) >= 2
"""

REDELIVERY_AUDIT_SQL = f"""
WITH {WINNING_DOCUMENTS_CTE},
docs AS (
  SELECT index_record_ts, _stg_file_name, _stg_file_load_ts,
         CAST(json_array_length(json_data, '$.records') AS BIGINT) AS records,
         CAST(len(list_distinct(list_transform(json_extract(json_data, '$.records[*]'),
              lambda r: row(json_extract_string(r, '$.station'),
                       TRY_CAST(json_extract_string(r, '$.latitude') AS DECIMAL(12,7)),
                       TRY_CAST(json_extract_string(r, '$.longitude') AS DECIMAL(12,7)))))) AS BIGINT) AS stations
  FROM raw_snapshots WHERE index_record_ts IS NOT NULL),
files AS (
  SELECT index_record_ts, _stg_file_name, _stg_file_load_ts, max(records) AS records, max(stations) AS stations
  FROM docs GROUP BY 1, 2, 3
  QUALIFY count(*) OVER (PARTITION BY index_record_ts) >= 2)
SELECT f.index_record_ts, f._stg_file_name, f._stg_file_load_ts, f.records, f.stations,
       coalesce(f._stg_file_name = w._stg_file_name AND f._stg_file_load_ts = w._stg_file_load_ts, false) AS is_winner,
       count(*) OVER (PARTITION BY f.index_record_ts, f._stg_file_load_ts) >= 2 AS tied
FROM files f LEFT JOIN winning_documents w ON f.index_record_ts = w.index_record_ts
"""

DELIVERY_LATENCY_SQL = """
SELECT day, CAST(count(*) AS BIGINT) AS files, avg(file_delay)::DOUBLE AS mean_file_delay_min,
       max(file_delay)::DOUBLE AS max_file_delay_min, avg(load_delay)::DOUBLE AS mean_load_delay_min,
       CAST(count(*) FILTER (WHERE file_delay > 1440) AS BIGINT) AS late_files
FROM (
  SELECT CAST(index_record_ts AS DATE) AS day,
         (epoch_us(_stg_file_load_ts) - epoch_us(index_record_ts)) / 60000000.0 AS file_delay,
         (epoch_us(_copy_data_ts) - epoch_us(_stg_file_load_ts)) / 60000000.0 AS load_delay
  FROM raw_snapshots WHERE index_record_ts IS NOT NULL)
GROUP BY 1
"""

RECORD_COUNT_MISMATCH_SQL = f"""
WITH {WINNING_DOCUMENTS_CTE}
SELECT r.id, r.index_record_ts, r._stg_file_name, r.record_count,
       CAST(json_array_length(r.json_data, '$.records') AS BIGINT) AS n_records, w.id IS NOT NULL AS is_winner
FROM raw_snapshots r LEFT JOIN winning_documents w ON r.id = w.id
WHERE r.record_count IS DISTINCT FROM CAST(json_array_length(r.json_data, '$.records') AS BIGINT)
"""

SHARED_COORDINATES_SQL = SILVER_PIVOTED_WITH + """
SELECT latitude, longitude, CAST(count(DISTINCT row(country, state, city, station)) AS BIGINT) AS names,
       min(index_record_ts) AS first_seen, max(index_record_ts) AS last_seen,
       list_sort(list_distinct(list(station))) AS stations
FROM silver_pivoted GROUP BY 1, 2 HAVING count(DISTINCT row(country, state, city, station)) >= 2
"""

CONFLICTING_READINGS_SQL = """
SELECT _stg_file_name, index_record_ts, station, latitude, longitude, pollutant_id,
       list_sort(list_distinct(list(pollutant_avg))) AS "values", max(pollutant_avg) AS text_max,
       max(CASE WHEN pollutant_avg = 'NA' THEN 0.0 ELSE TRY_CAST(pollutant_avg AS DOUBLE) END)::DOUBLE AS numeric_max
FROM station_readings WHERE pollutant_avg IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(DISTINCT pollutant_avg) >= 2
"""

UNKNOWN_POLLUTANT_IDS_SQL = f"""
SELECT pollutant_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT row(station, latitude, longitude)) AS BIGINT) AS stations,
       min(index_record_ts) AS first_seen, max(index_record_ts) AS last_seen
FROM station_readings WHERE {_UNKNOWN_SQL} GROUP BY 1
"""

STATION_DAY_COVERAGE_SQL = READINGS_WITH.rstrip() + f""",
cov AS (
  SELECT station, latitude, longitude, CAST(index_record_ts AS DATE) AS day,
         CAST(count(DISTINCT index_record_ts) AS BIGINT) AS hours_reported, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE pollutant_id IN ({_KNOWN_IDS_SQL})
                               AND (pollutant_avg IS NULL OR pollutant_avg = 'NA')) AS BIGINT) AS missing,
         CAST(count(*) FILTER (WHERE {_UNKNOWN_SQL}) AS BIGINT) AS unknown_ids
  FROM readings_latest_file GROUP BY 1, 2, 3, 4),
sc AS (
  SELECT station, latitude, longitude, CAST(index_record_ts AS DATE) AS day,
         CAST(count(DISTINCT index_record_ts) AS BIGINT) AS hours_scorable
  FROM readings_wide WHERE aqi > 0 GROUP BY 1, 2, 3, 4)
SELECT cov.*, CAST(coalesce(sc.hours_scorable, 0) AS BIGINT) AS hours_scorable
FROM cov LEFT JOIN sc ON cov.station IS NOT DISTINCT FROM sc.station AND cov.latitude IS NOT DISTINCT FROM sc.latitude
 AND cov.longitude IS NOT DISTINCT FROM sc.longitude AND cov.day = sc.day
"""

MISSING_STATION_HOURS_SQL = "WITH " + READINGS_LATEST_FILE_CTE + """,
hours AS (
  SELECT index_record_ts AS hour_ts, row_number() OVER (ORDER BY index_record_ts) - 1 AS hour_idx
  FROM (SELECT DISTINCT index_record_ts FROM readings_latest_file)),
present AS (
  SELECT DISTINCT p.station, p.latitude, p.longitude, h.hour_idx
  FROM readings_latest_file p JOIN hours h ON p.index_record_ts = h.hour_ts),
steps AS (
  SELECT station, latitude, longitude, hour_idx,
         lag(hour_idx) OVER (PARTITION BY station, latitude, longitude ORDER BY hour_idx) AS prev_idx
  FROM present)
SELECT s.station, s.latitude, s.longitude, hs.hour_ts AS gap_start, he.hour_ts AS gap_end,
       CAST(s.hour_idx - s.prev_idx - 1 AS BIGINT) AS missing_hours
FROM steps s JOIN hours hs ON hs.hour_idx = s.prev_idx + 1 JOIN hours he ON he.hour_idx = s.hour_idx - 1
WHERE s.hour_idx - s.prev_idx > 1
"""

PLACE_SPELLING_VARIANTS_SQL = """
SELECT station, latitude, longitude, trim(replace(state, '_', ' ')) AS state_canonical,
       trim(replace(city, '_', ' ')) AS city_canonical,
       CAST(count(DISTINCT row(state, city)) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS lines
FROM station_readings GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT row(state, city)) >= 2
"""

READINGS_LATE_FILES_SQL = """
WITH files AS (
  SELECT _stg_file_name, index_record_ts, max(_stg_file_load_ts) AS _stg_file_load_ts, CAST(count(*) AS BIGINT) AS lines
  FROM station_readings WHERE index_record_ts IS NOT NULL GROUP BY 1, 2),
late AS (SELECT * FROM files WHERE epoch_us(_stg_file_load_ts) - epoch_us(index_record_ts) > 86400000000),
presence AS (
  SELECT DISTINCT index_record_ts, _stg_file_name, station, latitude, longitude
  FROM station_readings WHERE index_record_ts IS NOT NULL),
dropped AS (
  SELECT l._stg_file_name, l.index_record_ts, count(DISTINCT row(o.station, o.latitude, o.longitude)) AS n
  FROM late l JOIN presence o ON o.index_record_ts = l.index_record_ts AND o._stg_file_name <> l._stg_file_name
  WHERE NOT EXISTS (
    SELECT 1 FROM presence s WHERE s.index_record_ts = l.index_record_ts AND s._stg_file_name = l._stg_file_name
      AND s.station IS NOT DISTINCT FROM o.station AND s.latitude IS NOT DISTINCT FROM o.latitude
      AND s.longitude IS NOT DISTINCT FROM o.longitude)
  GROUP BY 1, 2),
winners AS (
  SELECT * FROM (
    SELECT index_record_ts, _stg_file_load_ts, _stg_file_name,
           row_number() OVER (PARTITION BY index_record_ts ORDER BY _stg_file_load_ts DESC, _stg_file_name DESC,
                              _stg_file_md5 DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT index_record_ts, _stg_file_load_ts, _stg_file_name, _stg_file_md5
          FROM station_readings WHERE index_record_ts IS NOT NULL))
  WHERE rn = 1)
SELECT l._stg_file_name, l.index_record_ts, l._stg_file_load_ts, l.lines,
       coalesce(l._stg_file_name = w._stg_file_name AND l._stg_file_load_ts = w._stg_file_load_ts, false) AS won,
       CAST(coalesce(d.n, 0) AS BIGINT) AS stations_dropped
FROM late l LEFT JOIN winners w ON l.index_record_ts = w.index_record_ts
LEFT JOIN dropped d ON d._stg_file_name = l._stg_file_name AND d.index_record_ts = l.index_record_ts
"""

STATION_MONTH_STATS_SQL = "WITH " + READINGS_LATEST_FILE_CTE + f"""
SELECT station, latitude, longitude, pollutant_id, CAST(year(index_record_ts) AS BIGINT) AS year,
       CAST(month(index_record_ts) AS BIGINT) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE pollutant_avg IS NULL OR pollutant_avg = 'NA') AS BIGINT) AS missing,
       avg(v)::DOUBLE AS mean_value, min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value
FROM (SELECT *, CASE WHEN pollutant_avg IS NULL OR pollutant_avg = 'NA' THEN NULL
                     ELSE CAST(CAST(pollutant_avg AS DECIMAL(38,10)) AS DOUBLE) END AS v
      FROM readings_latest_file WHERE pollutant_id IN ({_KNOWN_IDS_SQL}))
GROUP BY 1, 2, 3, 4, 5, 6
"""
