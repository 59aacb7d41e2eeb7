"""Analytic reports over scored station-hours.

Every report is a grouped aggregate with partial (map-side) aggregation, so a
very large city or a busy hour never concentrates rows in one task.  Windows
only run over already-aggregated rows whose partitions are bounded by the
calendar (hours of one city) or by the station count (stations of one day).
"Ties kept" rankings use RANK, i.e. one plus the number of strictly greater
values.  Percentiles and distinct counts that are allowed to be estimates use
mergeable sketches (quantile summaries, HyperLogLog++) instead of gathering a
group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.timestamps import epoch_micros
from aerolake.operators.readings import READINGS_CITY_WITH, READINGS_WITH

STATION_KEYS = ["station", "latitude", "longitude"]
DAY_MICROS = 24 * 3600 * 1_000_000

# Requested percentiles and the sketch accuracy used for them: rank error at
# most n / PERCENTILE_ACCURACY, well inside the allowed 1% of n.
PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-station estimate.
DISTINCT_RSD = 0.01


def _scored() -> F.Column:
    return F.col("aqi") > 0


def _scored_stats() -> list:
    return [
        F.count(F.lit(1)).cast("bigint").alias("station_hours"),
        F.count(F.when(_scored(), 1)).cast("bigint").alias("scored_hours"),
        F.avg(F.when(_scored(), F.col("aqi"))).cast("double").alias("mean_aqi"),
        F.coalesce(F.max("aqi"), F.lit(0)).cast("bigint").alias("max_aqi"),
    ]


def station_identity() -> F.Column:
    """A station as (name, latitude, longitude), NULL fields counting as values."""
    return F.struct(*STATION_KEYS)


def station_latest_status(wide: DataFrame) -> DataFrame:
    """Each station's most recent scored hour, with how many of its hours were scored.

    Ties on the hour go to the greatest AQI, then the smallest state, city and
    country (NULL first), then the smallest prominent pollutant, so the choice
    is deterministic.
    """
    pick = F.min(F.struct(
        (-epoch_micros(F.col("index_record_ts"))).alias("neg_ts"), (-F.col("aqi")).alias("neg_aqi"),
        "state", "city", "country", "index_record_ts", "prominent_pollutant", "aqi",
    )).alias("p")
    grouped = wide.groupBy(*STATION_KEYS).agg(pick, F.count(F.when(_scored(), 1)).cast("bigint").alias("hours_scored"))
    return grouped.select(
        *STATION_KEYS, "p.country", "p.state", "p.city", "p.index_record_ts", "p.prominent_pollutant", "p.aqi",
        "hours_scored",
    )


def city_daily_aqi(wide: DataFrame) -> DataFrame:
    """Station AQI per city and day: counts, mean over scored hours, maximum, stations."""
    day = F.to_date(F.col("index_record_ts")).alias("day")
    return wide.groupBy(day, "country", "state", "city").agg(
        *_scored_stats(), F.count_distinct(station_identity()).cast("bigint").alias("stations"))


def state_hour_aqi(wide: DataFrame) -> DataFrame:
    """Scored station-hours rolled up to state and hour."""
    stats = _scored_stats()
    return wide.groupBy("index_record_ts", "country", "state").agg(
        stats[0], stats[1], F.count_distinct(F.col("city")).cast("bigint").alias("cities"), stats[2], stats[3])


def top_cities_hour(city_hours: DataFrame, top: int = 10) -> DataFrame:
    """The top cities by city AQI in every hour, ties at the boundary kept."""
    rank = F.rank().over(Window.partitionBy("index_record_ts").orderBy(F.col("aqi").desc()))
    ranked = city_hours.select("*", rank.cast("bigint").alias("rank")).where(F.col("rank") <= top)
    return ranked.select("index_record_ts", "rank", "country", "state", "city", "aqi", "prominent_pollutant")


def top_stations_day(wide: DataFrame, top: int = 5) -> DataFrame:
    """The top stations by daily peak AQI in every day, ties kept; peak hour is the earliest."""
    day = F.to_date(F.col("index_record_ts")).alias("day")
    peaks = wide.groupBy(day, *STATION_KEYS).agg(
        F.min(F.struct((-F.col("aqi")).alias("neg_aqi"), F.col("index_record_ts"))).alias("p"))
    peaks = peaks.select("day", *STATION_KEYS, (-F.col("p.neg_aqi")).alias("peak_aqi"),
                         F.col("p.index_record_ts").alias("peak_hour"))
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.col("peak_aqi").desc()))
    ranked = peaks.select("*", rank.cast("bigint").alias("rank")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", *STATION_KEYS, "peak_aqi", "peak_hour")


def prominent_share_city_month(wide: DataFrame) -> DataFrame:
    """Share of scored station-hours per prominent pollutant, per city and month."""
    ts = F.col("index_record_ts")
    keys = ["year", "month", "country", "state", "city"]
    counts = (
        wide.where(_scored())
        .groupBy(F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month"),
                 "country", "state", "city", "prominent_pollutant")
        .agg(F.count(F.lit(1)).cast("bigint").alias("hours"))
    )
    total = F.sum("hours").over(Window.partitionBy(*keys))
    return counts.select(*keys, "prominent_pollutant", "hours", (F.col("hours") / total).cast("double").alias("share"))


def national_hour_summary(wide: DataFrame) -> DataFrame:
    """Per hour: stations reporting, stations scored, mean and worst AQI, and where the worst is."""
    worst = F.min(F.struct((-F.col("aqi")).alias("neg_aqi"), "station", "city")).alias("w")
    grouped = wide.groupBy("index_record_ts").agg(
        F.count(F.lit(1)).cast("bigint").alias("station_hours"),
        F.count(F.when(_scored(), 1)).cast("bigint").alias("scored"),
        F.avg(F.when(_scored(), F.col("aqi"))).cast("double").alias("mean_aqi"),
        F.coalesce(F.max("aqi"), F.lit(0)).cast("bigint").alias("max_aqi"),
        worst,
    )
    return grouped.select("index_record_ts", "station_hours", "scored", "mean_aqi", "max_aqi",
                          F.col("w.station").alias("worst_station"), F.col("w.city").alias("worst_city"))


def rolling_24h_city_aqi(city_hours: DataFrame) -> DataFrame:
    """Trailing 24-hour mean city AQI over (t - 24h, t], zeros included, no filled hours."""
    window = (Window.partitionBy("country", "state", "city").orderBy(epoch_micros(F.col("index_record_ts")))
              .rangeBetween(-(DAY_MICROS - 1), 0))
    return city_hours.select(
        "index_record_ts", "country", "state", "city", "aqi",
        F.avg("aqi").over(window).cast("double").alias("rolling_aqi"),
        F.count(F.lit(1)).over(window).cast("bigint").alias("rows"),
    )


def diurnal_profile(wide: DataFrame) -> DataFrame:
    """Mean readings and AQI by city and hour of day, over all days."""
    hour = F.hour(F.col("index_record_ts")).cast("bigint").alias("hour")
    cols = ["pm25_avg", "pm10_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg", "aqi"]
    return wide.groupBy("country", "state", "city", hour).agg(
        F.count(F.lit(1)).cast("bigint").alias("station_hours"),
        *[F.avg(c).cast("double").alias(f"mean_{c}") for c in cols],
    )


def city_month_aqi_percentiles(wide: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of scored station AQI per city and month."""
    ts = F.col("index_record_ts")
    grouped = wide.where(_scored()).groupBy(
        F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month"),
        "country", "state", "city",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("aqi", list(PERCENTILES), PERCENTILE_ACCURACY).alias("q"),
    )
    return grouped.select(
        "year", "month", "country", "state", "city", "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def state_day_station_count_approx(lines: DataFrame) -> DataFrame:
    """Estimated distinct stations per state and day, with the exact line count."""
    day = F.to_date(F.col("index_record_ts")).alias("day")
    return lines.where(F.col("index_record_ts").isNotNull()).groupBy(day, "country", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct(station_identity(), DISTINCT_RSD).cast("bigint").alias("stations_approx"),
    )


def city_aqi_trend(city_hours: DataFrame) -> DataFrame:
    """Yearly change of each city's AQI, from equal calendar months of different years only.

    The change is the median of the slopes of all such pairs of months, which neither seasons nor a few odd months move.
    """
    city = ["country", "state", "city"]
    month = F.trunc(F.to_date("index_record_ts"), "month").alias("month")
    values = city_hours.where(_scored()).groupBy(*city, month).agg(F.avg("aqi").alias("value"))
    by_month = values.groupBy(*city, F.month("month").alias("calendar_month")).agg(
        F.sort_array(F.collect_list(F.struct(F.year("month").alias("year"), "value"))).alias("years"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    slopes = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["year"] > a["year"]), lambda b: (b["value"] - a["value"]) / (b["year"] - a["year"]))))
    totals = by_month.withColumn("slopes", slopes).groupBy(*city).agg(
        F.sum(F.size("years")).alias("months"), F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"),
        F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"))
    pairs = F.size("slopes")
    middle = (F.get("slopes", F.floor((pairs - 1) / 2).cast("int")) + F.get("slopes", F.floor(pairs / 2).cast("int"))) / 2
    return totals.where(pairs > 0).select(*city, "months", "first_month", "last_month", pairs.cast("bigint").alias("pairs"),
                                          middle.alias("change_per_year"))


# --- the same rows as SQL (embedded engine, DuckDB dialect) ------------------------------------

_SCORED_STATS_SQL = (
    "CAST(count(*) AS BIGINT) AS station_hours, CAST(count(*) FILTER (WHERE aqi > 0) AS BIGINT) AS scored_hours, "
    "CAST(avg(aqi) FILTER (WHERE aqi > 0) AS DOUBLE) AS mean_aqi, CAST(coalesce(max(aqi), 0) AS BIGINT) AS max_aqi")

STATION_LATEST_STATUS_SQL = READINGS_WITH + """
SELECT station, latitude, longitude, country, state, city, index_record_ts, prominent_pollutant, aqi, hours_scored
FROM (
  SELECT *, row_number() OVER (PARTITION BY station, latitude, longitude
                               ORDER BY index_record_ts DESC, aqi DESC, state ASC NULLS FIRST, city ASC NULLS FIRST,
                                        country ASC NULLS FIRST, prominent_pollutant ASC NULLS FIRST) AS rn,
         CAST(count(*) FILTER (WHERE aqi > 0) OVER (PARTITION BY station, latitude, longitude) AS BIGINT) AS hours_scored
  FROM readings_wide)
WHERE rn = 1
"""

CITY_DAILY_AQI_SQL = READINGS_WITH + f"""
SELECT CAST(index_record_ts AS DATE) AS day, country, state, city, {_SCORED_STATS_SQL},
       CAST(count(DISTINCT row(station, latitude, longitude)) AS BIGINT) AS stations
FROM readings_wide GROUP BY 1, 2, 3, 4
"""

STATE_HOUR_AQI_SQL = READINGS_WITH + """
SELECT index_record_ts, country, state, CAST(count(*) AS BIGINT) AS station_hours,
       CAST(count(*) FILTER (WHERE aqi > 0) AS BIGINT) AS scored_hours,
       CAST(count(DISTINCT city) AS BIGINT) AS cities,
       CAST(avg(aqi) FILTER (WHERE aqi > 0) AS DOUBLE) AS mean_aqi, CAST(coalesce(max(aqi), 0) AS BIGINT) AS max_aqi
FROM readings_wide GROUP BY 1, 2, 3
"""

TOP_CITIES_HOUR_SQL = READINGS_CITY_WITH + """
SELECT index_record_ts, rank, country, state, city, aqi, prominent_pollutant FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY index_record_ts ORDER BY aqi DESC) AS BIGINT) AS rank
  FROM readings_city_hour)
WHERE rank <= 10
"""

TOP_STATIONS_DAY_SQL = READINGS_WITH + """
SELECT day, rank, station, latitude, longitude, peak_aqi, peak_hour FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY peak_aqi DESC) AS BIGINT) AS rank FROM (
    SELECT CAST(index_record_ts AS DATE) AS day, station, latitude, longitude, max(aqi) AS peak_aqi,
           arg_min(index_record_ts, (-aqi, index_record_ts)) AS peak_hour
    FROM readings_wide GROUP BY 1, 2, 3, 4))
WHERE rank <= 5
"""

PROMINENT_SHARE_CITY_MONTH_SQL = READINGS_WITH + """
SELECT year, month, country, state, city, prominent_pollutant, hours,
       CAST(hours AS DOUBLE) / sum(hours) OVER (PARTITION BY year, month, country, state, city) AS share
FROM (
  SELECT CAST(year(index_record_ts) AS BIGINT) AS year, CAST(month(index_record_ts) AS BIGINT) AS month,
         country, state, city, prominent_pollutant, CAST(count(*) AS BIGINT) AS hours
  FROM readings_wide WHERE aqi > 0 GROUP BY ALL)
"""

NATIONAL_HOUR_SUMMARY_SQL = READINGS_WITH + """
SELECT index_record_ts, CAST(count(*) AS BIGINT) AS station_hours,
       CAST(count(*) FILTER (WHERE aqi > 0) AS BIGINT) AS scored,
       CAST(avg(aqi) FILTER (WHERE aqi > 0) AS DOUBLE) AS mean_aqi, CAST(coalesce(max(aqi), 0) AS BIGINT) AS max_aqi,
       arg_min(station, (-aqi, station IS NOT NULL, station, city IS NOT NULL, city)) AS worst_station,
       arg_min(city, (-aqi, station IS NOT NULL, station, city IS NOT NULL, city)) AS worst_city
FROM readings_wide GROUP BY 1
"""

ROLLING_24H_CITY_AQI_SQL = READINGS_CITY_WITH + """
SELECT index_record_ts, country, state, city, aqi,
       CAST(avg(aqi) OVER w AS DOUBLE) AS rolling_aqi, CAST(count(*) OVER w AS BIGINT) AS rows
FROM readings_city_hour
WINDOW w AS (PARTITION BY country, state, city ORDER BY index_record_ts
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""

DIURNAL_PROFILE_SQL = READINGS_WITH + """
SELECT country, state, city, CAST(hour(index_record_ts) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS station_hours,
       avg(pm25_avg)::DOUBLE AS mean_pm25_avg, avg(pm10_avg)::DOUBLE AS mean_pm10_avg,
       avg(so2_avg)::DOUBLE AS mean_so2_avg, avg(no2_avg)::DOUBLE AS mean_no2_avg,
       avg(nh3_avg)::DOUBLE AS mean_nh3_avg, avg(co_avg)::DOUBLE AS mean_co_avg,
       avg(o3_avg)::DOUBLE AS mean_o3_avg, avg(aqi)::DOUBLE AS mean_aqi
FROM readings_wide GROUP BY 1, 2, 3, 4
"""

CITY_AQI_TREND_SQL = READINGS_CITY_WITH.rstrip() + """,
months AS (
  SELECT country, state, city, CAST(date_trunc('month', index_record_ts) AS DATE) AS month, avg(aqi) AS value
  FROM readings_city_hour WHERE aqi > 0 GROUP BY ALL),
cities AS (
  SELECT country, state, city, CAST(count(*) AS BIGINT) AS months, min(month) AS first_month, max(month) AS last_month
  FROM months GROUP BY ALL),
slopes AS (
  SELECT a.country, a.state, a.city, CAST(count(*) AS BIGINT) AS pairs,
         median((b.value - a.value) / (year(b.month) - year(a.month))) AS change_per_year
  FROM months a JOIN months b
    ON (a.country, a.state, a.city) IS NOT DISTINCT FROM (b.country, b.state, b.city)
   AND month(a.month) = month(b.month) AND a.month < b.month
  GROUP BY ALL)
SELECT c.*, s.pairs, s.change_per_year FROM cities c JOIN slopes s
  ON (c.country, c.state, c.city) IS NOT DISTINCT FROM (s.country, s.state, s.city)
"""
