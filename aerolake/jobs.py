"""Named jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a catalog folder holding the feed tables (``snapshot_files``,
``raw_snapshots``, ``station_readings``) as Parquet.  Jobs that publish a table
write it under the session's warehouse folder (see
``aerolake.plans.storage``) and return the rows read back from what they
wrote, so the result has no lineage back into the computation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.sql import register_scoring_functions, register_station_history
from aerolake.operators import (audits, city, episodes, filling, forecast, history, hours, neighbours, periods, pivot,
                                readings, reports, rollup, snapshots, star, wide)
from aerolake.operators.joins import checked_small_side
from aerolake.operators.quality import quality_report as _quality_report
from aerolake.plans import rebuild
from aerolake.plans.layers import DATE_DIM, FACT, LOCATION_DIM, SILVER_LONG, SILVER_PIVOTED, Layers, ntz_literal
from aerolake.plans.storage import Warehouse, job_warehouse
from aerolake.sources import landing, tables
from aerolake.sources.bronze import BRONZE_COLUMNS, LOADED_COLUMNS, BronzeTable, new_accepted_rows

# --- bronze to silver ----------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Winning bronze document per snapshot hour: the most recently modified file."""
    return snapshots.latest_snapshot(tables.raw_snapshots(spark, root))


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze document flattened to one row per record element, no winners chosen."""
    return snapshots.flatten_records(tables.raw_snapshots(spark, root))


def _silver_long(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.silver_long(tables.raw_snapshots(spark, root))


def _silver_pivoted(spark: SparkSession, root: str) -> DataFrame:
    return pivot.silver_pivoted(_silver_long(spark, root))


def silver_long(spark: SparkSession, root: str) -> DataFrame:
    """Winning documents flattened to typed rows; writes the long silver table by date."""
    wh = job_warehouse(spark, "silver_long", root)
    wh.write_dated(_silver_long(spark, root), "clean_aqi", rebalance=False)
    return wh.read_dated("clean_aqi", list(snapshots.SILVER_LONG_COLUMNS))


def silver_pivoted(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour and place with seven cleaned readings; writes it by date."""
    wh = job_warehouse(spark, "silver_pivoted", root)
    wh.write_dated(_silver_pivoted(spark, root), "clean_flattened_aqi")
    return wh.read_dated("clean_flattened_aqi", ["index_record_ts", *pivot.PIVOT_KEYS[1:], *pivot.READING_COLUMNS])


# --- gold --------------------------------------------------------------------------------------

def gold_wide(spark: SparkSession, root: str) -> DataFrame:
    """The scored wide table; writes it partitioned by snapshot date."""
    wh = job_warehouse(spark, "gold_wide", root)
    wh.write_dated(wide.gold_wide(_silver_pivoted(spark, root)), "aqi_final_wide")
    return wh.read_dated("aqi_final_wide", list(wide.WIDE_COLUMNS))


def aqi_criteria(spark: SparkSession, root: str) -> DataFrame:
    """How many AQI data conditions each pivoted station-hour meets."""
    return wide.aqi_criteria(_silver_pivoted(spark, root))


def sql_scoring_functions(spark: SparkSession, root: str) -> DataFrame:
    """Registers the scoring functions in SQL and scores the pivoted rows through them."""
    register_scoring_functions(spark)
    view = "aerolake_clean_flattened_aqi"
    _silver_pivoted(spark, root).createOrReplaceTempView(view)
    return spark.sql(SCORED_THROUGH_SQL.format(view=view))


SCORED_THROUGH_SQL = """
SELECT index_record_ts,
       CAST(year(index_record_ts) AS BIGINT) AS aqi_year,
       CAST(month(index_record_ts) AS BIGINT) AS aqi_month,
       CAST(quarter(index_record_ts) AS BIGINT) AS aqi_quarter,
       CAST(day(index_record_ts) AS BIGINT) AS aqi_day,
       CAST(hour(index_record_ts) AS BIGINT) AS aqi_hour,
       country, state, city, station, latitude, longitude,
       pm10_avg, pm25_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg,
       prominent_index(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg) AS prominent_pollutant,
       air_quality_index(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg) AS aqi
FROM {view}
"""


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The date, location and reading keys of every pivoted station-hour."""
    return star.surrogate_keys(_silver_pivoted(spark, root))


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension; writes the table."""
    wh = job_warehouse(spark, "date_dim", root)
    wh.write(star.date_dim(_silver_pivoted(spark, root)), "date_dim")
    return wh.read("date_dim")


def location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension keyed by coordinates; writes the table."""
    wh = job_warehouse(spark, "location_dim", root)
    wh.write(star.location_dim(_silver_pivoted(spark, root)), "location_dim")
    return wh.read("location_dim")


def air_quality_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact table with hashed keys; writes it partitioned by snapshot date."""
    wh = job_warehouse(spark, "air_quality_fact", root)
    wh.write_dated(star.fact_with_time(_silver_pivoted(spark, root)), "air_quality_fact", keep_ts=False)
    return wh.read_dated("air_quality_fact", list(star.FACT_COLUMNS))


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """Place names of each coordinate with the periods in which they were in use; writes the table."""
    wh = job_warehouse(spark, "location_history", root)
    wh.write(history.location_history(_silver_pivoted(spark, root)), "location_history")
    return wh.read("location_history")


def station_hour_history(spark: SparkSession, root: str) -> DataFrame:
    """Readings and AQI of every station hour by hour, for trends without the star join."""
    return history.station_hour_history(_silver_long(spark, root))


def fact_place_at_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with the place name that was in use at its hour."""
    pivoted = _stored_pivot(job_warehouse(spark, "fact_place_at_hour", root), _silver_pivoted(spark, root))
    return history.fact_place_at_hour(star.air_quality_fact(pivoted), star.date_dim(pivoted, ordered=False),
                                      history.location_history(pivoted))


def sql_station_history(spark: SparkSession, root: str) -> DataFrame:
    """Registers ``station_history(name, from_time, to_time)`` in SQL and asks it for every known station.

    The function reads a table of station-hours that this job writes, and stays registered for the session.
    """
    wh = job_warehouse(spark, "sql_station_history", root)
    wh.write_dated(station_hour_history(spark, root), "station_hour_history")
    register_station_history(spark, wh.path("station_hour_history"))
    return spark.sql(EVERY_STATION_SQL.format(folder=wh.path("station_hour_history")))


EVERY_STATION_SQL = """
SELECT h.* FROM (SELECT DISTINCT station AS name FROM parquet.`{folder}`) stations,
LATERAL station_history(stations.name, CAST(NULL AS TIMESTAMP_NTZ), CAST(NULL AS TIMESTAMP_NTZ)) h
"""


def _stored_pivot(wh: Warehouse, pivoted: DataFrame) -> DataFrame:
    """Pivoted rows written once, for the fact and both dimensions to read."""
    wh.write_dated(pivoted, SILVER_PIVOTED)
    return wh.read_dated(SILVER_PIVOTED)


def _star(spark: SparkSession, root: str, job: str) -> DataFrame:
    pivoted = _stored_pivot(job_warehouse(spark, job, root), _silver_pivoted(spark, root))
    return star.star_join(
        star.air_quality_fact(pivoted),
        star.date_dim(pivoted, ordered=False),
        star.location_dim(pivoted, ordered=False),
    )


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row joined to its date and one chosen location row."""
    return _star(spark, root, "star_join")


def city_hour_averages(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean readings per city and hour over the star join."""
    return city.city_hour_averages(_star(spark, root, "city_hour_averages"))


def city_hour_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Rounded city-hour means scored again; writes the aggregate table."""
    wh = job_warehouse(spark, "city_hour_aqi", root)
    wh.write_dated(city.city_hour_aqi(_star(spark, root, "city_hour_aqi")), "agg_city_fact_hour_level", ts_column="measurement_time")
    return wh.read_dated("agg_city_fact_hour_level", [
        "measurement_time", "country", "state", "city", *wide.PUBLISHED_READINGS, "prominent_pollutant", "aqi"])


def state_day_prominent_pollutant(spark: SparkSession, root: str) -> DataFrame:
    """Rounded state-day means scored again for the prominent pollutant and AQI."""
    return city.state_day_prominent_pollutant(_star(spark, root, "state_day_prominent_pollutant"))


# --- line-mode feed ----------------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.station_readings(spark, root)


def _readings_wide(spark: SparkSession, root: str) -> DataFrame:
    return readings.readings_wide(_lines(spark, root))


def _readings_city_hour(spark: SparkSession, root: str) -> DataFrame:
    return readings.readings_city_hour(_readings_wide(spark, root))


def pivot_pollutants(spark: SparkSession, root: str) -> DataFrame:
    """All reading lines pivoted to one row per hour and place, averages kept as text."""
    return pivot.pivot_pollutants(_lines(spark, root))


def sentinel_to_int(spark: SparkSession, root: str) -> DataFrame:
    """The text-to-integer rule applied to every line's minimum, maximum and average."""
    return readings.sentinel_to_int(_lines(spark, root))


def readings_latest_file(spark: SparkSession, root: str) -> DataFrame:
    """Reading lines of each hour's newest file only."""
    return readings.readings_latest_file(_lines(spark, root))


def readings_wide(spark: SparkSession, root: str) -> DataFrame:
    """Scored station-hours of the line-mode feed."""
    return _readings_wide(spark, root)


def readings_city_hour(spark: SparkSession, root: str) -> DataFrame:
    """City-hour means and scores over the line-mode feed."""
    return _readings_city_hour(spark, root)


def readings_star(spark: SparkSession, root: str) -> DataFrame:
    """Star schema of the line-mode feed: writes both dimensions and the fact; returns the fact."""
    wh = job_warehouse(spark, "readings_star", root)
    pivoted = _stored_pivot(wh, readings.readings_pivoted(_lines(spark, root)))
    wh.write(star.date_dim(pivoted, ordered=False), "date_dim")
    wh.write(star.location_dim(pivoted, ordered=False), "location_dim")
    wh.write_dated(star.fact_with_time(pivoted), "air_quality_fact", keep_ts=False)
    return wh.read_dated("air_quality_fact", list(star.FACT_COLUMNS))


def station_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each station's most recent scored hour."""
    return reports.station_latest_status(_readings_wide(spark, root))


def city_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Station AQI summarised per city and day."""
    return reports.city_daily_aqi(_readings_wide(spark, root))


def state_hour_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Scored station-hours rolled up to state and hour."""
    return reports.state_hour_aqi(_readings_wide(spark, root))


def top_cities_hour(spark: SparkSession, root: str) -> DataFrame:
    """Ten cities with the highest city AQI per hour, ties kept."""
    return reports.top_cities_hour(_readings_city_hour(spark, root))


def top_stations_day(spark: SparkSession, root: str) -> DataFrame:
    """Five stations with the highest daily peak AQI per day, ties kept."""
    return reports.top_stations_day(_readings_wide(spark, root))


def prominent_share_city_month(spark: SparkSession, root: str) -> DataFrame:
    """How often each pollutant is prominent per city and month."""
    return reports.prominent_share_city_month(_readings_wide(spark, root))


def national_hour_summary(spark: SparkSession, root: str) -> DataFrame:
    """National picture per hour."""
    return reports.national_hour_summary(_readings_wide(spark, root))


def rolling_24h_city_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean of city AQI."""
    return reports.rolling_24h_city_aqi(_readings_city_hour(spark, root))


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean readings and AQI by city and hour of day."""
    return reports.diurnal_profile(_readings_wide(spark, root))


def pollution_episodes(spark: SparkSession, root: str, threshold: int = episodes.HIGH_AQI) -> DataFrame:
    """Runs of network hours in which a city's AQI stayed above ``threshold``."""
    lines = _lines(spark, root)
    winners = checked_small_side(readings.winning_files(lines))
    network = checked_small_side(hours.numbered_hours(winners.select(F.col("w_ts").alias("index_record_ts"))))
    wide_rows = readings.wide_from_winning(readings.readings_latest_file(lines, winners))
    return episodes.pollution_episodes(readings.readings_city_hour(wide_rows), network, threshold)


def station_aqi_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the AQI of the last fifth of the scored hours from the earlier ones; stores the fitted model.

    The model is kept under the job's warehouse folder, from where ``forecast.forecast`` predicts later hours.
    """
    wh = job_warehouse(spark, "station_aqi_forecast", root)
    wh.write_dated(_readings_wide(spark, root).where("aqi > 0"), "scored_hours")
    scored = wh.read_dated("scored_hours")
    network = checked_small_side(hours.numbered_hours(scored))
    learning = -(-network.count() * 4 // 5)
    last = network.where(F.col("hour_idx") == learning - 1).select("hour_ts").first()
    learnt = F.col("index_record_ts") <= ntz_literal(last["hour_ts"]) if last else F.lit(True)
    forecast.fit_forecast(scored.where(learnt), wh)
    places = scored.where(~learnt).select("index_record_ts", *forecast.CITY, *forecast.STATION, "aqi")
    return forecast.forecast(places, wh)


def city_month_aqi_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated AQI percentiles of scored station-hours per city and month."""
    return reports.city_month_aqi_percentiles(_readings_wide(spark, root))


def state_day_station_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stations reporting per state and day."""
    return reports.state_day_station_count_approx(_lines(spark, root))


def aqi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Air quality of cities, states and countries by hour, day and month; writes the table by level."""
    wh = job_warehouse(spark, "aqi_rollup", root)
    wh.write(rollup.aqi_rollup(_readings_wide(spark, root)), "aqi_rollup", partition_by=("place_level", "time_level"))
    return wh.read("aqi_rollup").select(*rollup.ROLLUP_COLUMNS)


def filled_readings(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours with missing readings calculated from the nearest known ones; writes the table."""
    wh = job_warehouse(spark, "filled_readings", root)
    wh.write_dated(filling.filled_readings(readings.readings_latest_file(_lines(spark, root))), "filled_readings")
    return wh.read_dated("filled_readings", list(filling.FILLED_COLUMNS))


def neighbour_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings that contradict those of the stations around them."""
    return neighbours.neighbour_outliers(readings.readings_latest_file(_lines(spark, root)))


def period_statistics(spark: SparkSession, root: str) -> DataFrame:
    """AQI percentiles and station counts per state and period; stores the daily summaries that answer them."""
    wh = job_warehouse(spark, "period_statistics", root)
    periods.store_summaries(_readings_wide(spark, root), wh)
    return periods.period_statistics(wh)


def city_aqi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of each city's AQI with the seasons taken out."""
    return reports.city_aqi_trend(_readings_city_hour(spark, root))


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings reported twice with different values in one file and hour."""
    return audits.conflicting_readings(_lines(spark, root))


def unknown_pollutant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Lines with pollutant ids the scoring does not know, by id."""
    return audits.unknown_pollutant_ids(_lines(spark, root))


def station_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each station's data per day."""
    winning = readings.readings_latest_file(_lines(spark, root))
    return audits.station_day_coverage(winning, readings.wide_from_winning(winning))


def missing_station_hours(spark: SparkSession, root: str) -> DataFrame:
    """Runs of network hours in which a station sent nothing."""
    return audits.missing_station_hours(_lines(spark, root))


def place_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Places written in more than one spelling."""
    return audits.place_spelling_variants(_lines(spark, root))


def readings_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Line-mode files that arrived over a day late, whether they won, stations they dropped."""
    return audits.readings_late_files(_lines(spark, root))


def station_month_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reading statistics per station and pollutant."""
    return audits.station_month_stats(_lines(spark, root))


# --- bronze audits -------------------------------------------------------------------------------------

def bronze_replays(spark: SparkSession, root: str) -> DataFrame:
    """Files loaded into bronze more than once."""
    return audits.bronze_replays(tables.raw_snapshots(spark, root))


def redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Hours delivered more than once: each file's records, stations and whether it won."""
    return audits.redelivery_audit(tables.raw_snapshots(spark, root))


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how late files arrive and how long loading takes."""
    return audits.delivery_latency(tables.raw_snapshots(spark, root))


def record_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Bronze documents whose declared total differs from their record count."""
    return audits.record_count_mismatch(tables.raw_snapshots(spark, root))


def shared_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates carrying more than one place name."""
    return audits.shared_coordinates(_silver_pivoted(spark, root))


# --- landed files and the bronze load ----------------------------------------------------------------

def _listing(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_listing(spark, tables.table_path(root, tables.SNAPSHOT_FILES))


def _landed_documents(spark: SparkSession, root: str) -> DataFrame:
    return landing.landed_documents(landing.distinct_files(_listing(spark, root)))


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file split into its JSON documents; unparsable files keep one NULL row."""
    return landing.json_scan(_landed_documents(spark, root))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file once, with size, modified time and whether bronze holds it."""
    return landing.file_manifest(tables.snapshot_files(spark, root), tables.raw_snapshots(spark, root))


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage of every parsable landed document: file, position, content hash, byte length."""
    return landing.file_lineage(_landed_documents(spark, root))


def envelope_extract(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot hour, declared total, version and record count of each landed document."""
    return landing.envelope_extract(_landed_documents(spark, root))


def load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed files the bronze load must refuse, with the first reason."""
    return landing.load_quarantine(_landed_documents(spark, root))


def bronze_row_id(spark: SparkSession, root: str) -> DataFrame:
    """Stable 64-bit ids of the documents of accepted landed files."""
    return landing.bronze_row_ids(_landed_documents(spark, root))


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Append new, valid landed files to bronze and quarantine refused ones.

    Bronze here is the catalog's ``raw_snapshots`` (read-only base) plus the
    batches this job appends under its warehouse.  Returns every document this
    load appended; a rerun appends nothing and returns the same rows.
    """
    wh = job_warehouse(spark, "bronze_load", root)
    bronze = BronzeTable(spark, wh.path("bronze"), base=tables.raw_snapshots(spark, root))
    bronze.load(_listing(spark, root), quarantine_path=wh.path("quarantine"))
    return bronze.appended().select(*LOADED_COLUMNS)


# --- layered rebuilds and merges -----------------------------------------------------------------------

BACKFILL_START_CONF = "spark.aerolake.backfill.start"
BACKFILL_END_CONF = "spark.aerolake.backfill.end"


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Load landed files into bronze, then rebuild silver, wide, dimensions, fact and city-hours.

    Returns the rebuilt wide table.  Running it again appends nothing and
    rewrites every table with the same rows.
    """
    wh = job_warehouse(spark, "full_rebuild", root)
    bronze = BronzeTable(spark, wh.path("bronze"), base=tables.raw_snapshots(spark, root))
    layers = Layers(wh)
    rebuild.full_rebuild(bronze, _listing(spark, root), layers, wh.path("quarantine"))
    return layers.wide()


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_range_backfill(spark: SparkSession, root: str, start: str | dt.date | None = None,
                        end: str | dt.date | None = None) -> DataFrame:
    """Rebuild the derived tables for an inclusive range of snapshot dates only.

    The range comes from the arguments, else from the session settings
    ``spark.aerolake.backfill.start`` / ``spark.aerolake.backfill.end`` (ISO dates), else
    2024-03-01 to 2024-06-30.  When nothing is published yet the tables are
    built once first.  Returns the wide rows of the range.
    """
    first = _date(start or spark.conf.get(BACKFILL_START_CONF, None) or "2024-03-01")
    last = _date(end or spark.conf.get(BACKFILL_END_CONF, None) or "2024-06-30")
    wh = job_warehouse(spark, "date_range_backfill", root)
    layers = Layers(wh)
    raw = tables.raw_snapshots(spark, root)
    if layers.applied() is None:
        layers.rebuild(raw)
    rebuild.backfill(layers, raw, first, last)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return layers.wide(days)


def fact_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly landed files into the published fact and dimensions, touched dates only.

    Publishes from ``raw_snapshots`` first when nothing is published yet.
    Returns the merged fact table; rerunning changes nothing.
    """
    wh = job_warehouse(spark, "fact_merge", root)
    raw = tables.raw_snapshots(spark, root)
    bronze = BronzeTable(spark, wh.path("bronze"), base=raw)
    layers = Layers(wh)
    if layers.applied() is None:
        layers.rebuild(bronze.all(), bronze.batches())
    rebuild.merge_landed(bronze, _listing(spark, root), layers, wh.path("quarantine"))
    return layers.fact()


def late_redelivery(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours that late corrections in the landed files change, and how."""
    raw = tables.raw_snapshots(spark, root).select(*BRONZE_COLUMNS)
    wh = job_warehouse(spark, "late_redelivery", root)
    wh.write(new_accepted_rows(_listing(spark, root), raw), "landed_documents")  # parsed once, read several times
    after = raw.unionByName(wh.read("landed_documents"))
    return rebuild.late_redelivery(raw, after)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Builds the tables from ``raw_snapshots`` and reports twelve health counts over them."""
    wh = job_warehouse(spark, "quality_report", root)
    layers = Layers(wh)
    raw = tables.raw_snapshots(spark, root)
    layers.rebuild(raw)
    return _quality_report(
        raw,
        wh.read_dated(SILVER_LONG, list(snapshots.SILVER_LONG_COLUMNS)),
        layers.pivoted(),
        wh.read(DATE_DIM),
        wh.read(LOCATION_DIM),
        wh.read_dated(FACT, ["aqi_id", "date_id", "location_id"]),
    )
