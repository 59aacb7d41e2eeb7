"""All derived tables of one bronze, built whole or refreshed by snapshot date.

Tables (under one warehouse):

==========================  ==============================  =========================
table                       content                         layout
==========================  ==============================  =========================
clean_aqi                   long silver rows                by snapshot_date
clean_flattened_aqi         pivoted silver rows             by snapshot_date
aqi_final_wide              scored wide rows                by snapshot_date
air_quality_fact            fact rows                       by snapshot_date
_places_by_date             distinct places of each date    by snapshot_date
_hours_by_date              distinct times of each date     by snapshot_date
date_dim, location_dim      dimensions                      unpartitioned
agg_city_fact_hour_level    city-hour aggregates            by snapshot_date
==========================  ==============================  =========================

A snapshot's winner is chosen per hour, so the rows of one date depend only on
bronze documents of that date.  A refresh therefore reads bronze for the
touched dates only (the filter is a set of timestamp ranges, which reaches the
Parquet scan), rewrites just those partitions with dynamic partition
overwrite, and rebuilds the dimensions from the distinct times and places kept per
date, which hold one row per time, or per place and date, rather than one per
station-hour.  City-hours are recomputed for the touched dates and for every date
with a place whose chosen name changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.keys import location_key
from aerolake.operators import city, pivot, snapshots, star, wide
from aerolake.operators.joins import materialize
from aerolake.plans.storage import PARTITION_COLUMN, Warehouse, ensure_checkpoint_dir

SILVER_LONG = "clean_aqi"
SILVER_PIVOTED = "clean_flattened_aqi"
WIDE = "aqi_final_wide"
FACT = "air_quality_fact"
DATE_DIM = "date_dim"
LOCATION_DIM = "location_dim"
CITY_HOUR = "agg_city_fact_hour_level"
CHOSEN_LOCATIONS = "_chosen_locations"
PLACES_BY_DATE = "_places_by_date"
HOURS_BY_DATE = "_hours_by_date"
APPLIED_BATCHES = "_applied_batches"

CITY_HOUR_COLUMNS = ["measurement_time", "country", "state", "city", *wide.PUBLISHED_READINGS,
                     "prominent_pollutant", "aqi"]


def date_spans(dates: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Sorted dates merged into inclusive runs of consecutive days."""
    spans: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(dates)):
        if spans and spans[-1][1] + dt.timedelta(days=1) == day:
            spans[-1] = (spans[-1][0], day)
        else:
            spans.append((day, day))
    return spans


def ntz_literal(value: dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def on_dates(ts: F.Column, dates: list[dt.date]) -> F.Column:
    """Predicate: ``ts`` falls on one of ``dates``, as timestamp ranges the scan can use."""
    cond = F.lit(False)
    for first, last in date_spans(dates):
        start = ntz_literal(dt.datetime.combine(first, dt.time()))
        stop = ntz_literal(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))
        cond = cond | ((ts >= start) & (ts < stop))
    return cond


def touched_dates(rows: DataFrame, ts_column: str = "index_record_ts") -> list[dt.date]:
    """Distinct dates of ``rows``; at most one value per calendar day."""
    days = rows.where(F.col(ts_column).isNotNull()).select(F.to_date(F.col(ts_column)).alias("d")).distinct()
    return sorted(r["d"] for r in days.collect())


class Layers:
    """Derived tables of a bronze, stored in ``warehouse``."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    # reads -------------------------------------------------------------------------------------------
    def wide(self, dates: list[dt.date] | None = None) -> DataFrame:
        return self.wh.read_dated(WIDE, list(wide.WIDE_COLUMNS), dates)

    def fact(self) -> DataFrame:
        return self.wh.read_dated(FACT, list(star.FACT_COLUMNS))

    def city_hour(self) -> DataFrame:
        return self.wh.read_dated(CITY_HOUR, CITY_HOUR_COLUMNS)

    def pivoted(self, dates: list[dt.date] | None = None) -> DataFrame:
        return self.wh.read_dated(SILVER_PIVOTED, ["index_record_ts", *pivot.PIVOT_KEYS[1:], *pivot.READING_COLUMNS],
                                  dates)

    # progress ----------------------------------------------------------------------------------------
    def applied(self) -> set[str] | None:
        """Load batches that every table reflects; None until a build has run to its end."""
        if not self.wh.exists(APPLIED_BATCHES):
            return None
        batches = {row["batch"] for row in self.wh.read(APPLIED_BATCHES).collect()}
        return None if None in batches else batches - {""}

    def _record(self, batches) -> None:
        """Note the applied batches (one row per load); a null batch marks a build under way."""
        self.wh.write(self.wh.spark.createDataFrame([(b,) for b in batches] or [("",)], "batch string"), APPLIED_BATCHES)

    # builds ------------------------------------------------------------------------------------------
    def _write_dated_layers(self, bronze: DataFrame, dates: list[dt.date] | None) -> None:
        """Silver, wide and fact; all dates (overwrite) or only ``dates`` (dynamic overwrite)."""
        dynamic = dates is not None

        self.wh.write_dated(snapshots.silver_long(bronze), SILVER_LONG, dynamic=dynamic, rebalance=False)
        long_rows = self.wh.read_dated(SILVER_LONG, list(snapshots.SILVER_LONG_COLUMNS), dates)
        self.wh.write_dated(pivot.silver_pivoted(long_rows), SILVER_PIVOTED, dynamic=dynamic)
        pivoted = self.pivoted(dates)
        self.wh.write_dated(wide.gold_wide(pivoted), WIDE, dynamic=dynamic, rebalance=False)
        self.wh.write_dated(star.fact_with_time(pivoted), FACT, dynamic=dynamic, keep_ts=False, rebalance=False)
        self._write_places(pivoted, dynamic)

    def _write_places(self, pivoted: DataFrame, dynamic: bool) -> None:
        """Distinct places and times per date, so the dimensions never rescan station-hours."""
        places = pivoted.select(F.to_date("index_record_ts").alias("place_date"), "latitude", "longitude",
                                *snapshots.PLACE_COLUMNS).distinct()
        self.wh.write_dated(places, PLACES_BY_DATE, ts_column="place_date", dynamic=dynamic, keep_ts=False)
        self.wh.write_dated(pivoted.select("index_record_ts").distinct(), HOURS_BY_DATE, dynamic=dynamic)

    def _write_dimensions(self) -> DataFrame:
        """Rebuild both dimensions from stored tables; return the new location choice."""
        self.wh.write(star.date_dim(self.wh.read_dated(HOURS_BY_DATE, ["index_record_ts"])), DATE_DIM)
        places = self.wh.read_dated(PLACES_BY_DATE, ["latitude", "longitude", *snapshots.PLACE_COLUMNS])
        self.wh.write(star.location_dim(places), LOCATION_DIM)
        return star.first_location_per_key(self.wh.read(LOCATION_DIM))

    def _star(self, dates: list[dt.date] | None) -> DataFrame:
        fact = self.wh.read(FACT)
        if dates is not None:
            fact = fact.where(F.col(PARTITION_COLUMN).isin(*dates))
        fact = fact.select(*star.FACT_COLUMNS)
        return star.star_join(fact, self.wh.read(DATE_DIM), self.wh.read(LOCATION_DIM))

    def _write_city_hour(self, dates: list[dt.date] | None) -> None:
        rows = city.city_hour_aqi(self._star(dates))
        self.wh.write_dated(rows, CITY_HOUR, ts_column="measurement_time", dynamic=dates is not None)

    def rebuild(self, bronze: DataFrame, batches: list[str] = ()) -> None:
        """Build every table from ``bronze``, which holds the load ``batches``, replacing previous outputs whole."""
        self._record([None])
        self._write_dated_layers(bronze, None)
        chosen = self._write_dimensions()
        self._write_city_hour(None)
        self.wh.write(chosen, CHOSEN_LOCATIONS)
        self._record(batches)

    def merge(self, bronze, batch: str | None = None) -> list[dt.date]:
        """Refresh the dates of all load batches of the ``BronzeTable`` that are not applied yet, and of ``batch``.

        A batch counts as applied once its refresh has ended, so one that stopped midway is made up for.
        """
        applied = self.applied() or set()
        pending = [b for b in bronze.batches() if b == batch or b not in applied]
        if not pending:
            return []
        rows = self.wh.spark.read.option("basePath", bronze.path).parquet(*map(bronze.batch_path, pending))
        dates = touched_dates(rows)
        refreshed = self.refresh(bronze.all(dates=dates), dates)
        self._record(sorted(applied | set(pending)))
        return refreshed

    def refresh(self, bronze: DataFrame, dates: list[dt.date]) -> list[dt.date]:
        """Recompute the dated tables for ``dates`` from ``bronze``; rebuild dimensions.

        ``bronze`` may already be limited to those dates (see ``BronzeTable.all``);
        it is filtered again with timestamp ranges that reach the scan.  Returns
        every date whose city-hours were recomputed.
        """
        if not dates:
            return []
        dates = sorted(set(dates))
        if self.wh.exists(SILVER_PIVOTED) and not self.wh.exists(HOURS_BY_DATE):
            # A warehouse built before places and times were kept per date: derive them once for every date.
            self._write_places(self.pivoted(), dynamic=False)
        self._write_dated_layers(bronze.where(on_dates(F.col("index_record_ts"), dates)), dates)
        ensure_checkpoint_dir(self.wh.spark)
        chosen = materialize(self._write_dimensions())
        city_dates = set(dates)
        if self.wh.exists(CHOSEN_LOCATIONS):
            previous = self.wh.read(CHOSEN_LOCATIONS)
            changed = chosen.exceptAll(previous).select("location_id").union(
                previous.exceptAll(chosen).select("location_id")).distinct()
            places = self.wh.read(PLACES_BY_DATE).withColumn("location_id", location_key(F.col("latitude"), F.col("longitude")))
            using = places.join(changed, "location_id", "left_semi").select(PARTITION_COLUMN).distinct()
            city_dates.update(r[PARTITION_COLUMN] for r in using.collect())
        self._write_city_hour(sorted(city_dates))
        self.wh.write(chosen, CHOSEN_LOCATIONS)  # last: after a stop, the names still differ and their dates are redone
        return sorted(city_dates)
