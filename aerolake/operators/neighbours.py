"""Readings that contradict the stations around them.

Stations are placed on the globe as points in space and sorted into cubes as wide as the search distance, so
all neighbours of a station lie in its own cube or the 26 around it.  That holds at the poles and at the
180th meridian too.  Neighbours are looked up once per pair of stations, not per hour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.readings import POLLUTANT_COLUMNS, is_missing, reading_to_int
from aerolake.operators import sqltext as _S
from aerolake.operators.joins import checked_small_side, materialize
from aerolake.operators.pivot import greatest_texts
from aerolake.operators.readings import READINGS_LATEST_FILE_CTE
from aerolake.plans.storage import ensure_checkpoint_dir

EARTH_KM = 6371.0
NEAR_KM, LEAST_NEIGHBOURS, FACTOR = 25.0, 3, 3
#: Readings are judged by area, of so many degrees each way, and by share of the hours.
AREA_DEGREES, HOUR_SHARES = 2, 32


def on_earth() -> Column:
    """Whether the row's coordinate is a place on the globe."""
    return F.coalesce((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180), F.lit(False))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two coordinates in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def cube(lat: Column, lon: Column, km: float) -> list[Column]:
    """Numbers of the cube with sides of ``km`` that holds a coordinate's point in space."""
    lat, lon = F.radians(lat), F.radians(lon)
    # A little wider than asked for, so that rounding can't push a neighbour two cubes away.
    side = EARTH_KM / (km * (1 + 1e-9))
    return [F.floor(side * x) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near_stations(stations: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """``(site, neighbour)``: all ordered pairs of different sites at most ``km`` apart.

    ``stations`` holds each ``site``, a struct with latitude and longitude, once.
    """
    lat, lon = F.col("site.latitude").cast("double"), F.col("site.longitude").cast("double")
    placed = stations.select("site", lat.alias("lat"), lon.alias("lon"), F.array(*cube(lat, lon, km)).alias("cube"))
    steps = F.array(*(F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    around = placed.withColumn("step", F.explode(steps)).select(
        "site", "lat", "lon", F.zip_with("cube", "step", lambda a, b: a + b).alias("cube"))
    others = placed.select(F.col("site").alias("neighbour"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "cube")
    near = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= km
    return around.join(others, "cube").where(near & (F.col("site") != F.col("neighbour"))).select("site", "neighbour")


def _judged(readings: pa.Table, lists: pa.Table, least: int, factor: int) -> pa.Table:
    """The outliers among ``readings`` of the stations in ``lists``, which names the stations near each."""
    if not readings.num_rows:
        lists = lists.slice(0, 0)
    numbers, place = np.unique(readings["number"].to_numpy(), return_inverse=True)
    hours, hour = np.unique(readings["index_record_ts"].to_numpy(), return_inverse=True)
    names = [c for _, c in POLLUTANT_COLUMNS]
    values = np.full((len(hours), len(names), len(numbers)), np.iinfo(np.int64).max)  # missing readings come last in order
    known = np.zeros(values.shape, bool)
    for k, name in enumerate(names):
        given = readings[name].is_valid().to_numpy()
        values[hour[given], k, place[given]] = readings[name].drop_null().to_numpy()
        known[hour[given], k, place[given]] = True
    values, known = (x.reshape(len(hours) * len(names), len(numbers)) for x in (values, known))

    near = lists["near"].combine_chunks()
    ends = np.cumsum(near.value_lengths().to_numpy())
    found = []
    for number, some in zip(lists["number"].to_numpy(), np.split(near.flatten().to_numpy(), ends[:-1])):
        own, around = (at[numbers[at] == given] for given in (np.array([number]), some)
                       for at in [np.minimum(np.searchsorted(numbers, given), len(numbers) - 1)])
        if not len(own) or len(around) < least:
            continue
        own = own[0]
        n = known[:, around].sum(axis=1)
        rows = np.flatnonzero(known[:, own] & (n >= least))
        n, reading = n[rows], values[rows, own]
        ordered = np.sort(values[np.ix_(rows, around)], axis=1)
        at = np.arange(len(rows))
        median = ordered[at, (n - 1) // 2] * 0.5 + ordered[at, n // 2] * 0.5
        out = np.flatnonzero((reading > median * factor) | (reading * float(factor) < median))
        found.append((np.full(len(out), number), rows[out], reading[out], n[out], median[out]))
    number, row, reading, n, median = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    pollutants = pa.array([p for p, _ in POLLUTANT_COLUMNS])
    return pa.table({"number": number, "index_record_ts": pa.array(hours[row // len(names)], pa.timestamp("us")),
                     "pollutant_id": pollutants.take(pa.array(row % len(names))), "reading": reading,
                     "neighbours": n.astype(np.int64), "neighbour_median": median.astype(float)})


def neighbour_outliers(winning: DataFrame, km: float = NEAR_KM, least: int = LEAST_NEIGHBOURS, factor: int = FACTOR) -> DataFrame:
    """Readings more than ``factor`` times, or less than a ``factor``-th of, the median of their neighbours.

    Neighbours are the readings of the same pollutant and hour at other stations within ``km``.  Missing
    readings and stations without a place on the globe take no part.

    Readings are sent to each area that has a station near theirs, and judged there for a share of the hours at once.
    So a reading is moved a few times, however many neighbours it has.
    """
    columns = [c for _, c in POLLUTANT_COLUMNS]
    site = ["station", "latitude", "longitude"]
    texts = (winning.where(on_earth() & F.col("index_record_ts").isNotNull())
             .groupBy("index_record_ts", *site).agg(*greatest_texts()))
    hours = texts.select("index_record_ts", F.struct(*site).alias("site"),
                         *(F.when(~is_missing(F.col(c)), reading_to_int(F.col(c))).alias(c) for c in columns))
    ensure_checkpoint_dir(winning.sparkSession)
    stations = materialize(hours.select("site").distinct().withColumn("number", F.monotonically_increasing_id()))
    pairs = near_stations(stations.select(F.struct("number", "site.latitude", "site.longitude").alias("site")), km)
    area = F.struct(*(F.floor(F.col(f"site.{c}") / AREA_DEGREES).alias(c) for c in site[1:]))
    lists = materialize(pairs.groupBy("site").agg(F.collect_list("neighbour.number").alias("near"))
                        .where(F.size("near") >= least).select(area.alias("area"), "site.number", "near"))
    wanted = lists.select("area", F.explode(F.concat("near", F.array("number"))).alias("number")).distinct()
    share = F.pmod(F.xxhash64("index_record_ts"), F.lit(HOUR_SHARES)).alias("share")
    sent = (hours.join(checked_small_side(stations.join(wanted, "number")), "site")
            .select("area", share, "index_record_ts", "number", *columns))
    shared = lists.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOUR_SHARES - 1)).cast("array<long>")))
    found = sent.groupBy("area", "share").cogroup(shared.groupBy("area", "share")).applyInArrow(
        lambda readings, lists: _judged(readings, lists, least, factor),
        "number long, index_record_ts timestamp_ntz, pollutant_id string, reading long, neighbours long, neighbour_median double")
    return found.join(checked_small_side(stations), "number").select(
        "index_record_ts", "site.*", "pollutant_id", "reading", "neighbours", "neighbour_median")


# --- the same rows as SQL (embedded engine, DuckDB dialect): every station against every other ------

_KM_SQL = (f"2 * {EARTH_KM} * asin(least(1, sqrt(pow(sin(radians(b.latitude::DOUBLE - a.latitude::DOUBLE) / 2), 2) "
           "+ cos(radians(a.latitude::DOUBLE)) * cos(radians(b.latitude::DOUBLE)) "
           "* pow(sin(radians(b.longitude::DOUBLE - a.longitude::DOUBLE) / 2), 2))))")

NEIGHBOUR_OUTLIERS_SQL = f"""WITH {READINGS_LATEST_FILE_CTE},
texts AS (
  SELECT index_record_ts, station, latitude, longitude, pollutant_id, max(pollutant_avg) AS text
  FROM readings_latest_file
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    AND pollutant_id IN ({", ".join(f"'{p}'" for p, _ in POLLUTANT_COLUMNS)})
  GROUP BY ALL),
readings AS (SELECT * EXCLUDE (text), {_S.reading_int("text")} AS reading FROM texts WHERE text <> 'NA')
SELECT a.index_record_ts, a.station, a.latitude, a.longitude, a.pollutant_id, a.reading,
       CAST(count(*) AS BIGINT) AS neighbours, CAST(median(b.reading) AS DOUBLE) AS neighbour_median
FROM readings a JOIN readings b
  ON a.index_record_ts = b.index_record_ts AND a.pollutant_id = b.pollutant_id AND {_KM_SQL} <= {NEAR_KM}
 AND (a.station, a.latitude, a.longitude) IS DISTINCT FROM (b.station, b.latitude, b.longitude)
GROUP BY ALL
HAVING count(*) >= {LEAST_NEIGHBOURS} AND (a.reading > {FACTOR} * median(b.reading) OR {FACTOR} * a.reading < median(b.reading))
"""
