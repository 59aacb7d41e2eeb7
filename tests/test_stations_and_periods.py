"""Filled gaps, neighbours, places over time and period statistics on small made-up inputs with worked results."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F
from aerolake.operators import  neighbours, periods, reports
from aerolake.plans.storage import Warehouse

HOUR = dt.timedelta(hours=1)
SITE = "country string, state string, city string, station string, latitude decimal(12,7), longitude decimal(12,7)"


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    rng = random.Random(6)
    places = [(rng.uniform(-0.3, 0.3), (180 + rng.uniform(-0.3, 0.3) + 180) % 360 - 180) for _ in range(40)]
    places += [(90 - rng.uniform(0, 0.3), rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (90.0, 50.0)]
    rows = [(None, None, None, str(i), lat, lon) for i, (lat, lon) in enumerate(places)]
    stations = spark.createDataFrame(rows, SITE.replace("decimal(12,7)", "double"))
    found = neighbours.near_stations(stations.select(F.struct("station", "latitude", "longitude").alias("site")))

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        dot = math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)
        return 6371 * math.acos(max(-1, min(1, dot)))

    plain = {(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i != j and km(a, b) <= 25}
    assert sorted((int(r.site.station), int(r.neighbour.station)) for r in found.collect()) == sorted(plain)
    assert len(plain) > 200


def test_trend_compares_equal_months_only(spark):
    values = {(2021, 1): 100, (2022, 1): 110, (2024, 1): 100, (2021, 7): 20, (2023, 7): 10, (2022, 3): 500}
    rows = [(dt.datetime(y, m, 5), "X", None, "C", v) for (y, m), v in values.items()] + [(dt.datetime(2021, 1, 1), "X", None, "D", 9)]
    hours = spark.createDataFrame(rows, "index_record_ts timestamp_ntz, country string, state string, city string, aqi long")
    row, = reports.city_aqi_trend(hours).collect()
    # Slopes: +10, 0 and -5 between the Januaries, -5 between the Julies.
    assert (row.city, row.months, row.pairs, row.change_per_year) == ("C", 6, 4, -2.5)
    assert (row.first_month, row.last_month) == (dt.date(2021, 1, 1), dt.date(2024, 1, 1))


def station_hours(spark, days, per_day, seed=1):
    rng = random.Random(seed)
    rows = [(dt.datetime(2023, 12, 1) + day * 24 * HOUR + i % 24 * HOUR, "X", rng.choice(["S", None]), f"st {i % 300}", None, None,
             rng.choice([0, int(rng.expovariate(0.01))])) for day in range(days) for i in range(per_day)]
    return rows, spark.createDataFrame(rows, "index_record_ts timestamp_ntz, country string, state string, station string, "
                                             "latitude decimal(12,7), longitude decimal(12,7), aqi long")


def check(row, rows):
    scores = sorted(r[6] for r in rows if r[6] > 0)
    n, stations = len(scores), len({r[3] for r in rows})
    assert (row.station_hours, row.scored_hours) == (len(rows), n)
    assert abs(row.stations_approx - stations) <= 0.05 * stations
    for name, share in periods.PERCENTILES.items():
        value, rank = row[name], math.ceil(share * n)
        assert value in scores
        assert sum(s < value for s in scores) <= rank - 1 + 0.01 * n and sum(s <= value for s in scores) >= rank - 0.01 * n


def test_merged_summaries_stay_within_the_limits(spark, tmp_path):
    rows, wide = station_hours(spark, days=70, per_day=400)
    wh = Warehouse(spark, str(tmp_path))
    periods.store_summaries(wide, wh)
    found = periods.period_statistics(wh).collect()
    assert len(found) == 2 * (3 + 2 + 2 + 1)
    starts = {"month": lambda d: d.replace(day=1), "quarter": lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1),
              "year": lambda d: dt.date(d.year, 1, 1), "all": lambda d: dt.date(2023, 12, 1)}
    for row in found:
        check(row, [r for r in rows if r[2] == row.state and starts[row.period](r[0].date()) == row.period_start])
    first, last = dt.date(2023, 12, 20), dt.date(2024, 1, 3)
    for row in periods.date_range_statistics(wh, first, last).collect():
        check(row, [r for r in rows if r[2] == row.state and first <= r[0].date() <= last])


def test_a_corrected_day_replaces_its_own_summary_only(spark, tmp_path):
    _, wide = station_hours(spark, days=3, per_day=50)
    wh, day = Warehouse(spark, str(tmp_path)), dt.date(2023, 12, 2)
    periods.store_summaries(wide, wh)
    others = [f for f in wh.read(periods.SUMMARIES).inputFiles() if str(day) not in f]
    periods.store_summaries(wide.union(wide).withColumn("aqi", F.lit(7).cast("long")), wh, [day])
    assert sum(r.station_hours for r in periods.date_range_statistics(wh, day, day).collect()) == 100
    assert sum(r.station_hours for r in periods.date_range_statistics(wh, day - 24 * HOUR, day + 24 * HOUR).collect()) == 200
    assert sorted(others) == sorted(f for f in wh.read(periods.SUMMARIES).inputFiles() if str(day) not in f)
