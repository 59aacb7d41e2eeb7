"""Estimated reports against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from aerolake.operators import readings, reports
from aerolake.sources import tables


def test_percentiles_within_rank_tolerance(spark, odd_root):
    wide_rows = readings.readings_wide(tables.station_readings(spark, odd_root)).persist()
    got = reports.city_month_aqi_percentiles(wide_rows).collect()
    ts = F.col("index_record_ts")
    exact = (wide_rows.where(F.col("aqi") > 0)
             .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "country", "state", "city")
             .agg(F.collect_list("aqi").alias("values")).collect())
    values = {(r.year, r.month, r.country, r.state, r.city): sorted(r["values"]) for r in exact}
    assert len(got) == len(values)
    for row in got:
        vals = values[(row.year, row.month, row.country, row.state, row.city)]
        n = len(vals)
        assert row.n == n
        for k, v in ((50, row.p50), (90, row.p90), (99, row.p99)):
            r = math.ceil(k / 100 * n)
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert v in vals
            assert below <= r - 1 + 0.01 * n and at_or_below >= r - 0.01 * n


def test_distinct_station_estimate_within_bounds(spark, odd_root):
    lines = tables.station_readings(spark, odd_root)
    got = reports.state_day_station_count_approx(lines)
    day = F.to_date(F.col("index_record_ts")).alias("day")
    exact = (lines.where(F.col("index_record_ts").isNotNull())
             .select(day, "country", "state", F.struct("station", "latitude", "longitude").alias("s"))
             .groupBy("day", "country", "state").agg(F.count(F.lit(1)).alias("n_lines"),
                                                    F.count_distinct("s").alias("exact")))
    joined = got.join(exact, [got.day == exact.day, got.country.eqNullSafe(exact.country),
                              got.state.eqNullSafe(exact.state)]).collect()
    assert len(joined) == got.count() == exact.count()
    close = 0
    for r in joined:
        assert r.lines == r.n_lines
        err = abs(r.stations_approx - r.exact) / r.exact
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(joined)
