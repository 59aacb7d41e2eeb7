"""State-day prominent pollutant on small made-up star rows, checked against a brute-force sum."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Row

from aerolake.functions.scoring import score_columns
from aerolake.operators import city
from aerolake.operators.wide import PUBLISHED_READINGS

SCHEMA = ("measurement_time timestamp_ntz, country string, state string, "
          + ", ".join(f"{c} bigint" for c in PUBLISHED_READINGS))


def _row(hour, state, pm25, pm10=10, day=1):
    values = {c: 0 for c in PUBLISHED_READINGS}
    values.update(pm25_avg=pm25, pm10_avg=pm10)
    return (dt.datetime(2024, 3, day, hour), "India", state, *[values[c] for c in PUBLISHED_READINGS])


def _brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0].date(), r[1], r[2])].append(r[3:])
    out = {}
    for key, members in groups.items():
        means = [int((Decimal(sum(col)) / len(col)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
                 for col in zip(*members)]
        out[key] = (len(members), means)
    return out


def test_matches_brute_force_and_rescores_rounded_means(spark):
    # One state holds most rows; a half-way mean, a NULL state and a trailing blank are odd rows.
    rows = [_row(h, "Coast", 41 + h % 2) for h in range(24)]
    rows += [_row(h, "Coast", 300, day=2) for h in range(3)]
    rows += [_row(5, None, 7), _row(6, None, 8), _row(1, "Coast ", 99)]
    star = spark.createDataFrame(rows, SCHEMA)
    got = {(r.measurement_date, r.country, r.state): r for r in city.state_day_prominent_pollutant(star).collect()}
    expected = _brute_force(rows)
    assert set(got) == set(expected)
    for key, (station_hours, means) in expected.items():
        r = got[key]
        assert r.station_hours == station_hours
        assert [r[c] for c in PUBLISHED_READINGS] == means
    # 41.5 rounds half away from zero to 42.
    assert got[(dt.date(2024, 3, 1), "India", "Coast")].pm25_avg == 42
    # Scores come from the rounded means themselves.
    rescored = spark.createDataFrame(
        [Row(**{c: got[k][c] for c in PUBLISHED_READINGS}) for k in sorted(got, key=str)]
    ).select(*score_columns()).collect()
    assert [(r.prominent_pollutant, r.aqi) for r in rescored] == [
        (got[k].prominent_pollutant, got[k].aqi) for k in sorted(got, key=str)]
