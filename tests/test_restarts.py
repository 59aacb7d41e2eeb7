"""Jobs that stop midway, repeated loads, and session zones with a skipped hour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.keys import date_key
from aerolake.functions.readings import reading_to_int
from aerolake.functions.timestamps import epoch_micros, hour_start


def stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


def rows(layers):
    return sorted(map(str, layers.city_hour().collect())), sorted(map(str, layers.fact().collect()))


def test_times_in_a_skipped_hour(spark):
    times = [dt.datetime(2024, 3, 10, hour, minute) for hour in (1, 2, 3) for minute in (0, 30)]
    frame = spark.createDataFrame([(t.isoformat(" "),) for t in times], "t string").select(F.col("t").cast("timestamp_ntz"))
    query = frame.select(epoch_micros(F.col("t")), hour_start(F.col("t")).cast("string"), date_key(F.col("t")))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = query.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == query.collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [r[0] for r in found] == [(t - epoch) // dt.timedelta(microseconds=1) for t in times]
    assert [r[1] for r in found] == [f"2024-03-10 0{t.hour}:00:00" for t in times] and len({r[2] for r in found}) == 6


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_reading_text_fails(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a reading: abc"):
            spark.createDataFrame([("abc",)], "v string").select(reading_to_int(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
