"""Physical plans: no Python evaluation, broadcast key sets, filters pushed to the scan."""

import datetime as dt

from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.operators import filling, readings
from aerolake.plans.layers import on_dates
from aerolake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, odd_root):
    plan = _plan(jobs.gold_wide(spark, odd_root)) + _plan(jobs.readings_wide(spark, odd_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


def test_winning_lines_use_a_broadcast_key_set(spark, odd_root):
    plan = _plan(readings.readings_latest_file(tables.station_readings(spark, odd_root)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_star_join_broadcasts_dimensions(spark, odd_root):
    plan = _plan(jobs.star_join(spark, odd_root))
    assert plan.count("BroadcastHashJoin") >= 2


def test_date_filter_reaches_the_scan(spark, odd_root):
    lines = tables.station_readings(spark, odd_root)
    df = lines.where(on_dates(F.col("index_record_ts"), [dt.date(2024, 3, 1)])).select("station")
    plan = _plan(df)
    assert "PushedFilters" in plan and "index_record_ts" in plan.split("PushedFilters")[1].split("]")[0]


def test_unused_columns_are_not_read(spark, odd_root):
    plan = _plan(jobs.readings_wide(spark, odd_root))
    read_schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert read_schemas and all("pollutant_min" not in schema and "pollutant_max" not in schema
                                for schema in read_schemas)


def test_filled_readings_read_each_station_once_per_direction(spark, odd_root):
    lines = tables.station_readings(spark, odd_root)
    plan = _plan(filling.filled_readings(readings.readings_latest_file(lines))).lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
