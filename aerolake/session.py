"""A SparkSession with the settings the jobs are designed for.

Jobs never create sessions themselves; this helper is for command-line runs
and tests.  Adaptive execution re-plans joins and coalesces or splits shuffle
partitions at run time; the session zone is pinned to UTC (the feed carries no
zone and every timestamp is ``timestamp_ntz``); checkpoint files of key sets
are removed by Spark once they are no longer referenced, so long-running
streams do not accumulate them; the web UI stays off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "aerolake",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
