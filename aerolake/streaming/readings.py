"""Scored station-hours of the line-mode feed, maintained as lines stream in.

Lines are appended to a line store, one directory per micro-batch (written
whole, so a replay replaces it).  The batch's hours are then recomputed from
every stored line of those hours - newest file per hour, pivot, cleanup,
scoring - and written over just those hours of the wide table, which is
partitioned by snapshot date and hour.  A late correction file therefore
replaces its hour whole, even days later and even when it drops stations.
Lines with a null hour are stored but never scored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.joins import checked_small_side
from aerolake.operators.readings import readings_wide
from aerolake.operators.wide import WIDE_COLUMNS
from aerolake.plans.layers import on_dates
from aerolake.streaming.ingest import batch_name
from aerolake.streaming.sources import READINGS_SCHEMA, trigger_options

HOUR_COLUMN = "snapshot_hour"
DATE_COLUMN = "snapshot_date"


class ReadingsStore:
    """Stored lines and the scored wide table of a line-mode stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lines_path = os.path.join(root, "lines")
        self.wide_path = os.path.join(root, "readings_wide")

    def write_lines(self, lines: DataFrame, batch: str) -> None:
        dated = lines.select(*READINGS_SCHEMA.fieldNames()).withColumn(
            DATE_COLUMN, F.to_date(F.col("index_record_ts")))
        dated.write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(
            os.path.join(self.lines_path, f"load_batch={batch}"))

    def lines(self, days: list | None = None) -> DataFrame:
        """Stored lines; with ``days``, only those ``snapshot_date`` partitions are read."""
        df = self.spark.read.parquet(self.lines_path)
        if days is not None:
            df = df.where(F.col(DATE_COLUMN).isin(*days))
        return df.select(*READINGS_SCHEMA.fieldNames())

    def wide(self) -> DataFrame:
        return self.spark.read.parquet(self.wide_path).select(*WIDE_COLUMNS)

    def refresh_hours(self, touched: DataFrame) -> None:
        """Recompute the wide rows of every hour in which a row of ``touched`` lies.

        All stored lines of such an hour count, whatever their minute, since the hour is replaced whole.
        """
        ts = F.col("index_record_ts")
        hour = [F.to_date(ts).alias(DATE_COLUMN), F.hour(ts).alias(HOUR_COLUMN)]
        hours = checked_small_side(touched.where(ts.isNotNull()).select(*hour).distinct())
        days = [row[DATE_COLUMN] for row in hours.select(DATE_COLUMN).distinct().collect()]
        if not days:
            return
        lines = self.lines(days).where(on_dates(ts, days)).select("*", *hour)
        kept = lines.join(hours, [DATE_COLUMN, HOUR_COLUMN], "left_semi").drop(DATE_COLUMN, HOUR_COLUMN)
        rows = readings_wide(kept).select("*", *hour).hint("rebalance", DATE_COLUMN, HOUR_COLUMN)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DATE_COLUMN, HOUR_COLUMN).parquet(self.wide_path))


def start_readings_stream(lines: DataFrame, store: ReadingsStore, checkpoint: str, once: bool = True,
                          interval: str = "60 minutes") -> StreamingQuery:
    """Start maintaining ``store`` from a stream of reading lines."""

    def process(batch_df: DataFrame, batch_id: int) -> None:
        store.write_lines(batch_df, batch_name(batch_id))
        store.refresh_hours(batch_df)

    writer = (lines.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(once, interval)))
    return writer.start()
