"""Table catalog: a folder of Parquet tables addressed by name.

Inputs are read with ``spark.read.parquet`` so filters and column pruning reach
the scan.  The three feed tables are:

``snapshot_files``   landed files not yet loaded (path, size, modified time, text)
``raw_snapshots``    the bronze table: one row per loaded JSON document
``station_readings`` record lines of line-mode files, already flattened
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_FILES = "snapshot_files"
RAW_SNAPSHOTS = "raw_snapshots"
STATION_READINGS = "station_readings"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet table from a catalog folder."""
    return spark.read.parquet(table_path(root, name))


def raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_SNAPSHOTS)


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOT_FILES)


def station_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATION_READINGS)
