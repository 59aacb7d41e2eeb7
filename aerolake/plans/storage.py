"""Layered table storage under one warehouse folder.

Dated tables are partitioned by ``snapshot_date`` (the date of
``index_record_ts``) so refreshes and backfills rewrite only the dates they
touch (``partitionOverwriteMode=dynamic``) and readers prune partitions.
Rows that come out of a shuffle spread over every date (aggregate outputs) are
rebalanced on the partition column before the write: adaptive execution splits
large dates and merges small ones, so one busy date neither lands in a single
task nor leaves thousands of tiny files.  Rows whose tasks already hold few
dates (exploded from one hour's documents, or read back from a dated table)
are written as they are, saving that shuffle.

Tables that are replaced whole get a new version folder each time, and readers take the newest
complete one.  A DataFrame that was returned before stays readable after the same job has run again, and a write
that stops midway changes nothing.  Older versions may be deleted once no reader needs them.

The warehouse folder must be shared by every executor.  It is taken from the
session: ``spark.aerolake.warehouse.dir`` if set, else ``spark.checkpoint.dir``.  A
session on a single machine may leave both unset and gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.aerolake.warehouse.dir"
PARTITION_COLUMN = "snapshot_date"
#: Writer options for tables of whole documents.  By default a writer looks at its size after a hundred rows only, and a
#: reader takes all of them at once, which for documents of many megabytes is more than an executor's memory.
DOCUMENT_FILES = {"parquet.block.size": str(8 * 1024 * 1024), "parquet.page.size.row.check.min": "1"}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints named by the session."""
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"executors of {master} need a shared folder: set {WAREHOUSE_CONF} or spark.checkpoint.dir")
    folder = tempfile.mkdtemp(prefix="aerolake-")
    spark.conf.set(WAREHOUSE_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder for ``DataFrame.checkpoint``, set only where unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_folder(spark), "_rdd_checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _absolute(path: str) -> str:
    """A local path made absolute; a URI as it is."""
    return path if "://" in path else os.path.abspath(path)


def dataset_token(source: str) -> str:
    """Short stable token naming the input a job ran on."""
    return hashlib.sha1(_absolute(source).encode("utf-8")).hexdigest()[:12]


class Warehouse:
    """Tables of one job under ``root``: ``<root>/<table>/v<time>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _complete(self, pattern: str) -> list[str]:
        """Folders matching ``pattern`` whose write has ended, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def path(self, table: str) -> str:
        """Folder of the table's newest version, or of the table itself if it has none."""
        folder = os.path.join(self.root, table)
        return (self._complete(os.path.join(folder, "v[0-9]*")) or [folder])[-1]

    def exists(self, table: str) -> bool:
        return bool(self._complete(self.path(table)))

    def _new_version(self, table: str) -> str:
        return os.path.join(self.root, table, f"v{time.time_ns():020d}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
        """Replace a table that has no date partitions (dimensions, reports)."""
        folder = self._new_version(table)
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def write_dated(self, df: DataFrame, table: str, ts_column: str = "index_record_ts", dynamic: bool = False,
                    keep_ts: bool = True, rebalance: bool = True) -> str:
        """Write a table partitioned by the date of ``ts_column``.

        With ``dynamic=True`` only the dates present in ``df`` are replaced, within the newest version.
        ``keep_ts=False`` drops the timestamp after deriving the partition.
        ``rebalance=False`` skips the layout shuffle, for rows whose tasks
        already hold few dates (rows exploded from one hour's documents, or
        read back from a table partitioned by date).
        """
        dated = df.withColumn(PARTITION_COLUMN, F.to_date(F.col(ts_column)))
        if not keep_ts:
            dated = dated.drop(ts_column)
        if rebalance:
            dated = dated.hint("rebalance", PARTITION_COLUMN)
        dynamic = dynamic and self.exists(table)  # a first write starts a version, whatever dates it holds
        folder = self.path(table) if dynamic else self._new_version(table)
        writer = dated.write.mode("overwrite").partitionBy(PARTITION_COLUMN)
        writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(folder)
        return folder

    def read_dated(self, table: str, columns: list[str] | None = None, dates: list | None = None) -> DataFrame:
        """Read a dated table; with ``dates``, only those partitions are listed and scanned."""
        df = self.read(table)
        if dates is not None:
            df = df.where(F.col(PARTITION_COLUMN).isin(*dates))
        return df.select(*columns) if columns else df.drop(PARTITION_COLUMN)


def job_warehouse(spark: SparkSession, job: str, source: str) -> Warehouse:
    """Warehouse of a named job run on the tables under ``source``."""
    return Warehouse(spark, os.path.join(shared_folder(spark), job, dataset_token(source)))
