"""A landing folder of JSON files, loaded once or followed as files arrive.

Both jobs keep everything under one ``tables`` folder: the bronze table, the
quarantine, the derived tables and the stream's progress.  The two share that bronze,
so a folder that was loaded can be followed later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.layers import Layers
from aerolake.plans.storage import Warehouse
from aerolake.sources.bronze import LOADED_COLUMNS, BronzeTable
from aerolake.sources.landing import read_landing_directory
from aerolake.streaming.refresh import start_refresh
from aerolake.streaming.sources import landing_file_stream


def landing_folder_load(spark: SparkSession, folder: str, tables: str, strict: bool = False) -> DataFrame:
    """Load the new files of ``folder`` and its subfolders into bronze; returns all loaded documents.

    Files may be plain or gzip-compressed.  Refused files go to quarantine; with ``strict``, any of them
    fails the load before something is written.
    """
    wh = Warehouse(spark, tables)
    bronze = BronzeTable(spark, wh.path("bronze"))
    # Streamed batches are numbered from 0 too, so loads carry a name of their own.
    batch = f"load-{sum(b.startswith('load-') for b in bronze.batches()):08d}"
    bronze.load(read_landing_directory(spark, folder), quarantine_path=wh.path("quarantine"), batch=batch,
                strict=strict, copies=False)
    return bronze.appended().select(*LOADED_COLUMNS)


def landing_folder_refresh(spark: SparkSession, folder: str, tables: str, hourly: bool = False) -> DataFrame:
    """Bring bronze and every derived table up to date with ``folder``; returns the city-hours.

    Runs once over the files present, or with ``hourly`` every hour until it is stopped.
    """
    wh = Warehouse(spark, tables)
    layers = Layers(wh)
    query = start_refresh(landing_file_stream(spark, folder), BronzeTable(spark, wh.path("bronze")), layers,
                          wh.path("_progress"), wh.path("quarantine"), once=not hourly, copies=False)
    query.awaitTermination()
    return layers.city_hour()
