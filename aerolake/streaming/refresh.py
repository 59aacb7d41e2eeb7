"""Derived tables that follow bronze as landed files stream in.

The tables are first published from the existing bronze.  Every micro-batch
then loads its landed files into bronze and recomputes only the snapshot dates
its new documents touch (dynamic partition overwrite), rebuilds the
dimensions, and recomputes the city-hours of those dates and of dates whose
location names changed.  After each batch every table equals a full rebuild
over the bronze seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolake.plans.layers import Layers
from aerolake.sources.bronze import BronzeTable
from aerolake.streaming.ingest import start_ingest


def publish_if_missing(layers: Layers, bronze: BronzeTable) -> None:
    """Build every table from the current bronze when nothing is published yet.

    Without documents from elsewhere, the load batches are merged like any others.
    """
    if layers.applied() is None:
        if bronze.base is None:
            layers.merge(bronze)
        else:
            layers.rebuild(bronze.all(), bronze.batches())


def start_refresh(listing: DataFrame, bronze: BronzeTable, layers: Layers, checkpoint: str,
                  quarantine_path: str, once: bool = True, interval: str = "60 minutes",
                  copies: bool = True) -> StreamingQuery:
    """Start the stream that loads landed files and refreshes the touched dates."""
    publish_if_missing(layers, bronze)

    def refresh(batch: str, appended: int) -> None:
        layers.merge(bronze, batch if appended else None)

    return start_ingest(listing, bronze, checkpoint, quarantine_path, once=once, interval=interval,
                        on_batch=refresh, copies=copies)
