"""Intermediate tables in the folder that all executors share.

A step whose rows several later steps read is written once and read back.  The
table survives the loss of any executor, cuts the lineage, and fixes the rows
for every reader.  Tables lie under the session's checkpoint folder and are
cleared together with it.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame

from aerolake.plans.storage import ensure_checkpoint_dir


def new_folder(spark, name: str) -> str:
    """Path of a folder that no other run uses, in the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid4().hex}")


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder, with further writer ``options``, and read it back."""
    folder = new_folder(df.sparkSession, name)
    df.write.options(**options or {}).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(spark, root: str) -> DataFrame:
    """The documents table of the catalog folder ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")
