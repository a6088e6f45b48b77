"""Current version of a record.

A key appears once per load that saw it, and loads may hold exact copies. The
current version is the row with the latest ``_ingested_at``; ties go to the
greatest ``_batch_id`` (rows equal in key and batch are copies, so any of them
is the same). Ranking with a limit of one plans as a ``WindowGroupLimit`` that
keeps one row per key on the map side before the shuffle, so a key repeated
many times sends at most one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_order():
    """Newest first: latest load time, then greatest batch id."""
    return (F.col("_ingested_at").desc_nulls_last(), F.col("_batch_id").desc_nulls_last())


def latest(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep the latest version of each key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*version_order())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
