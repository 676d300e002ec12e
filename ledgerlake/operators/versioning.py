"""Versioned tables: append-only writes read through the newest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], newest_first: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first under the ``newest_first`` ordering.

    Planned as ``row_number() = 1``, which Spark runs as a partial group limit before
    the shuffle: each map task keeps one row per key, so a key with many copies sends
    at most one row per task across the network.
    """
    w = Window.partitionBy(*key).orderBy(*newest_first)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def log_order_desc() -> list[Column]:
    """Newest message first: greater broker time, then partition, then offset."""
    return [
        F.col("log_time").desc_nulls_last(),
        F.col("log_partition").desc_nulls_last(),
        F.col("log_offset").desc_nulls_last(),
    ]
