"""Physical layout of the stored tables: monthly partitions sorted by key, lookup
aids in parquet (bloom filter, dictionaries), and a product-ordered second copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import month_number

# Bloom filter on user_id for point lookups: 1% false positives.
USER_BLOOM_FPP = 0.01


def with_month(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``month`` = year * 100 + month of ``time_col`` (UTC)."""
    return df.withColumn("month", month_number(F.col(time_col)))


def raw_events_writer(df: DataFrame, mode: str = "append"):
    """Writer for the raw events table: partitioned by month, rows sorted by key within
    each file, a bloom filter on ``user_id`` as large as the file's users need
    (dictionary off for it, so the filter is written) and dictionary-encoded ``event_type`` so its value set can skip files."""
    ordered = with_month(df).sortWithinPartitions("month", "event_time", "event_hash")
    return (
        ordered.write.mode(mode)
        .partitionBy("month")
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .option("parquet.bloom.filter.fpp#user_id", str(USER_BLOOM_FPP))
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option("parquet.enable.dictionary#user_id", "false")
        .option("parquet.enable.dictionary#event_type", "true")
    )


def monthly_writer(df: DataFrame, key: list[str], time_col: str = "event_time", mode: str = "append"):
    """Writer for a table partitioned by the month of ``time_col``, rows sorted by key
    within each file."""
    return with_month(df, time_col).sortWithinPartitions("month", *key).write.mode(mode).partitionBy("month")


def product_ordered_writer(df: DataFrame, mode: str = "errorifexists"):
    """Second copy of the wide table laid out by product_type and sorted by event time,
    so one product's time range reads few files and row groups. Written to a new
    folder: an existing copy is never overwritten in place."""
    ordered = df.repartitionByRange("product_type", "event_time").sortWithinPartitions(
        "product_type", "event_time"
    )
    return ordered.write.mode(mode).partitionBy("product_type")
