"""The keyed log as parquet with Kafka's record columns.

A topic is read whole, by offset range or by broker time, in batch or as a stream.
Positions are (topic, log_partition, log_offset); ``log_time`` is the broker time and
is not assumed to rise with the offset.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LOG_SCHEMA

EARLIEST = "earliest"
LATEST = "latest"
# Log bytes a micro-batch takes per core of the cluster, unless the caller sets a limit.
INTAKE_BYTES_PER_CORE = 128 * 1024 * 1024


def _log_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]
    )


def read_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a log table; the topic filter is pushed to the parquet scan."""
    df = _log_columns(spark.read.parquet(path))
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.schema(LOG_SCHEMA).parquet(path).inputFiles()
    want = path.rstrip("/").split("://")[-1].removeprefix("file:")
    return len(files) == 1 and files[0].split("://")[-1].removeprefix("file:").endswith(want)


def stream_log(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    nested: bool = False,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a log folder from its earliest file, with the declared schema.

    New files in the folder (and, with ``nested``, in its subfolders) become new
    micro-batches, oldest first. A batch takes at most ``max_files_per_trigger`` files,
    or files of about ``max_bytes_per_trigger`` bytes (by default in proportion to the
    cluster's cores), so a backlog runs as several batches. A single-file log is read through its folder with a
    file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        limit = max_bytes_per_trigger or INTAKE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", int(limit))
    if nested:
        reader = reader.option("recursiveFileLookup", "true")
    if not nested and _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    df = _log_columns(reader.parquet(path))
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def end_offsets(log: DataFrame) -> DataFrame:
    """One row per (topic, log_partition): ``end_offset`` = largest offset + 1."""
    return log.groupBy("topic", "log_partition").agg(
        (F.max("log_offset") + F.lit(1)).alias("end_offset")
    )


def offsets_for_time(log: DataFrame, at: datetime | str) -> DataFrame:
    """Per partition, the smallest offset whose broker time is at or after ``at``.

    Where no message is that late, the offset is one past the partition's last and
    ``past_end`` is true. One partial-then-final aggregate; no sort of the log.
    """
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else F.lit(at)
    first_at = F.min(F.when(F.col("log_time") >= at_col, F.col("log_offset")))
    last = F.max("log_offset") + F.lit(1)
    return (
        log.groupBy("log_partition")
        .agg(first_at.alias("first_at"), last.alias("end_offset"))
        .select(
            "log_partition",
            F.coalesce("first_at", "end_offset").alias("log_offset"),
            F.col("first_at").isNull().alias("past_end"),
        )
    )


OffsetSpec = str | Mapping[int, "int | str"]


def _bound(spec: OffsetSpec, partition: int, default: str):
    if isinstance(spec, str):
        return spec
    return spec.get(partition, default)


def offset_range_filter(starts: OffsetSpec = EARLIEST, ends: OffsetSpec = LATEST) -> Column:
    """Predicate selecting ``start <= log_offset < end`` per partition.

    ``starts`` and ``ends`` are 'earliest'/'latest' for every partition, or a map from
    partition to an offset (or one of those words). With an explicit map, partitions
    it leaves out are not read. The predicate reaches the parquet scan, so row groups
    outside the range are skipped.
    """
    explicit = [s for s in (starts, ends) if not isinstance(s, str)]
    for spec in (starts, ends):
        if isinstance(spec, str) and spec not in (EARLIEST, LATEST):
            raise ValueError(f"offset bound must be {EARLIEST!r}, {LATEST!r} or a partition map, got {spec!r}")
    if starts == LATEST or ends == EARLIEST:
        return F.lit(False)  # from one past the last offset, or up to the first
    if not explicit:
        return F.lit(True)
    partitions = sorted(set().union(*[set(s) for s in explicit]))
    if len(explicit) == 2:
        partitions = sorted(set(starts) & set(ends))
    terms = []
    for p in partitions:
        term = F.col("log_partition") == F.lit(int(p))
        lo, hi = _bound(starts, p, EARLIEST), _bound(ends, p, LATEST)
        if lo == LATEST or hi == EARLIEST:
            continue
        if lo != EARLIEST:
            term = term & (F.col("log_offset") >= F.lit(int(lo)))
        if hi != LATEST:
            term = term & (F.col("log_offset") < F.lit(int(hi)))
        terms.append(term)
    if not terms:
        return F.lit(False)
    return functools.reduce(operator.or_, terms)


def select_offset_range(
    log: DataFrame, starts: OffsetSpec = EARLIEST, ends: OffsetSpec = LATEST
) -> DataFrame:
    """Messages of ``log`` in a per-partition, half-open offset range."""
    return log.where(offset_range_filter(starts, ends))
