"""Replay of a stored log as a stream, in the order in which its messages arrived.

A file stream takes whatever files it finds, so here it finds one segment of broker time at
a time: while Spark waits for a micro-batch to be handled no new one begins, and that is when
the next segment is put in its folder. Each trigger thus takes exactly one segment, whatever
the times, names or number of its files, and what a watermark drops can be foretold.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LOG_SCHEMA

BatchHandler = Callable[[DataFrame, int], None]
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def segment_starts(log: DataFrame, unit: str = "day") -> list[datetime]:
    """Start of every ``unit`` of broker time that has messages, in order: one value for each reaches the driver."""
    starts = log.select(F.date_trunc(unit, "log_time").alias("start")).distinct().orderBy("start")
    return [row["start"] for row in starts.collect()]


def _store_segments(log: DataFrame, folder: str, unit: str) -> None:
    """Store the log by segment in one pass, so that a delivery has no messages to read or write."""
    marked = log.withColumn("segment", F.unix_seconds(F.date_trunc(unit, "log_time")))
    marked.hint("rebalance", "segment").write.partitionBy("segment").parquet(f"{folder}/segments")


def _deliver_segment(spark: SparkSession, folder: str, start: datetime) -> None:
    """Move the files of a stored segment to where the stream looks for new ones.

    They all lie in one folder, since listing many takes a Spark job in every micro-batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    segment = int(start.timestamp())
    stored = path(f"{folder}/segments/segment={segment}")
    files = stored.getFileSystem(spark._jsc.hadoopConfiguration())
    for file in files.listStatus(stored):
        target = path(f"{folder}/arrived/{segment}-{file.getPath().getName()}")
        if not files.rename(file.getPath(), target):
            raise OSError(f"could not move {file.getPath()} to {target}")


def replay(
    log: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
    output_mode: str = "append",
    unit: str = "day",
    before: Callable[[datetime], None] | None = None,
    state_partitions: int | None = None,
) -> int:
    """Run ``log`` through ``transform`` and ``handler`` in one uninterrupted stream.

    Segments are ``unit``s of ``log_time``. ``before`` is called with the start of each one
    just before its messages arrive. ``folder`` must be new; it takes the segments and the
    checkpoint. A run that fails is started again with another folder. The state is kept in
    ``state_partitions`` parts, by default as many as the session's shuffles have; every
    segment saves each of them. Returns the number of segments.
    """
    spark: SparkSession = log.sparkSession
    starts = segment_starts(log, unit)
    waiting = iter(starts)

    def deliver() -> None:
        start = next(waiting, None)
        if start is None:
            return
        if before:
            before(start)
        _deliver_segment(spark, folder, start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        deliver()

    if not starts:
        return 0
    _store_segments(log, folder, unit)
    arrived = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/arrived")
    arrived.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(arrived)
    deliver()
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(f"{folder}/arrived")
    writer = (
        transform(stream)
        .writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or usual))  # a stream keeps the setting it starts with
    try:
        query = writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return len(starts)
