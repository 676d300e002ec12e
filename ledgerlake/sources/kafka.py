"""The keyed log on Kafka: the same columns as the parquet log, from the Kafka source.

These need the Spark Kafka connector on the classpath. Offsets and broker times per
partition are passed as Kafka's JSON maps; everything downstream is unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Records a micro-batch takes per core of the cluster, unless the caller sets a limit.
RECORDS_PER_CORE = 50_000


def kafka_log_columns(df: DataFrame) -> DataFrame:
    """Kafka records as the log's columns (key and value as text)."""
    return df.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
    )


def offsets_json(topic: str, offsets: Mapping[int, int] | str) -> str:
    """A per-partition offset (or broker time in ms) map as Kafka's JSON, or a word
    ('earliest'/'latest') unchanged."""
    if isinstance(offsets, str):
        return offsets
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def read_kafka_log(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: Mapping[int, int] | str = "earliest",
    ending: Mapping[int, int] | str = "latest",
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A batch read of an offset range of ``topic`` (end offsets exclusive), split into
    at least ``min_partitions`` tasks (default: the cluster's parallelism) so a topic
    with few partitions still decodes on every core, without a shuffle."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets_json(topic, starting))
        .option("endingOffsets", offsets_json(topic, ending))
        .option("minPartitions", int(min_partitions or spark.sparkContext.defaultParallelism))
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_log_columns(reader.load())


def stream_kafka_log(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: Mapping[int, int] | str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A stream of ``topic`` from ``starting``, at most ``max_offsets_per_trigger``
    records per micro-batch (by default in proportion to the cluster's cores), each batch split into at least ``min_partitions`` tasks;
    offsets lost to retention are skipped, not fatal."""
    cores = spark.sparkContext.defaultParallelism
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets_json(topic, starting))
        .option("maxOffsetsPerTrigger", int(max_offsets_per_trigger or RECORDS_PER_CORE * cores))
        .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
        .option("minPartitions", int(min_partitions or cores))
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_log_columns(reader.load())


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``msg_key``/``payload`` rows to ``topic``; Kafka picks the partition from
    the key, so one user's events share a partition."""
    messages.select(F.col("msg_key").alias("key"), F.col("payload").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()
