"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on. Times are UTC throughout; adaptive
# execution re-plans joins from measured sizes and splits skewed shuffle partitions, those of
# a busy user well before they fill a task's memory. It also sizes the tasks of what is kept
# in memory, such as a decoded micro-batch, which would else run as one task per shuffle partition.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC clock, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint directory. Jobs
    never fall back to a machine-local folder: on a cluster every executor must see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "no shared storage folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of parquet tables (``name.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"
