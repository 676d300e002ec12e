"""Run the event pipeline continuously: raw ingest and the hourly rollup as two
queries on a processing-time trigger, each resuming from its own checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.streaming import ingest, rollup

TRIGGER = "10 seconds"


def start_event_pipeline(
    spark: SparkSession,
    log_path: str,
    users: DataFrame,
    root: str,
    trigger: str = TRIGGER,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start both queries under ``root`` and return them; ``wait_for_any`` blocks until
    one stops (and raises its error)."""
    root = root.rstrip("/")
    raw = ingest.start_raw_ingest(
        spark, log_path, users, f"{root}/raw_user_events", f"{root}/event_rejects",
        f"{root}/_checkpoints/raw_user_events", available_now=False,
        max_files_per_trigger=max_files_per_trigger, processing_time=trigger,
    )
    agg = rollup.start_stream_rollup(
        spark, log_path, users, f"{root}/revenue_rollup_hourly", f"{root}/_checkpoints/revenue_rollup_hourly",
        available_now=False, max_files_per_trigger=max_files_per_trigger, processing_time=trigger,
    )
    return [raw, agg]


def wait_for_any(spark: SparkSession, timeout_seconds: float | None = None) -> bool:
    """Block until any active query of the session terminates (or the timeout)."""
    return spark.streams.awaitAnyTermination(timeout_seconds)
