"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(log: DataFrame) -> DataFrame:
    """Deal the messages of a log (or of a micro-batch) evenly to tasks before decoding.

    Adaptive execution sets the number of tasks by the bytes to be dealt, at least one per
    core where there is enough to do. So what a task decodes and sorts stays the same size
    as the log grows, however few files or row groups hold it and however well they compress."""
    return log.hint("rebalance")
