"""Dense 1-based numbering in a global order, without a single-task window.

Rows are range-partitioned by the order (Spark samples boundaries, so even a hot day
or product is split evenly when the order keys are unique) and sorted within each
partition. ``monotonically_increasing_id`` then carries the partition index in its
upper 31 bits and the row's position in the partition in its lower 33 bits (the
documented layout). One small aggregate gives each partition's row count per group;
a running sum over those counts, at most (partitions x groups) rows, turns positions
into dense ids. The numbered rows are checkpointed once so both uses read the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def dense_number(
    df: DataFrame,
    order: list[str],
    name: str,
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3... in ``order`` (ascending, unique per row), restarting
    for each value of ``group`` when given."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ([group] if group else []) + order
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_part", F.shiftright(mid, _POSITION_BITS)).withColumn(
        "_pos", mid.bitwiseAND(F.lit(_POSITION_MASK))
    )
    numbered = numbered.checkpoint(eager=True)
    grp = [group] if group else []
    counts = numbered.groupBy("_part", *grp).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    # Rows before this (partition, group) in the global order, within the same group.
    before = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    # At most (partitions x groups) rows, bounded by configuration, not by the data.
    numbered = numbered.join(F.broadcast(offsets.drop("_rows")), ["_part", *grp])
    value = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, value.cast("bigint")).drop("_part", "_pos", "_first", "_offset")
