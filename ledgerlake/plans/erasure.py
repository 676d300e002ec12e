"""Erasure of users from the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import events as ev
from ledgerlake.operators import warehouse
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.layout import monthly_writer, raw_events_writer
from ledgerlake.plans.warehouse import RAW, WIDE
from ledgerlake.schemas import RAW_EVENT_KEY
from ledgerlake.streaming.ingest import STORED_RAW_COLUMNS


def _current(rows: DataFrame, name: str) -> DataFrame:
    """What readers see of a table: its older versions must not come back when newer ones go."""
    return ev.latest_raw_events(rows).select(*STORED_RAW_COLUMNS) if name == RAW else rows.drop("month")


def _write(rows: DataFrame, name: str, path: str) -> None:
    if name == RAW:
        raw_events_writer(rows).parquet(path)
    elif name == WIDE:
        monthly_writer(rows, RAW_EVENT_KEY).parquet(path)
    else:
        rows.write.parquet(path)


def erase_users(spark: SparkSession, root: str, user_ids: DataFrame) -> DataFrame:
    """Take the users out of every table published at ``root`` that has a ``user_id``.

    All tables are rewritten without them and published together; rows without a user stay.
    Former data that this run wrote is removed at once. Data of earlier runs is no longer
    read, and ``warehouse.replaced`` names its folders for whoever may delete them.
    Returns the rows that readers saw of each table before and after."""
    ids = user_ids.select("user_id").where("user_id is not null").distinct()
    new, counts = warehouse.Generation(spark, root), []
    for name, path in sorted(warehouse.published(spark, root).items()):
        stored = warehouse.read_months(spark, path)
        if "user_id" not in stored.columns:
            continue
        before = _current(stored, name)
        after = new.add(name, lambda to, rows=before, name=name: _write(join_dimension(rows, ids, "user_id", "left_anti").select(*rows.columns), name, to))
        counts.append((name, before.count(), after.count()))
    new.publish()
    warehouse.remove_own_replaced(spark, root)
    found = [
        spark.range(1).select(
            F.lit(name).alias("table_name"),
            F.lit(before).cast("bigint").alias("rows_before"),
            F.lit(before - after).cast("bigint").alias("rows_erased"),
            F.lit(after).cast("bigint").alias("rows_after"),
        )
        for name, before, after in counts
    ]
    return reduce(DataFrame.unionByName, found)
