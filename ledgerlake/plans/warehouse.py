"""Rebuild of all stored tables from the logs, after a loss or a change of the code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import month_number
from ledgerlake.operators import denorm, warehouse
from ledgerlake.operators import events as ev
from ledgerlake.operators.layout import monthly_writer, raw_events_writer
from ledgerlake.operators.mirrors import latest_mirror
from ledgerlake.operators.rollup import revenue_rollup
from ledgerlake.plans import inputs
from ledgerlake.schemas import PRODUCTS, RAW_EVENT_KEY, SOURCE_TABLES
from ledgerlake.session import run_dir
from ledgerlake.streaming.ingest import STORED_RAW_COLUMNS
from ledgerlake.streaming.rollup import ROLLUP_KEY

RAW, ROLLUP, WIDE = "raw_user_events", "revenue_rollup_hourly", "purchase_enriched_denorm"


def mirror_name(table: str) -> str:
    return f"{table}_mirror"


@inputs.shared
def rebuild(spark: SparkSession, folder: str, root: str) -> None:
    """Write the eight tables and publish them together at ``root``.

    Each log is decoded once for what is stored first; the rollup and the wide table are
    then built from the stored raw events and mirrors, not from the logs."""
    new = warehouse.Generation(spark, root)
    latest = ev.latest_raw_events(inputs.raw_rows(spark, folder)).withColumn("ingested_at", F.current_timestamp())
    raw = new.add(RAW, lambda path: raw_events_writer(latest.select(*STORED_RAW_COLUMNS)).parquet(path))
    purchases = ev.purchases(raw)
    rollup = revenue_rollup(purchases, "hour")
    new.add(ROLLUP, lambda path: monthly_writer(rollup, ROLLUP_KEY, "window_start").parquet(path))
    mirrors = {}
    for table in SOURCE_TABLES:
        current = latest_mirror(inputs.mirror_versions(spark, folder, table), table)
        mirrors[table] = new.add(mirror_name(table), current.write.parquet)
    products = denorm.product_orders({p: mirrors[f"{p}_order"] for p in PRODUCTS})
    wide = denorm.wide_rows(purchases, mirrors["financial_order"], products)
    new.add(WIDE, lambda path: monthly_writer(wide, RAW_EVENT_KEY).parquet(path))
    new.publish()


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and purchase premium of each published table and month.

    In the raw events only purchases have a premium; product mirrors have none at all."""
    tables = warehouse.published(spark, root)

    def totals(name: str) -> DataFrame:
        rows = warehouse.read_months(spark, tables[name])
        time, premium = "event_time", F.lit(None).cast("bigint")
        if name == RAW:
            premium = F.when(ev.is_purchase(), F.col("premium_amount")).otherwise(0)
        elif name == ROLLUP:
            time, premium = "window_start", F.col("total_premium")
        elif "premium_amount" in rows.columns:
            premium = F.col("premium_amount")
        return (
            rows.groupBy(month_number(F.col(time)).alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(premium).alias("total_premium"))
            .select(F.lit(name).alias("table_name"), F.col("month").cast("int").alias("month"), "row_count", "total_premium")
        )

    return reduce(DataFrame.unionByName, map(totals, sorted(tables)))


def warehouse_rebuild(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild all stored tables at ``root`` (a new folder by default) and sum up each month."""
    root = root or run_dir(spark, "warehouse")
    rebuild(spark, folder, root)
    return monthly_totals(spark, root)
