"""Table upkeep and layout jobs: compaction of the raw table and the mirrors, the
point-lookup layout for user history, the product-ordered copy of the wide table,
the analyst role's views and retention of check results."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import events as ev
from ledgerlake.operators import monthly
from ledgerlake.operators.dense_ids import dense_number
from ledgerlake.operators.layout import product_ordered_writer
from ledgerlake.operators.mirrors import change_order_desc, mirror_key
from ledgerlake.operators.versioning import latest_per_key
from ledgerlake.operators.rollup import ROLLUP_COLUMNS, revenue_rollup
from ledgerlake.plans import inputs
from ledgerlake.schemas import ANALYST_HIDDEN_COLUMNS, RAW_EVENT_COLUMNS, RAW_EVENT_KEY, SOURCE_TABLES
from ledgerlake.session import run_dir, table_path
from ledgerlake.streaming import ingest
from ledgerlake.streaming import mirrors as mirror_stream

COMPACTED_RAW_COLUMNS = [
    "month",
    "event_time",
    "event_hash",
    "user_id",
    "session_id",
    "event_type",
    "channel",
    "premium_amount",
    "city",
    "device_type",
    "signup_date",
    "version_time",
]


def compact_raw_events(spark: SparkSession, path: str) -> list[int]:
    """Rewrite only the months of the raw table that hold superseded rows, keeping the
    newest version per event sorted by key. Ingest and backfills may go on appending to
    the table meanwhile. Returns those months."""
    raw = monthly.read_months(spark, path)
    months = monthly.months_with_repeats(raw, RAW_EVENT_KEY)
    if months:
        latest = ev.latest_raw_events(raw.where(F.col("month").isin(months))).drop("version_time")
        monthly.replace_months(latest, raw, path, months, RAW_EVENT_KEY)
    return months


@inputs.shared
def raw_table(spark: SparkSession, folder: str) -> str:
    """Stream the whole events log into a raw table and return its path."""
    base = run_dir(spark, "raw-table")
    ingest.start_raw_ingest(
        spark,
        table_path(folder, "event_log"),
        inputs.users(spark, folder),
        raw_path=f"{base}/raw_user_events",
        rejects_path=f"{base}/event_rejects",
        checkpoint=f"{base}/_checkpoints/raw_user_events",
    )
    return f"{base}/raw_user_events"


@inputs.shared
def raw_events_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw events table that ingest wrote and return it with its month."""
    path = raw_table(spark, folder)
    compact_raw_events(spark, path)
    compacted = monthly.read_months(spark, path)
    return compacted.withColumn("version_time", F.col("log_time")).select(*COMPACTED_RAW_COLUMNS)


def compact_mirror(spark: SparkSession, root: str, table: str, broken_limit: int | None = None) -> bool:
    """Leave only the newest version per key in the mirror that the stream writes and readers
    use. The stream may go on meanwhile. False if there was nothing to drop.

    Where readers set a ``broken_limit``, pass it: versions held back behind a stop then stay."""
    path = mirror_stream.mirror_path(root, table)
    versions, held = monthly.read_months(spark, path), None
    seen = versions
    if broken_limit is not None:
        seen, held = mirror_stream.split_versions(spark, root, table, broken_limit)
    if seen.groupBy(*mirror_key(table)).count().where("count > 1").isEmpty():
        return False
    latest = latest_per_key(seen, mirror_key(table), change_order_desc())
    monthly.replace_all(latest if held is None else latest.unionByName(held), versions, path)
    return True


@inputs.shared
def mirror_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all five mirrors written by the mirror stream; returns the payment mirror."""
    root = run_dir(spark, "mirrors")
    mirror_stream.start_mirrors(
        spark, table_path(folder, "change_log"), root, checkpoint=f"{root}/_checkpoints/mirrors", broken_limit=None
    )
    for table in SOURCE_TABLES:
        compact_mirror(spark, root, table)
    return mirror_stream.read_mirror(spark, root, "financial_order")


def user_history(raw: DataFrame, user_id: int) -> DataFrame:
    """One user's latest events numbered in (event_time, event_hash) order.

    The user filter is applied before the latest-per-key step (a key's versions share
    its user), so it reaches the scan: row-group statistics and the user_id bloom
    filter skip everything else. Numbering is range-partitioned, so even the busiest
    account is not gathered into one task."""
    mine = raw.where(F.col("user_id") == F.lit(user_id))
    latest = ev.latest_raw_events(mine)
    numbered = dense_number(latest, ["event_time", "event_hash"], "seq")
    return numbered.select(
        F.col("seq").cast("int").alias("seq"),
        "event_time",
        "event_hash",
        "session_id",
        "event_type",
        "channel",
        "premium_amount",
    )


def busiest_user(raw: DataFrame) -> int | None:
    """The user id with the most stored events (a partial aggregate, then the top one)."""
    row = (
        raw.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("user_id"))
        .first()
    )
    return None if row is None else int(row["user_id"])


@inputs.shared
def user_event_history(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    """Look up one user's events from the raw table (stored with a user_id bloom filter).
    Without ``user_id`` the busiest account is used."""
    raw = monthly.read_months(spark, raw_table(spark, folder))
    if user_id is None:
        user_id = busiest_user(raw)
    return user_history(raw, user_id)


PRODUCT_SLICE_COLUMNS = [
    "event_time",
    "event_hash",
    "order_id",
    "financial_id",
    "insurer",
    "premium_amount",
    "final_amount",
    "payment_status",
]


def write_product_copy(wide: DataFrame, path: str) -> None:
    """Second copy of the wide table, by product_type and sorted by event_time."""
    product_ordered_writer(wide).parquet(path)


def product_slice(copy: DataFrame, product_type: str, start, end) -> DataFrame:
    """One product's purchases in [start, end): the product filter prunes partitions,
    the time filter skips row groups of the time-sorted files."""
    return copy.where(
        (F.col("product_type") == F.lit(product_type))
        & (F.col("event_time") >= F.lit(start).cast("timestamp"))
        & (F.col("event_time") < F.lit(end).cast("timestamp"))
    ).select(*PRODUCT_SLICE_COLUMNS)


@inputs.shared
def product_time_slice(
    spark: SparkSession,
    folder: str,
    product_type: str = "third",
    start: str = "2025-10-01 00:00:00",
    end: str = "2025-11-01 00:00:00",
) -> DataFrame:
    """One product's purchases in a time range, read from the product-ordered copy."""
    path = f"{run_dir(spark, 'product-copy')}/purchase_enriched_by_product"
    write_product_copy(inputs.wide_purchases(spark, folder), path)
    return product_slice(spark.read.parquet(path), product_type, start, end)


ANALYST_VIEWS = {
    "raw_user_events": "analyst_raw_user_events",
    "revenue_rollup_hourly": "analyst_revenue_rollup_hourly",
    "purchase_enriched_denorm": "analyst_purchase_enriched_denorm",
}


def analyst_wide(wide: DataFrame) -> DataFrame:
    """The wide table as analysts see it: without the payment detail columns."""
    return wide.drop(*ANALYST_HIDDEN_COLUMNS)


def publish_analyst_views(raw: DataFrame, rollup: DataFrame, wide: DataFrame) -> dict[str, DataFrame]:
    """Register the analyst role's three views (raw events and rollup unchanged, the
    wide table without payment details). This shapes data; it does not enforce access."""
    views = {
        ANALYST_VIEWS["raw_user_events"]: raw,
        ANALYST_VIEWS["revenue_rollup_hourly"]: rollup,
        ANALYST_VIEWS["purchase_enriched_denorm"]: analyst_wide(wide),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


@inputs.shared
def analyst_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analyst views and return the wide-table one."""
    raw = monthly.read_months(spark, raw_table(spark, folder)).select(*RAW_EVENT_COLUMNS)
    rollup = revenue_rollup(ev.purchases(inputs.raw_rows(spark, folder)), "hour").select(*ROLLUP_COLUMNS)
    views = publish_analyst_views(raw, rollup, inputs.wide_purchases(spark, folder))
    return views[ANALYST_VIEWS["purchase_enriched_denorm"]]


def expire_history(spark: SparkSession, path: str, as_of: datetime, days: int = 30) -> DataFrame:
    """Expire check results older than ``days`` from the history that the suite appends to.

    Months wholly older are left out from now on, the month that holds the boundary is
    rewritten if it has expired rows, and newer ones are untouched. Returns the rows kept."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    boundary = as_of - timedelta(days=days)
    month = boundary.year * 100 + boundary.month
    history = monthly.read_months(spark, path)
    files = monthly.files_by_month(history)
    if older := [f for m, names in files.items() if m < month for f in names]:
        monthly.replace_files(history, path, older, None, _write_months)
    last = history.where(F.col("month") == month)
    if not last.where(F.col("ts") <= F.lit(boundary)).isEmpty():
        kept = last.where(F.col("ts") > F.lit(boundary))
        monthly.replace_files(history, path, files[month], kept, _write_months)
    return monthly.read_months(spark, path).drop("month")


def _write_months(rows: DataFrame, folder: str) -> None:
    rows.write.partitionBy("month").parquet(folder)
