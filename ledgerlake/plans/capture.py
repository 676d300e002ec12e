"""Moving rows between the operational store, files and the log.

* Change capture: new rows of each operational table, by a rising id cursor, become
  JSON messages on one change topic per table; the cursor is saved after the write.
* Users load: a users CSV replaces the user dimension; a bad id or date aborts it and
  the previous table stays current.
* Events publish: an events CSV becomes keyed log messages, ordered by event time
  within each of a fixed number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerlake.operators import tables
from ledgerlake.operators.dense_ids import dense_number
from ledgerlake.operators.versioning import latest_per_key
from ledgerlake.plans import inputs
from ledgerlake.schemas import EVENT_FIELDS, SOURCE_TABLES, USERS_SCHEMA, change_topic, table_columns
from ledgerlake.session import prepare, run_dir
from ledgerlake.sources.jdbc import read_above_cursor

CURSOR_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("cursor", LongType()),
        StructField("saved_at", TimestampType()),
    ]
)


def saved_cursors(spark: SparkSession, cursor_path: str) -> dict[str, int]:
    """Newest saved cursor per table (one row per table reaches the driver)."""
    saved = tables.read_if_stored(spark, cursor_path)
    if saved is None:
        return {}
    latest = latest_per_key(saved, ["source_table"], [F.col("saved_at").desc()])
    return {r["source_table"]: int(r["cursor"]) for r in latest.collect()}


def change_messages(rows: DataFrame, table: str) -> DataFrame:
    """Source rows as change messages: topic, cursor value and the whole row as JSON,
    times as epoch milliseconds and integers as JSON numbers."""
    cols = table_columns(table)
    fields = [
        (F.unix_millis(F.col(c)) if kind == "epoch_ms" else F.col(c)).alias(c) for c, kind in cols.items()
    ]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(
        F.lit(change_topic(table)).alias("topic"),
        F.col(SOURCE_TABLES[table]).cast("bigint").alias("cursor_value"),
        payload.alias("payload"),
    )


RowsAbove = Callable[[str, str, int], DataFrame]


def capture_from(
    spark: SparkSession,
    rows_above: RowsAbove,
    topics_root: str,
    cursor_path: str,
    cursors: Mapping[str, int] | None = None,
) -> DataFrame:
    """Capture rows above each table's cursor (given, else saved, else 0), append them
    to that table's change topic under ``topics_root`` and then save the new cursor.

    ``rows_above(table, cursor_column, last)`` returns the table's rows whose cursor
    exceeds ``last``; readers push that predicate to the source, so only new rows are
    read. Rows inserted later with a smaller id are never captured. Returns this run's
    messages."""
    prepare(spark)
    saved = saved_cursors(spark, cursor_path)
    run_stamp = datetime.now(timezone.utc)
    written = []
    for table, cursor_col in SOURCE_TABLES.items():
        last = (cursors or {}).get(table, saved.get(table, 0))
        source = rows_above(table, cursor_col, last)
        messages = change_messages(source, table).withColumn("captured_at", F.lit(run_stamp).cast("timestamp"))
        if messages.isEmpty():
            continue
        topic_path = f"{topics_root.rstrip('/')}/{change_topic(table)}"
        messages.write.mode("append").parquet(topic_path)
        # Saved only after the messages are durably written.
        new_cursor = (
            spark.read.parquet(topic_path)
            .where(F.col("captured_at") == F.lit(run_stamp).cast("timestamp"))
            .agg(F.max("cursor_value"))
            .first()[0]
        )
        spark.createDataFrame(
            [(table, int(new_cursor), datetime.now(timezone.utc))], CURSOR_SCHEMA
        ).write.mode("append").parquet(cursor_path)
        written.append(topic_path)
    if not written:
        return spark.createDataFrame([], "topic string, cursor_value bigint, payload string")
    stored = reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in written])
    return stored.where(F.col("captured_at") == F.lit(run_stamp).cast("timestamp")).select(
        "topic", "cursor_value", "payload"
    )


@inputs.shared
def capture_changes(
    spark: SparkSession,
    folder: str,
    topics_root: str,
    cursor_path: str,
    cursors: Mapping[str, int] | None = None,
) -> DataFrame:
    """Change capture from the operational tables stored as parquet in ``folder``."""

    def rows_above(table: str, cursor_col: str, last: int) -> DataFrame:
        return inputs.source_table(spark, folder, table).where(F.col(cursor_col) > F.lit(last))

    return capture_from(spark, rows_above, topics_root, cursor_path, cursors)


def capture_changes_jdbc(
    spark: SparkSession,
    url: str,
    topics_root: str,
    cursor_path: str,
    cursors: Mapping[str, int] | None = None,
    properties: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Change capture from the operational database over JDBC; the database filters by
    cursor and, with ``partitions``, the new rows are fetched in parallel ranges."""

    def rows_above(table: str, cursor_col: str, last: int) -> DataFrame:
        return read_above_cursor(spark, url, table, cursor_col, last, properties, partitions)

    return capture_from(spark, rows_above, topics_root, cursor_path, cursors)


@inputs.shared
def cdc_capture_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Capture every operational row from a zero cursor into fresh change topics."""
    base = run_dir(spark, "cdc-capture")
    return capture_changes(spark, folder, f"{base}/topics", f"{base}/_cursors")


# The users file has no NULLs: an empty field is the empty string (and an empty id or
# date is a bad line). Only this marker, which no field holds, would read as NULL.
NULL_MARKER = "\u0000"


def load_users_csv(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Load a users CSV (header ``user_id,signup_date,city,device_type``, dates as
    yyyy-MM-dd, text quoted) with its declared schema and make it the user dimension.

    The read fails on the first line whose id is not an integer or whose date is not a
    real date, before anything is published, so the previous table stays current.
    Values are kept exactly as in the file."""
    prepare(spark)
    rows = (
        spark.read.schema(USERS_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .csv(csv_path)
    )
    tables.publish(rows, root)
    return tables.read_current(spark, root)


# Log partitions the events topic is published to.
EVENT_PARTITIONS = 3
# Read as text, so an empty field stays the empty string; numbers are cast after.
EVENTS_CSV_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])


def _whole_number(column: str) -> F.Column:
    """The column's text as a number; text that is none ends the job."""
    bad = F.raise_error(F.concat(F.lit(f"{column} is not a whole number: "), F.col(column)))
    return F.coalesce(F.col(column).try_cast("bigint"), bad.cast("bigint"))


def publish_events_csv(spark: SparkSession, csv_path: str, partitions: int = EVENT_PARTITIONS) -> DataFrame:
    """Turn an events CSV into keyed log messages.

    The key is the user id in decimal; the partition is a fixed hash of the key, so a
    user's events share a partition. Offsets count from 0 per partition in event-time
    order, ties in file order. The payload is a JSON object with exactly the six event
    keys, a blank premium sent as 0. A user id or premium that is no whole number aborts
    the job, as publishing it altered would change the data. Offsets are numbered range-partitioned, so no
    partition of the log is gathered into one task."""
    prepare(spark)
    rows = (
        spark.read.schema(EVENTS_CSV_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .csv(csv_path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_line", F.monotonically_increasing_id())
        .withColumn("user_id", F.when(F.col("user_id") != "", _whole_number("user_id")))
        .withColumn("premium_amount", F.when(F.col("premium_amount") == "", F.lit(0)).otherwise(_whole_number("premium_amount")))
    )
    key = F.col("user_id").cast("string")
    payload = F.to_json(
        F.struct(
            *[
                (F.coalesce(F.col(c), F.lit(0).cast("bigint")) if c == "premium_amount" else F.col(c)).alias(c)
                for c in EVENT_FIELDS
            ]
        ),
        {"ignoreNullFields": "false"},
    )
    keyed = rows.select(
        key.alias("msg_key"),
        payload.alias("payload"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("log_partition"),
        "event_time",
        "_file",
        "_line",
    )
    numbered = dense_number(keyed, ["event_time", "_file", "_line"], "_seq", group="log_partition")
    return numbered.select(
        "msg_key", "payload", "log_partition", (F.col("_seq") - 1).alias("log_offset")
    )
