"""Data-quality jobs: the default suite, each check family on its own, log volume,
lag and shape, and the check-result history (trend and retention)."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlake.plans import inputs
from ledgerlake.quality import log_checks
from ledgerlake.quality.checks import Check, Measure, Positive, Tables, Verdict
from ledgerlake.quality.schema_hash import schema_sha256
from ledgerlake.quality.suite import (
    SCHEMA_CHECKS,
    append_history,
    default_suite,
    equality_checks,
    freshness_checks,
    judge_all,
    results,
    schema_checks,
    shape_check,
    topic_size_check,
    volume_checks,
    write_json_lines,
)
from ledgerlake.schemas import EVENT_FIELDS, EVENTS_TOPIC, RAW_EVENT_COLUMNS, SOURCE_TABLES, change_topic
from ledgerlake.session import run_dir

LOG = logging.getLogger(__name__)

RECENT_DEFAULT = 20
OFFSETS_FOR_TIME_DEFAULT = "2025-10-01 00:00:00"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _as_datetime(value: datetime | str | None) -> datetime:
    if value is None:
        return _now()
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


@inputs.shared
def all_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the events log and the change log."""
    return inputs.event_log(spark, folder, None).unionByName(inputs.change_log(spark, folder))


@inputs.shared
def topic_log(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The log holding ``topic``: the events log or the change log."""
    if topic == EVENTS_TOPIC:
        return inputs.event_log(spark, folder, topic)
    return all_logs(spark, folder).where(F.col("topic") == F.lit(topic))


@inputs.shared
def raw_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw events table (its eleven stored columns)."""
    return inputs.raw_rows(spark, folder).withColumn("ingested_at", F.current_timestamp()).select(
        *RAW_EVENT_COLUMNS
    )


def check_tables(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str | None = None,
    instead: Mapping[str, DataFrame] | None = None,
) -> Tables:
    """The tables that checks name, each built when a check first needs it, and measured once per job."""
    builders = {
        "users": lambda: inputs.users(spark, folder),
        "financial_order": lambda: inputs.source_table(spark, folder, "financial_order"),
        "financial_order_mirror": lambda: inputs.mirror_latest(spark, folder, "financial_order"),
        "financial_order_changes": lambda: inputs.change_log(spark, folder, change_topic("financial_order")),
        "raw_user_events": lambda: raw_table_rows(spark, folder),
        "latest_events": lambda: inputs.latest_events(spark, folder),
        "latest_purchases": lambda: inputs.latest_purchases(spark, folder),
        "purchase_enriched_denorm": lambda: inputs.wide_purchases(spark, folder),
        "committed_offsets": lambda: inputs.source_table_raw(spark, folder, "committed_offsets"),
    }
    topics = [EVENTS_TOPIC, *map(change_topic, SOURCE_TABLES)]
    builders |= {f"log:{t}": lambda t=t: topic_log(spark, folder, t) for t in topics}
    return Tables(builders, _as_datetime(as_of), inputs.measured(spark, folder), instead)


def _judge(spark: SparkSession, folder: str, checks: list[Check], as_of=None) -> list[tuple[Check, Verdict]]:
    return [(check, verdict) for check, verdict, _ in judge_all(checks, check_tables(spark, folder, as_of))]


@inputs.shared
def dq_suite(
    spark: SparkSession,
    folder: str,
    as_of: datetime | str | None = None,
    expected_hashes: Mapping[str, str] | None = None,
    history: str | None = None,
    json_lines: str | None = None,
    instead: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the default suite of fifteen checks, one result row each. A check that cannot
    be judged, also for want of a table, becomes an 'error' row and the rest still run.
    Results go to a JSON-lines file and are appended to a month-partitioned history.

    ``instead`` names tables to check in place of the folder's, such as a new payments table
    before it is put there; nothing else is derived from them."""
    base = run_dir(spark, "dq-suite")
    tables = check_tables(spark, folder, as_of, instead)
    found = results(spark, judge_all(default_suite(expected_hashes), tables), tables)
    # The results stand even if recording them fails; the failure is logged.
    for record, target in ((write_json_lines, json_lines or f"{base}/json"), (append_history, history or f"{base}/history")):
        try:
            record(found, target)
        except Exception:
            LOG.warning("could not record check results to %s", target, exc_info=True)
    return found


def _rows(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


EQUALITY_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("severity", StringType()),
        StructField("value_a", LongType()),
        StructField("value_b", LongType()),
        StructField("value", DoubleType()),
        StructField("status", StringType()),
    ]
)


@inputs.shared
def dq_equality(spark: SparkSession, folder: str, tolerance: int = 0) -> DataFrame:
    """Paired scalars across layers: payment totals and counts (source against
    mirror), raw purchases against the wide table."""
    rows = [
        (c.name, c.severity, v.facts.get("value_a"), v.facts.get("value_b"), v.value, v.status)
        for c, v in _judge(spark, folder, equality_checks(tolerance))
    ]
    return _rows(spark, EQUALITY_SCHEMA, rows)


THRESHOLD_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("value", DoubleType()),
        StructField("min_bound", DoubleType()),
        StructField("max_bound", DoubleType()),
        StructField("status", StringType()),
    ]
)


@inputs.shared
def dq_threshold(
    spark: SparkSession,
    folder: str,
    raw_bounds: tuple[float | None, float | None] = (15000, 30000),
    denorm_bounds: tuple[float | None, float | None] = (4000, 6000),
) -> DataFrame:
    """Row volumes of the latest raw events and of the wide table within bounds."""
    rows = [
        (c.name, v.value, v.facts.get("min_bound"), v.facts.get("max_bound"), v.status)
        for c, v in _judge(spark, folder, volume_checks(raw_bounds, denorm_bounds))
    ]
    return _rows(spark, THRESHOLD_SCHEMA, rows)


NONZERO_DEFAULTS = {
    "raw_purchase_premium": Measure("latest_purchases", "sum(premium_amount)"),
    "source_payment_premium": Measure("financial_order", "sum(premium_amount)"),
    "source_payment_count": Measure("financial_order", "count(*)"),
}
NAMED_VALUE_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("value", DoubleType()),
        StructField("status", StringType()),
    ]
)


@inputs.shared
def dq_nonzero(spark: SparkSession, folder: str, measures: Mapping[str, Measure] | None = None) -> DataFrame:
    """Named scalar measures that must be strictly positive."""
    checks = [Positive(name=name, measure=measure) for name, measure in (measures or NONZERO_DEFAULTS).items()]
    return _rows(spark, NAMED_VALUE_SCHEMA, [(c.name, v.value, v.status) for c, v in _judge(spark, folder, checks)])


@inputs.shared
def dq_freshness(spark: SparkSession, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """Seconds since each layer last received a version; fails past 300 s or when
    there is no data at all."""
    found = _judge(spark, folder, freshness_checks(), as_of)
    return _rows(spark, NAMED_VALUE_SCHEMA, [(c.name, v.value, v.status) for c, v in found])


DRIFT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("sha256", StringType()),
        StructField("expected", StringType()),
        StructField("status", StringType()),
        StructField("value", DoubleType()),
    ]
)


@inputs.shared
def dq_schema_drift(spark: SparkSession, folder: str, expected: Mapping[str, str] | None = None) -> DataFrame:
    """Schema fingerprints of the watched tables against the expected ones; no
    baseline warns, any difference fails."""
    rows = [
        (c.name, v.facts.get("sha256"), v.facts.get("expected"), v.status, None)
        for c, v in _judge(spark, folder, schema_checks(expected))
    ]
    return _rows(spark, DRIFT_SCHEMA, rows)


@inputs.shared
def dq_schema_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Current schema fingerprints, to adopt as the expected baseline."""
    tables = check_tables(spark, folder)
    rows = [(name, schema_sha256(tables[table].schema, list(key))) for name, (table, key) in SCHEMA_CHECKS.items()]
    return spark.createDataFrame(rows, "check_name string, sha256 string")


TOPIC_SIZE_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("topic", StringType()),
        StructField("partitions", IntegerType()),
        StructField("value", LongType()),
        StructField("status", StringType()),
    ]
)


@inputs.shared
def dq_topic_size(spark: SparkSession, folder: str, topics: Iterable[str] = (EVENTS_TOPIC,)) -> DataFrame:
    """Each topic's volume: sum over partitions of the largest offset + 1."""
    rows = [
        (c.name, c.topic, v.facts.get("partitions"), None if v.value is None else int(v.value), v.status)
        for c, v in _judge(spark, folder, [topic_size_check(t) for t in topics])
    ]
    return _rows(spark, TOPIC_SIZE_SCHEMA, rows)


@inputs.shared
def dq_lag(spark: SparkSession, folder: str, max_lag: int | None = None) -> DataFrame:
    """Each consumer group's total lag per topic from its newest commits."""
    commits = inputs.source_table_raw(spark, folder, "committed_offsets")
    return log_checks.lag_by_group(all_logs(spark, folder), commits, max_lag)


@inputs.shared
def consumer_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Every partition's end offset, newest commit and lag for each consumer group."""
    commits = inputs.source_table_raw(spark, folder, "committed_offsets")
    return log_checks.lag_by_partition(all_logs(spark, folder), commits)


SHAPE_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("checked", LongType()),
        StructField("value", LongType()),
        StructField("status", StringType()),
    ]
)


@inputs.shared
def dq_message_shape(
    spark: SparkSession,
    folder: str,
    topic: str = EVENTS_TOPIC,
    required: Iterable[str] = tuple(EVENT_FIELDS),
    forbid_extra: bool = True,
    sample_size: int | None = None,
) -> DataFrame:
    """Messages of a topic that are not JSON objects with exactly the required keys."""
    check = shape_check(topic, required, forbid_extra, sample_size)
    rows = [
        (c.name, v.facts.get("checked"), None if v.value is None else int(v.value), v.status)
        for c, v in _judge(spark, folder, [check])
    ]
    return _rows(spark, SHAPE_SCHEMA, rows)


@inputs.shared
def recent_messages(spark: SparkSession, folder: str, topic: str = EVENTS_TOPIC, n: int = RECENT_DEFAULT) -> DataFrame:
    """The newest ``n`` messages of a topic, ranked, payload unchanged."""
    return log_checks.newest_messages(topic_log(spark, folder, topic), topic, n)


@inputs.shared
def log_offsets_for_time(
    spark: SparkSession, folder: str, topic: str = EVENTS_TOPIC, at: datetime | str = OFFSETS_FOR_TIME_DEFAULT
) -> DataFrame:
    """Per partition of a topic, the first offset at or after broker time ``at``."""
    from ledgerlake.sources.log import offsets_for_time

    return offsets_for_time(topic_log(spark, folder, topic), at)


def check_trend(history: DataFrame) -> DataFrame:
    """Per check and UTC day: runs, counts per status and the day's latest status
    (ties on ts resolved to the worst of error, fail, warn, pass)."""
    severity_rank = (
        F.when(F.col("status") == "error", 4)
        .when(F.col("status") == "fail", 3)
        .when(F.col("status") == "warn", 2)
        .when(F.col("status") == "pass", 1)
        .otherwise(0)
    )
    day = F.to_date("ts")
    per = history.groupBy("check_name", day.alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "pass").alias("pass_count"),
        F.count_if(F.col("status") == "warn").alias("warn_count"),
        F.count_if(F.col("status") == "fail").alias("fail_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        F.max(F.struct(F.col("ts"), severity_rank.alias("rank"), F.col("status"))).alias("_last"),
    )
    return per.select(
        "check_name", "day", "runs", "pass_count", "warn_count", "fail_count", "error_count",
        F.col("_last.status").alias("latest_status"),
    )


@inputs.shared
def mirror_freshness(
    spark: SparkSession, folder: str, as_of: datetime | str | None = None, limit_seconds: int = 300
) -> DataFrame:
    """Seconds since each of the five mirrors last received a version (newest broker
    time on its change topic), failing past ``limit_seconds`` or with no data."""
    when = _as_datetime(as_of)
    topics = {change_topic(t): t for t in SOURCE_TABLES}
    newest = (
        inputs.change_log(spark, folder)
        .where(F.col("topic").isin(list(topics)))
        .groupBy("topic")
        .agg(F.max("log_time").alias("newest_version_time"))
    )
    names = spark.createDataFrame(list(topics.items()), "topic string, table_name string")
    # Five rows on each side.
    joined = names.join(newest, "topic", "left")
    age = F.floor((F.lit(int(when.timestamp() * 1_000_000)) - F.unix_micros("newest_version_time")) / 1_000_000)
    return joined.select(
        "table_name",
        "newest_version_time",
        age.cast("double").alias("value"),
        F.when(age <= limit_seconds, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
