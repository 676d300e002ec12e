"""The default suite of fifteen checks, and running and recording a suite.

The checks name these tables, which the caller supplies:

* ``financial_order``           source payments
* ``financial_order_mirror``    current payment mirror
* ``latest_events``             newest version of each raw event
* ``latest_purchases``          the purchases among them
* ``raw_user_events``           the raw events table as stored
* ``purchase_enriched_denorm``  the wide purchase table
* ``users``                     the user dimension
* ``financial_order_changes``   messages of the payment change topic (all versions)
* ``log:<topic>``               messages of a topic
* ``committed_offsets``         consumer commits
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import month_number
from ledgerlake.quality.checks import Check, Equal, Fresh, Measure, MessageKeys, SameSchema, Tables, TopicLag, Verdict, Within
from ledgerlake.quality.schema_hash import BOOTSTRAP
from ledgerlake.schemas import EVENT_FIELDS, EVENTS_TOPIC

LOG = logging.getLogger(__name__)

RESULTS = """check_name string, check_type string, severity string, status string, value double, expected string,
    message string, duration_ms double, ts timestamp"""

# Freshness and volume limits of the default suite.
FRESHNESS_LIMIT_SECONDS = 300
RAW_EVENTS_BOUNDS = (15000, 30000)
DENORM_BOUNDS = (4000, 6000)

# Schema checks: check name -> (table, key columns).
SCHEMA_CHECKS = {
    "mysql_users_schema_sha": ("users", ("user_id",)),
    "mysql_financial_order_schema_sha": ("financial_order", ("financial_id",)),
    "ch_raw_user_events_schema_sha": ("raw_user_events", ("event_time", "event_hash")),
    "ch_purchase_enriched_denorm_schema_sha": ("purchase_enriched_denorm", ("event_time", "event_hash")),
}

Bounds = tuple[float | None, float | None]


def equality_checks(tolerance: int = 0) -> list[Check]:
    """Payments in the source and the mirror, purchases in the raw events and the wide table."""
    payments, purchases = ("financial_order", "financial_order_mirror"), ("latest_purchases", "purchase_enriched_denorm")
    return [
        Equal(
            name=name, severity=severity, left=Measure(a, what), right=Measure(b, what), tolerance=tolerance
        )
        for name, severity, (a, b), what in (
            ("premium_reconciliation_mysql_ch_financial", "critical", payments, "sum(premium_amount)"),
            ("premium_reconciliation_raw_vs_denorm", "critical", purchases, "sum(premium_amount)"),
            ("purchase_count_raw_vs_denorm", "warning", purchases, "count(*)"),
            ("mysql_vs_ch_financial_count", "warning", payments, "count(*)"),
        )
    ]


def freshness_checks(seconds: int = FRESHNESS_LIMIT_SECONDS) -> list[Check]:
    """Seconds since the newest version reached each layer; the wide table is fed by both logs."""
    events, payments = (
        Measure(t, "unix_micros(max(log_time))") for t in (f"log:{EVENTS_TOPIC}", "financial_order_changes")
    )
    fed_by = {
        "raw_user_events": (events,),
        "financial_order_mirror": (payments,),
        "purchase_enriched_denorm": (events, payments),
    }
    return [
        Fresh(name=f"{table}_freshness_seconds", severity="warning", newest=newest, seconds=seconds)
        for table, newest in fed_by.items()
    ]


def volume_checks(raw: Bounds = RAW_EVENTS_BOUNDS, denorm: Bounds = DENORM_BOUNDS) -> list[Check]:
    """Row counts of the latest raw events and of the wide table."""
    return [
        Within(name=name, measure=Measure(table, "count(*)"), least=least, most=most)
        for name, table, (least, most) in (
            ("raw_user_events_count_reasonable", "latest_events", raw),
            ("denorm_count_reasonable", "purchase_enriched_denorm", denorm),
        )
    ]


def topic_size_check(topic: str = EVENTS_TOPIC) -> Check:
    return TopicLag(name="kafka_user_events_topic_size" if topic == EVENTS_TOPIC else f"topic_size_{topic}", topic=topic)


def schema_checks(expected: Mapping[str, str] | None = None) -> list[Check]:
    return [
        SameSchema(name=name, severity="critical", table=table, key=key, expected=(expected or {}).get(name, BOOTSTRAP))
        for name, (table, key) in SCHEMA_CHECKS.items()
    ]


def shape_check(
    topic: str = EVENTS_TOPIC,
    required: Iterable[str] = tuple(EVENT_FIELDS),
    forbid_extra: bool = True,
    sample_size: int | None = None,
) -> Check:
    return MessageKeys(
        name="kafka_user_events_payload_shape" if topic == EVENTS_TOPIC else f"payload_shape_{topic}",
        severity="warning",
        topic=topic,
        required=tuple(required),
        forbid_extra=forbid_extra,
        newest=sample_size,
    )


def default_suite(expected_hashes: Mapping[str, str] | None = None) -> list[Check]:
    """The fifteen shipped checks."""
    return [
        *equality_checks(),
        *freshness_checks(),
        topic_size_check(),
        *schema_checks(expected_hashes),
        *volume_checks(),
        shape_check(),
    ]


def judge_all(checks: Iterable[Check], tables: Tables) -> list[tuple[Check, Verdict, float]]:
    """Each check's verdict and how many milliseconds it took; one that raises is an error."""
    checks = list(checks)
    tables.expect(m for c in checks for m in c.measures)
    found = []
    for check in checks:
        began = time.perf_counter()
        try:
            verdict = check.judge(tables)
        except Exception as failure:
            LOG.warning("check %s could not be judged", check.name, exc_info=failure)
            verdict = Verdict("error", message=f"{type(failure).__name__}: {failure}")
        found.append((check, verdict, 1000 * (time.perf_counter() - began)))
    return found


def results(spark: SparkSession, found: Iterable[tuple[Check, Verdict, float]], tables: Tables) -> DataFrame:
    """Verdicts as rows of the check-result table."""
    rows = [
        (c.name, c.kind or getattr(c, "declared", None), c.severity, v.status, v.value, c.rule, v.message, took, tables.as_of)
        for c, v, took in found
    ]
    return spark.createDataFrame(rows, RESULTS)


def append_history(found: DataFrame, path: str) -> None:
    """Append results to the history table, laid out by month of ``ts``."""
    found.withColumn("month", month_number(F.col("ts"))).write.mode("append").partitionBy("month").parquet(path)


def write_json_lines(found: DataFrame, path: str) -> None:
    """Write results as JSON lines (one object per check)."""
    found.select(F.to_json(F.struct("*")).alias("value")).coalesce(1).write.mode("append").text(path)
