"""JDBC reads, writes and cursor capture against an in-process Derby database, the
schema conformer, and the continuous two-query pipeline."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from ledgerlake.operators import events as ev
from ledgerlake.operators.conform import MissingColumn, conform_to
from ledgerlake.plans import capture, inputs
from ledgerlake.schemas import SOURCE_TABLES, USERS_SCHEMA
from ledgerlake.sources import jdbc
from ledgerlake.sources.kafka import kafka_log_columns, offsets_json
from ledgerlake.streaming.pipeline import start_event_pipeline

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def derby(spark, sf0001):
    """An in-memory database (inside this process) holding the operational tables."""
    url = f"jdbc:derby:memory:ops{uuid.uuid4().hex[:8]};create=true"
    for table in list(SOURCE_TABLES) + ["users"]:
        df = inputs.source_table(spark, sf0001, table) if table != "users" else inputs.users(spark, sf0001)
        jdbc.write_jdbc(df, url, table, mode="overwrite", properties=DERBY)
    return url


def test_users_over_jdbc(spark, sf0001, derby):
    users = jdbc.read_users_jdbc(spark, derby, properties=DERBY)
    assert users.schema == USERS_SCHEMA
    expected = inputs.users(spark, sf0001)
    assert sorted(map(tuple, users.collect())) == sorted(map(tuple, expected.collect()))


def test_jdbc_capture_equals_file_capture(spark, sf0001, derby, scratch):
    from_db = capture.capture_changes_jdbc(spark, derby, f"{scratch}/t1", f"{scratch}/c1", properties=DERBY, partitions=3)
    from_files = capture.capture_changes(spark, sf0001, f"{scratch}/t2", f"{scratch}/c2")
    assert sorted(map(tuple, from_db.collect())) == sorted(map(tuple, from_files.collect()))
    again = capture.capture_changes_jdbc(spark, derby, f"{scratch}/t1", f"{scratch}/c1", properties=DERBY)
    assert again.count() == 0


def test_cursor_predicate_reaches_the_database(spark, derby):
    rows = jdbc.read_above_cursor(spark, derby, "financial_order", "financial_id", 50, DERBY, partitions=2)
    assert "PushedFilters: [*IsNotNull(financial_id), *GreaterThan(financial_id,50)]" in plan_text(rows, "Physical Plan")
    assert rows.agg(F.min("financial_id")).first()[0] == 51


def test_conform_fills_defaults_and_rejects_missing(spark):
    df = spark.createDataFrame([(1, None)], "user_id bigint, city string")
    target = USERS_SCHEMA
    out = conform_to(df, target, {"city": "", "device_type": "", "signup_date": "1970-01-01"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in target.fields]
    assert out.first().asDict() == {"user_id": 1, "signup_date": date(1970, 1, 1), "city": "", "device_type": ""}
    with pytest.raises(MissingColumn):
        conform_to(df, target, {"city": ""})


def test_pipeline_runs_both_queries(spark, sf0001, scratch):
    log_dir = f"{scratch}/log"
    spark.read.parquet(f"{sf0001}/event_log.parquet").write.parquet(log_dir)
    queries = start_event_pipeline(spark, log_dir, inputs.users(spark, sf0001), f"{scratch}/run", trigger="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    raw = spark.read.parquet(f"{scratch}/run/raw_user_events")
    assert raw.count() == inputs.raw_rows(spark, sf0001).count()
    assert spark.read.parquet(f"{scratch}/run/revenue_rollup_hourly").count() > 0


def test_kafka_records_map_to_log_columns(spark):
    assert offsets_json("user_events", "earliest") == "earliest"
    assert offsets_json("user_events", {0: 5, 2: 9}) == '{"user_events": {"0": 5, "2": 9}}'
    # Records shaped like the Kafka source's (binary key and value), made up for the test.
    payload = '{"event_time": "2025-10-01 10:00:00", "user_id": 1, "session_id": "s1", "event_type": "purchase"}'
    records = spark.createDataFrame(
        [(bytearray(b"1"), bytearray(payload.encode()), "user_events", 0, 7, date(2025, 10, 1))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp date",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    log = kafka_log_columns(records)
    assert log.columns == ["msg_key", "payload", "topic", "log_partition", "log_offset", "log_time"]
    row = ev.valid_events(ev.decode_events(log)).first()
    assert row["event_hash"] == "a764b6e4c69ab2bdb1ff07e03078a565333ff980" and row["log_offset"] == 7
