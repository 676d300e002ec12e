"""Laws of the batch jobs on the smallest tables: backfills, dense ids, order seeding,
compaction, change capture, the users load and events publishing."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import events as ev
from ledgerlake.operators import monthly, tables
from ledgerlake.operators.dense_ids import dense_number
from ledgerlake.operators.seed import ANNUAL_LIMITS, PLAN_TIERS, VEHICLE_MODELS, seed_payments, seed_product_orders
from ledgerlake.plans import capture, inputs, storage
from ledgerlake.schemas import RAW_EVENT_COLUMNS, RAW_EVENT_KEY


def _latest_keys(spark, path):
    latest = ev.latest_raw_events(spark.read.parquet(path))
    return sorted(map(tuple, latest.select(*RAW_EVENT_COLUMNS[:-1]).collect()))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_numbers_match_brute_force(spark, partitions):
    rows = [(i % 5, (i * 7919) % 101, f"k{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "grp int, t int, k string")
    got = dense_number(df, ["t", "k"], "n", group="grp", partitions=partitions).collect()
    seen = {}
    for grp, t, k in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        seen.setdefault(grp, 0)
        seen[grp] += 1
        assert {(r["grp"], r["t"], r["k"]): r["n"] for r in got}[(grp, t, k)] == seen[grp]
    total = dense_number(df, ["t", "k"], "n", partitions=partitions)
    assert sorted(r["n"] for r in total.collect()) == list(range(1, 301))


def test_seed_is_reproducible_and_consistent(spark, sf0001):
    purchases = inputs.latest_purchases(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(map(tuple, seed_payments(purchases).drop("created_at", "_order_created_at").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    seeded = seed_payments(purchases)
    b = sorted(map(tuple, seeded.drop("created_at", "_order_created_at").collect()))
    assert a == b
    rows = seeded.collect()
    assert sorted(r["financial_id"] for r in rows) == list(range(1, len(rows) + 1))
    for product in {r["product_type"] for r in rows}:
        ids = sorted(r["order_id"] for r in rows if r["product_type"] == product)
        assert ids == list(range(1, len(ids) + 1))
    for r in rows:
        assert r["final_amount"] == r["premium_amount"] + r["tax_amount"] - r["discount_amount"]
        assert r["tax_amount"] == r["premium_amount"] * 9 // 100
        assert 0 <= r["discount_amount"] * 100 <= r["premium_amount"] * 15
        assert (r["installments_count"] in (3, 6, 12)) == (r["payment_method"] == "installments")
    body = seed_product_orders(seeded, "body").collect()
    assert all(r["vehicle_model"] in VEHICLE_MODELS[r["vehicle_make"]] for r in body)
    medical = seed_product_orders(seeded, "medical").collect()
    assert all(ANNUAL_LIMITS[PLAN_TIERS.index(r["plan_tier"])] == r["annual_limit"] for r in medical)


def _latest_rows(raw):
    return sorted(map(tuple, ev.latest_raw_events(raw).select(*RAW_EVENT_COLUMNS[:-1]).collect()))


def test_compaction_keeps_the_latest_view(spark, sf0001):
    path = storage.raw_table(spark, sf0001)
    before = _latest_rows(monthly.read_months(spark, path))
    rewritten = storage.compact_raw_events(spark, path)
    after_once = monthly.read_months(spark, path)
    assert after_once.groupBy(*RAW_EVENT_KEY).count().where("count > 1").count() == 0
    assert sorted(map(tuple, after_once.select(*RAW_EVENT_COLUMNS[:-1]).collect())) == before
    assert rewritten and storage.compact_raw_events(spark, path) == []


def test_user_history_numbers_one_users_events(spark, sf0001):
    raw = monthly.read_months(spark, storage.raw_table(spark, sf0001))
    user = storage.busiest_user(raw)
    history = storage.user_history(raw, user).orderBy("seq").collect()
    expected = ev.latest_raw_events(raw).where(F.col("user_id") == user).orderBy("event_time", "event_hash").collect()
    assert [r["seq"] for r in history] == list(range(1, len(expected) + 1))
    assert [r["event_hash"] for r in history] == [r["event_hash"] for r in expected]


def test_capture_law(spark, sf0001, scratch):
    topics, cursors = f"{scratch}/topics", f"{scratch}/cursors"
    first = capture.capture_changes(spark, sf0001, topics, cursors)
    assert first.count() == sum(inputs.source_table(spark, sf0001, t).count() for t in capture.SOURCE_TABLES)
    again = capture.capture_changes(spark, sf0001, topics, cursors)
    assert again.count() == 0
    partial = capture.capture_changes(spark, sf0001, f"{scratch}/t2", f"{scratch}/c2", {t: 10 for t in capture.SOURCE_TABLES})
    assert partial.where("cursor_value <= 10").count() == 0


def test_published_events_decode_back(spark, sf0001, scratch):
    latest = inputs.latest_events(spark, sf0001)
    csv = f"{scratch}/events_csv"
    latest.select(F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"), "user_id", "session_id",
                  "event_type", "channel", "premium_amount").write.option("header", "true").csv(csv)
    published = capture.publish_events_csv(spark, csv)
    offsets = published.groupBy("log_partition").agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi"),
                                                     F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in offsets)
    as_log = published.select("msg_key", "payload", F.lit("user_events").alias("topic"), "log_partition",
                              "log_offset", F.current_timestamp().alias("log_time"))
    decoded = ev.valid_events(ev.decode_events(as_log))
    assert decoded.count() == latest.count()
    assert sorted(r[0] for r in decoded.select("event_hash").collect()) == sorted(
        r[0] for r in latest.select("event_hash").collect()
    )


def test_users_load_fails_on_a_bad_date_and_keeps_the_table(spark, sf0001, scratch):
    root = f"{scratch}/users"
    # Users files made up for the test: a good one, then one with an impossible date.
    good = f"{scratch}/good.csv"
    os.makedirs(good)
    with open(f"{good}/part.csv", "w", encoding="utf-8") as fh:
        fh.write('user_id,signup_date,city,device_type\n1,2024-01-31,"  Tehran ",ios\n2,2024-02-01,"Qom",android\n')
    loaded = capture.load_users_csv(spark, good, root)
    assert sorted(map(tuple, loaded.select("user_id", "city").collect())) == [(1, "  Tehran "), (2, "Qom")]
    bad = f"{scratch}/bad.csv"
    os.makedirs(bad)
    with open(f"{bad}/part.csv", "w", encoding="utf-8") as fh:
        fh.write('user_id,signup_date,city,device_type\n3,2024-02-30,"Qom",ios\n')
    with pytest.raises(Exception):
        capture.load_users_csv(spark, bad, root)
    assert tables.read_current(spark, root).count() == 2
