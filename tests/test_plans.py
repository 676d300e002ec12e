"""The physical plans are the ones meant for scale: filters and columns reach the scan,
the user dimension is broadcast, duplicates are cut before the shuffle, and no Python
runs in the event path."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import plan_text
from ledgerlake.operators import events as ev
from ledgerlake.operators import joins, monthly
from ledgerlake.operators.partitioning import spread
from ledgerlake.plans import reports, storage
from ledgerlake.session import prepare


def test_user_lookup_reaches_the_scan(spark, sf0001):
    raw = monthly.read_months(spark, storage.raw_table(spark, sf0001))
    mine = raw.where(F.col("user_id") == 42)
    plan = plan_text(mine, "Physical Plan")
    assert plan.count("EqualTo(user_id,42)") == plan.count("Scan parquet") > 0
    assert storage.user_history(raw, 42).count() == ev.latest_raw_events(mine).count()


def test_city_key_runs_once_per_city_not_per_event(spark, sf001):
    plan = plan_text(reports.city_revenue_normalized(spark, sf001), "Physical Plan")
    # The only Python step reads the user dimension's cities.
    assert plan.count("EvalPython") == 1
    assert "users.parquet" in plan


def test_long_text_keeps_a_short_table_from_being_broadcast(spark):
    few = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("session_id"))
    assert joins.fits_broadcast(few)
    spark.conf.set("ledgerlake.broadcast.maxBytes", "5000")
    try:
        assert not joins.fits_broadcast(few)
        assert joins.fits_broadcast(few.select("id"))
    finally:
        spark.conf.unset("ledgerlake.broadcast.maxBytes")


def test_tasks_that_decode_stay_small_as_the_log_grows(spark):
    def largest(messages):
        log = spark.range(0, messages, 1, 16).selectExpr("0 AS log_partition", "id AS log_offset", "sha2(string(id), 512) AS payload")
        tasks = spread(log).groupBy(F.spark_partition_id()).agg(F.count("payload").alias("messages"), F.max("payload"))
        return tasks.agg(F.max("messages")).first()[0]

    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "200KB")
    try:
        assert largest(80_000) < 2 * largest(20_000)
    finally:
        spark.conf.set(size, usual)


def test_a_busy_user_does_not_fill_one_task(spark):
    # Made-up events of many users, most of them of one, with text that does not compress.
    prepare(spark)
    busy = F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id"))
    facts = spark.range(0, 1_500_000, 1, 8).select(busy.alias("user_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    dimension = spark.range(2_000_000).select(F.col("id").alias("user_id"), F.lit("Varan").alias("city"))
    joined = joins.join_dimension(facts, dimension, "user_id", broadcast=False)
    tasks = joined.select(F.spark_partition_id().alias("task"), "user_id", "text", "city").groupBy("task")
    found = tasks.agg(F.count_if(F.col("user_id") == 0).alias("busy"), F.max("text"), F.max("city")).collect()
    sizes = [r["busy"] for r in found]
    assert sum(sizes) == 1_200_000
    assert max(sizes) < 800_000
