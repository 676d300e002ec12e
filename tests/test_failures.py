"""Jobs that must stop, or leave what was there, rather than change data silently."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ledgerlake.plans import capture, seed
from ledgerlake.sources import select_offset_range


def test_seeding_again_replaces_the_whole_set(spark, sf0001, scratch):
    first = seed.seed_tables(spark, sf0001, scratch)
    second = seed.seed_tables(spark, sf0001, scratch)
    assert first != second == seed.seeded_folder(spark, scratch)
    rows = [sorted(map(tuple, spark.read.parquet(f"{f}/financial_order.parquet").collect())) for f in (first, second)]
    assert rows[0] == rows[1] != []


def test_a_failed_seeding_leaves_the_previous_set(spark, sf0001, scratch):
    first = seed.seed_tables(spark, sf0001, scratch)
    with pytest.raises(PySparkException):
        seed.seed_tables(spark, f"{scratch}/no-such-tables", scratch)
    assert seed.seeded_folder(spark, scratch) == first


@pytest.mark.parametrize(("user", "premium"), [("u7", "5"), ("7", "12x0")])
def test_publishing_stops_at_a_bad_number(spark, scratch, user, premium):
    # An events file made up for the test.
    with open(f"{scratch}/events.csv", "w") as file:
        file.write("event_time,user_id,session_id,event_type,channel,premium_amount\n")
        file.write(f"2025-10-01 10:00:00,{user},s,purchase,web,{premium}\n")
    with pytest.raises(PySparkException, match="not a whole number"):
        capture.publish_events_csv(spark, f"{scratch}/events.csv").collect()


def test_capture_stops_when_its_cursor_cannot_be_read(spark, scratch):
    assert capture.saved_cursors(spark, f"{scratch}/none") == {}
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        capture.saved_cursors(spark, f"{scratch}/broken.parquet")


def test_latest_as_start_and_earliest_as_end_are_empty(spark):
    log = spark.createDataFrame([(0, 0), (0, 1), (1, 0)], "log_partition int, log_offset bigint")
    assert select_offset_range(log, "latest").count() == select_offset_range(log, ends="earliest").count() == 0
    assert select_offset_range(log, {0: "latest", 1: 0}).count() == 1
    assert select_offset_range(log).count() == 3
