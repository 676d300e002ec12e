"""A stored log replayed as a stream in arrival order, on purchases made up for the test."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from helpers import  log_frame
from ledgerlake.streaming import replay
from test_streaming import purchase, users


def arrivals(spark, days):
    """(time of purchase, premium) by day of arrival; each message is a partition and so a file of its own."""
    rows = [
        (i % 2, 10 * day + i, f"2025-10-{day:02} 0{i}:00:00", purchase(f"2025-10-01 {time}:00", premium))
        for day, buys in days.items()
        for i, (time, premium) in enumerate(buys)
    ]
    return log_frame(spark, rows[::-1]).repartition(len(rows))


def test_each_trigger_takes_one_segment(spark, scratch):
    log = arrivals(spark, {d: [("10:05", d)] * (d % 3 + 1) for d in (2, 3, 4, 7)})
    seen, called = [], []

    def handle(batch, _):
        seen.append([(r["day"], r["n"]) for r in batch.groupBy(F.dayofmonth("log_time").alias("day")).agg(F.count("*").alias("n")).collect()])

    days = replay.replay(log, scratch, lambda stream: stream, handle, before=lambda start: called.append(start.day))
    assert seen == [[(2, 3)], [(3, 1)], [(4, 2)], [(7, 2)]]
    assert (days, called) == (4, [2, 3, 4, 7])


def test_segments_are_moved_into_one_folder(spark, scratch):
    log = arrivals(spark, {2: [("10:05", 1)], 3: [("10:06", 2)]})
    replay.replay(log, scratch, lambda stream: stream, lambda batch, _: None)
    files = list(Path(scratch).glob("[as]*/**/*.parquet"))
    assert len(files) == 2 and {f.parent for f in files} == {Path(scratch, "arrived")}
