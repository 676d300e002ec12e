"""Latest view and rollups over small logs with resends, corrections and unknown users."""

from __future__ import annotations

from helpers import event_payload, log_frame
from ledgerlake.operators import events as ev
from ledgerlake.schemas import USERS_SCHEMA


def _event(t, user, session, kind, channel, premium):
    return event_payload(
        event_time=t, user_id=user, session_id=session, event_type=kind, channel=channel, premium_amount=premium
    )


# A small log made up for the test: copies, a corrected premium, an unknown user.
LOG = [
    (0, 0, "2025-10-01 10:00:01", _event("2025-10-01 10:00:00", 1, "s1", "purchase", "web", 100)),
    (0, 1, "2025-10-01 10:05:00", _event("2025-10-01 10:00:00", 1, "s1", "purchase", "web", 100)),
    (1, 0, "2025-10-01 12:00:00", _event("2025-10-01 10:00:00", 1, "s1", "purchase", "web", 150)),
    (1, 1, "2025-10-01 10:30:00", _event("2025-10-01 10:20:00", 2, "s2", "purchase", None, 40)),
    (2, 0, "2025-10-01 11:00:00", _event("2025-10-01 10:40:00", 99, "s9", "purchase", "app", 7)),
    (2, 1, "2025-10-01 11:00:01", _event("2025-10-01 10:41:00", 99, "s9", "Purchase", "app", 8)),
    (2, 2, "2025-10-01 11:00:02", _event("2025-10-01 10:42:00", 1, "s1", "click", "web", 0)),
]


def users(spark):
    from datetime import date

    return spark.createDataFrame(
        [(1, date(2024, 1, 1), "Shiraz", "ios"), (2, date(2024, 2, 1), " Tabriz", "android")], USERS_SCHEMA
    )


def test_latest_keeps_newest_by_log_position(spark):
    raw = ev.raw_event_rows(log_frame(spark, LOG), users(spark))
    latest = {r["event_hash"]: r for r in ev.latest_raw_events(raw).collect()}
    assert len(latest) == 5
    corrected = [r for r in latest.values() if r["user_id"] == 1 and r["event_type"] == "purchase"]
    assert [r["premium_amount"] for r in corrected] == [150]
    unknown = [r for r in latest.values() if r["user_id"] == 99]
    assert {r["city"] for r in unknown} == {""}
    assert {str(r["signup_date"]) for r in unknown} == {"1970-01-01"}


def test_latest_is_unchanged_by_replaying_any_part(spark):
    log = log_frame(spark, LOG)
    raw = ev.raw_event_rows(log, users(spark))
    replay = ev.raw_event_rows(log.where("log_partition <> 1"), users(spark))
    once = sorted(map(tuple, ev.latest_raw_events(raw).collect()))
    twice = sorted(map(tuple, ev.latest_raw_events(raw.unionByName(replay).unionByName(raw)).collect()))
    assert once == twice
