"""Decoding of event messages: strict JSON, exact time text, JSON types, fingerprints,
and the law that accepted and rejected messages cover each message once."""

from __future__ import annotations

import hashlib

from helpers import event_payload, log_frame, plan_text
from ledgerlake.operators import events as ev

GOOD = event_payload(
    event_time="2025-10-01 10:00:00",
    user_id=1,
    session_id="s1",
    event_type="purchase",
    channel="web",
    premium_amount=100,
)

# Messages made up for the test, one per decoding rule.
CASES = [
    (0, 0, GOOD, None),
    (0, 1, GOOD.replace('"', "'"), "not_object"),  # single-quoted
    (0, 2, GOOD[:40], "not_object"),  # truncated
    (0, 3, "[" + GOOD + "]", "not_object"),  # array root
    (0, 4, "", "not_object"),
    (0, 5, None, "not_object"),
    (0, 6, GOOD.replace("2025-10-01", "2025-02-30"), "bad_time"),  # no such day
    (0, 7, GOOD.replace("2025-10-01", "2025-13-01"), "bad_time"),  # month 13
    (0, 8, GOOD.replace("10:00:00", "10:00"), "bad_time"),  # wrong form
    (0, 9, event_payload(user_id=1, session_id="s1", event_type="click", channel="web", premium_amount=0), "bad_time"),
    (0, 10, GOOD.replace('"user_id": 1', '"user_id": "1"'), "bad_type"),  # number as text
    (0, 11, GOOD.replace('"premium_amount": 100', '"premium_amount": 100.5'), "bad_type"),
    (0, 12, GOOD.replace('"channel": "web"', '"channel": 7'), "bad_type"),
    (1, 0, GOOD.replace('"channel": "web"', '"channel": null'), None),  # JSON null is NULL
    (1, 1, GOOD.replace(', "channel": "web"', ""), None),  # missing key is NULL
    (1, 2, GOOD.replace("}", ', "extra": [1, 2]}'), None),  # extra keys are ignored
    (1, 3, GOOD.replace(", ", ",\n  "), None),  # spans several lines
    (1, 4, GOOD.replace('"event_type": "purchase"', '"event_type": " Purchase"'), None),  # kept as sent
    (1, 5, GOOD.replace('"event_time": "2025-10-01 10:00:00"', '"event_time": 20251001'), "bad_time"),
    (1, 6, GOOD.replace("10:00:00", "10:00:00\\n"), "bad_time"),  # a line end after the time
    (1, 7, "\t\r\n " + GOOD, None),  # blanks before the object
]


def decoded_rows(spark):
    log = log_frame(spark, [(p, o, "2025-10-01 10:00:05", payload) for p, o, payload, _ in CASES])
    return {(r["log_partition"], r["log_offset"]): r for r in ev.decode_events(log).collect()}


def test_reasons_follow_the_rules(spark):
    rows = decoded_rows(spark)
    for part, off, _payload, reason in CASES:
        assert rows[(part, off)]["reason"] == reason, (part, off)


def test_valid_and_rejected_cover_each_message_once(spark):
    log = log_frame(spark, [(p, o, "2025-10-01 10:00:05", payload) for p, o, payload, _ in CASES])
    decoded = ev.decode_events(log)
    valid = {(r[0], r[1]) for r in ev.valid_events(decoded).select("log_partition", "log_offset").collect()}
    rejected = {(r[0], r[1]) for r in ev.rejected_events(decoded).select("log_partition", "log_offset").collect()}
    assert not valid & rejected
    assert valid | rejected == {(p, o) for p, o, _, _ in CASES}


def test_fingerprint_example_and_null_parts(spark):
    rows = decoded_rows(spark)
    assert rows[(0, 0)]["event_hash"] == "a764b6e4c69ab2bdb1ff07e03078a565333ff980"
    # A missing channel does not change the fingerprint; values are kept as sent.
    assert rows[(1, 1)]["event_hash"] == rows[(0, 0)]["event_hash"]
    assert rows[(1, 1)]["channel"] is None
    assert rows[(1, 4)]["event_type"] == " Purchase"
    expected = hashlib.sha1("2025-10-01 10:00:00|1|s1| Purchase".encode()).hexdigest()
    assert rows[(1, 4)]["event_hash"] == expected


def test_null_user_is_skipped_in_fingerprint(spark):
    payload = event_payload(event_time="2025-10-01 10:00:00", user_id=None, session_id="s1", event_type="click")
    row = ev.decode_events(log_frame(spark, [(0, 0, "2025-10-01 10:00:00", payload)])).first()
    assert row["reason"] is None and row["user_id"] is None
    assert row["event_hash"] == hashlib.sha1(b"2025-10-01 10:00:00|s1|click").hexdigest()


def test_plan_parses_each_payload_once(spark):
    log = log_frame(spark, [(0, 0, "2025-10-01 10:00:05", GOOD)])
    purchases = ev.valid_events(ev.decode_events(log)).where("event_type = 'purchase'")
    assert plan_text(purchases).count("parseJson") == 1
    # All values are read as text in one more pass, not cast one by one.
    assert plan_text(purchases).count("from_json") == 1
