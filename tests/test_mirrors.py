"""Change messages to mirrors and the wide purchase table, with made-up rows."""

from __future__ import annotations

import json
from datetime import date

import pytest
from helpers import log_frame, utc

from ledgerlake.operators import denorm, mirrors
from ledgerlake.operators import events as ev
from ledgerlake.schemas import PRODUCTS, USERS_SCHEMA, wide_columns

T0 = 1759312800000  # 2025-10-01 10:00:00 UTC in epoch milliseconds


def payment(fid, oid, product, user, session, event_ms, premium, status="paid"):
    return json.dumps(
        dict(
            financial_id=fid, order_id=oid, product_type=product, user_id=user, session_id=session,
            event_time=event_ms, premium_amount=premium, discount_amount=0, tax_amount=premium * 9 // 100,
            final_amount=premium + premium * 9 // 100, payment_method="card", payment_status=status,
            installments_count=1, created_at=event_ms + 999,
        )
    )


def order(product, oid, user, session, event_ms, insurer, **attrs):
    return json.dumps(
        dict(order_id=oid, user_id=user, session_id=session, event_time=event_ms, **attrs, insurer=insurer,
             created_at=event_ms + 5000)
    )


THIRD = dict(vehicle_type="sedan", vehicle_usage="personal", no_claim_discount_pct=10, coverage_amount=500000000)
BODY = dict(vehicle_make="Kaito", vehicle_model="Optix", vehicle_year=2010, coverage_amount=800000000,
            has_natural_disaster_cover=1)


def test_change_decoding_reasons_and_times(spark):
    good = payment(1, 1, "third", 1, "s1", T0 + 999, 100)
    # Messages made up for the test: good, truncated, missing column, wrong type.
    msgs = [
        (0, 0, "2025-10-01 10:00:01", good),
        (0, 1, "2025-10-01 10:00:02", good[:30]),
        (0, 2, "2025-10-01 10:00:03", good.replace('"payment_method": "card", ', "")),
        (0, 3, "2025-10-01 10:00:04", good.replace('"installments_count": 1', '"installments_count": "1"')),
        (0, 4, "2025-10-01 10:00:05", good.replace('"payment_method": "card"', '"payment_method": null')),
    ]
    decoded = mirrors.decode_changes(log_frame(spark, msgs, "ops.financial_order"), "financial_order")
    reasons = {r["log_offset"]: r["reason"] for r in decoded.collect()}
    assert reasons == {0: None, 1: "not_object", 2: "missing_field", 3: "bad_type", 4: "missing_field"}
    row = mirrors.accepted_changes(decoded, "financial_order").first()
    assert row["event_time"] == utc("2025-10-01 10:00:00").replace(tzinfo=None)
    assert row["created_at"] == utc("2025-10-01 10:00:01").replace(tzinfo=None)


def test_newest_payment_per_order_wins(spark):
    msgs = [
        (0, 0, "2025-10-01 10:00:01", payment(1, 7, "third", 1, "s1", T0, 100, "failed")),
        (0, 1, "2025-10-01 10:00:02", payment(2, 7, "third", 1, "s1", T0, 100, "paid")),
        (0, 2, "2025-10-01 10:00:03", payment(2, 7, "third", 1, "s1", T0, 100, "paid")),  # redelivered
        (0, 3, "2025-10-01 10:00:04", payment(3, 7, "body", 1, "s1", T0, 50, "paid")),
    ]
    versions = mirrors.accepted_changes(
        mirrors.decode_changes(log_frame(spark, msgs, "ops.financial_order"), "financial_order"), "financial_order"
    )
    latest = {(r["order_id"], r["product_type"]): r["financial_id"] for r in mirrors.latest_mirror(versions, "financial_order").collect()}
    assert latest == {(7, "third"): 2, (7, "body"): 3}


def test_broken_limit_per_block(spark):
    rejects = spark.createDataFrame(
        [("ops.third_order", 0, o, "x", "not_object") for o in (1, 5, 1500)],
        "topic string, log_partition int, log_offset bigint, payload string, reason string",
    )
    assert mirrors.broken_blocks(rejects, 1).count() == 1
    mirrors.enforce_broken_limit(rejects, 2)
    try:
        mirrors.enforce_broken_limit(rejects, 1)
        raise AssertionError("expected the limit to fail")
    except mirrors.BrokenMessageLimitExceeded:
        pass


def _purchases(spark, rows):
    users = spark.createDataFrame([(1, date(2024, 1, 1), "Shiraz", "ios")], USERS_SCHEMA)
    msgs = [
        (0, i, "2025-10-01 10:00:00",
         json.dumps(dict(event_time=t, user_id=u, session_id=s, event_type="purchase", channel="web", premium_amount=p)))
        for i, (t, u, s, p) in enumerate(rows)
    ]
    return ev.purchases(ev.latest_raw_events(ev.raw_event_rows(log_frame(spark, msgs), users)))


def _mirror(spark, topic, table, payloads):
    log = log_frame(spark, [(0, i, "2025-10-01 10:00:00", p) for i, p in enumerate(payloads)], topic)
    return mirrors.latest_mirror(mirrors.accepted_changes(mirrors.decode_changes(log, table), table), table)


def test_wide_table_matches_only_the_named_product(spark):
    buys = _purchases(
        spark,
        [
            ("2025-10-01 10:00:00", 1, "s1", 100),  # two purchases in one session
            ("2025-10-01 10:05:00", 1, "s1", 200),
            ("2025-10-01 11:00:00", 1, "s2", 300),  # no payment: no row
        ],
    )
    pays = _mirror(
        spark, "ops.financial_order", "financial_order",
        [payment(1, 1, "body", 1, "s1", T0, 100), payment(2, 2, "body", 1, "s1", T0 + 300000, 200)],
    )
    # order_id 1 exists in both product tables; only body may match.
    third = _mirror(spark, "ops.third_order", "third_order", [order("third", 1, 1, "s1", T0, "Tern Insurance", **THIRD)])
    body = _mirror(spark, "ops.body_order", "body_order", [order("body", 1, 1, "s1", T0, "Harbor Shield", **BODY)])
    products = denorm.product_orders({"third": third, "body": body})
    wide = denorm.wide_rows(buys, pays, products)
    assert wide.columns == wide_columns()
    rows = {r["premium_amount"]: r for r in wide.collect()}
    assert set(rows) == {100, 200}
    first, second = rows[100], rows[200]
    assert (first["financial_id"], first["insurer"], first["body_vehicle_make"]) == (1, "Harbor Shield", "Kaito")
    assert (first["third_vehicle_type"], first["third_coverage_amount"]) == ("", 0)
    # Same session, its own payment by equal event time; product row missing -> defaults.
    assert (second["financial_id"], second["insurer"], second["body_vehicle_make"]) == (2, "", "")


def test_payment_choice_prefers_equal_time_then_largest_id(spark):
    buys = _purchases(spark, [("2025-10-01 10:00:00", 1, "s1", 100), ("2025-10-01 10:09:00", 1, "s1", 100)])
    pays = _mirror(
        spark, "ops.financial_order", "financial_order",
        [payment(5, 1, "third", 1, "s1", T0, 100), payment(9, 2, "third", 1, "s1", T0 + 60000, 100)],
    )
    chosen = {r["event_time"].minute: r["payment"]["financial_id"] for r in denorm.choose_payment(buys, pays).collect()}
    assert chosen == {0: 5, 9: 9}
    assert PRODUCTS == ["third", "body", "medical", "fire"]
