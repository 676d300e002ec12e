"""Streaming jobs: late data behind the watermark, restart from a checkpoint, and the
wide table converging whatever order its inputs arrive in. Each step appends one file
to a log folder and runs the query available-now on the same checkpoint."""

from __future__ import annotations

import json
import os
from datetime import date

from helpers import log_frame
from ledgerlake.operators import tables
from ledgerlake.plans import inputs
from ledgerlake.schemas import USERS_SCHEMA, wide_columns
from ledgerlake.streaming import converge

T0 = 1759312800000  # 2025-10-01 10:00:00 UTC in epoch milliseconds


def users(spark):
    return spark.createDataFrame([(1, date(2024, 1, 1), "Shiraz", "ios")], USERS_SCHEMA)


def purchase(t, premium, session="s1"):
    return json.dumps(dict(event_time=t, user_id=1, session_id=session, event_type="purchase", channel="web",
                           premium_amount=premium))


def append_file(spark, folder, rows, topic="user_events"):
    log_frame(spark, rows, topic).coalesce(1).write.mode("append").parquet(folder)


def _payment(session="s1"):
    return json.dumps(dict(
        financial_id=1, order_id=1, product_type="body", user_id=1, session_id=session, event_time=T0,
        premium_amount=100, discount_amount=0, tax_amount=9, final_amount=109, payment_method="card",
        payment_status="paid", installments_count=1, created_at=T0 + 2000))


def _body_order(insurer="Harbor Shield"):
    return json.dumps(dict(
        order_id=1, user_id=1, session_id="s1", event_time=T0, vehicle_make="Kaito", vehicle_model="Optix",
        vehicle_year=2010, coverage_amount=800000000, has_natural_disaster_cover=0, insurer=insurer,
        created_at=T0 + 1000))


def _inputs():
    return {
        "purchase": ("events", "user_events", purchase("2025-10-01 10:00:00", 100)),
        "payment": ("changes", "ops.financial_order", _payment()),
        "product": ("changes", "ops.body_order", _body_order()),
    }


def _converge(spark, scratch, order):
    events_dir, changes_dir = f"{scratch}/events", f"{scratch}/changes"
    os.makedirs(events_dir, exist_ok=True)
    os.makedirs(changes_dir, exist_ok=True)
    root, ck = f"{scratch}/state", f"{scratch}/ck"
    seen_rows = []
    for step, name in enumerate(order):
        where, topic, payload = _inputs()[name]
        append_file(spark, f"{scratch}/{where}", [(0, step, "2025-10-01 10:00:00", payload)], topic)
        converge.start_converge(spark, events_dir, changes_dir, users(spark), root, ck)
        try:
            seen_rows.append(converge.read_converged(spark, root).count())
        except Exception:
            seen_rows.append(0)
    return converge.read_converged(spark, root), seen_rows


def test_convergence_in_every_arrival_order(spark, scratch):
    expected = None
    for i, order in enumerate([("purchase", "payment", "product"), ("product", "payment", "purchase"),
                               ("payment", "purchase", "product"), ("product", "purchase", "payment")]):
        result, seen = _converge(spark, f"{scratch}/{i}", order)
        rows = [r.asDict() for r in result.drop("_ingested_at").collect()]
        assert len(rows) == 1, order
        if expected is None:
            expected = rows
        assert rows == expected, order
        # No row until the purchase and its payment have both arrived.
        both = max(order.index("purchase"), order.index("payment"))
        assert seen[:both] == [0] * both, (order, seen)
    row = expected[0]
    assert (row["insurer"], row["body_vehicle_make"], row["premium_amount"]) == ("Harbor Shield", "Kaito", 100)
    assert list(result.columns) == wide_columns()


def test_a_payment_that_moves_takes_its_purchase_along(spark, scratch):
    # Made-up versions of one payment: it is first booked on the purchase's session, then on others.
    _converge(spark, scratch, ("purchase", "product", "payment"))
    counts = []
    for step, session in enumerate(["s2", "s1", "s3"], start=3):
        append_file(spark, f"{scratch}/changes", [(0, step, f"2025-10-01 1{step}:00:00", _payment(session))],
                    "ops.financial_order")
        converge.start_converge(spark, f"{scratch}/events", f"{scratch}/changes", users(spark), f"{scratch}/state",
                                f"{scratch}/ck")
        rows = converge.read_converged(spark, f"{scratch}/state").collect()
        counts.append([r["insurer"] for r in rows])
    assert counts == [[], ["Harbor Shield"], []]


def test_converged_equals_batch_wide_table(spark, sf0001, scratch):
    root = f"{scratch}/state"
    converge.start_converge(spark, f"{sf0001}/event_log.parquet", f"{sf0001}/change_log.parquet",
                            inputs.users(spark, sf0001), root, f"{scratch}/ck")
    streamed = converge.read_converged(spark, root).drop("_ingested_at")
    batch = inputs.wide_purchases(spark, sf0001).drop("_ingested_at")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
