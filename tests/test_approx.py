"""Approximate aggregates against exact brute force on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

from ledgerlake.operators import events as ev
from ledgerlake.plans import inputs, reports


def test_distinct_users_within_tolerance(spark, sf001):
    approx = {(r["window_start"], r["channel"]): r for r in reports.approx_distinct_users_hourly(spark, sf001).collect()}
    exact_users, exact_events = defaultdict(set), defaultdict(int)
    for r in ev.valid_events(inputs.decoded_events(spark, sf001)).select("event_time", "channel", "user_id").collect():
        if r["user_id"] is None:
            continue
        key = (r["event_time"].replace(minute=0, second=0, microsecond=0), r["channel"])
        exact_users[key].add(r["user_id"])
        exact_events[key] += 1
    assert set(approx) == set(exact_users)
    for key, users in exact_users.items():
        n, got = len(users), approx[key]["users"]
        assert abs(got - n) <= 2 if n < 40 else abs(got - n) <= 0.05 * n, (key, n, got)
        assert approx[key]["events"] == exact_events[key]


def test_premium_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {(r["month"], r["product_type"]): r for r in reports.premium_quantiles(spark, sf001).collect()}
    groups = defaultdict(list)
    for r in inputs.wide_purchases(spark, sf001).select("event_time", "product_type", "premium_amount").collect():
        groups[(r["event_time"].year * 100 + r["event_time"].month, r["product_type"])].append(r["premium_amount"])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["policies"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, col)
