"""Each check type seen to pass and to fail, on views and logs made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from helpers import log_frame
from ledgerlake.plans.quality import check_trend, dq_schema_baseline, dq_schema_drift, dq_suite, mirror_freshness
from ledgerlake.plans.storage import expire_history
from ledgerlake.quality.checks import Equal, Fresh, Measure, MessageKeys, Positive, SameSchema, Tables, TopicLag, Within, declared
from ledgerlake.quality.schema_hash import canonical_schema, schema_sha256
from ledgerlake.quality.suite import append_history, judge_all, results
from ledgerlake.schemas import EVENT_FIELDS
from ledgerlake.sources import read_log

AS_OF = datetime(2025, 12, 1, tzinfo=timezone.utc)


def judged(check, **frames):
    builders = {name: (lambda df=df: df) for name, df in frames.items()}
    [(_, verdict, _)] = judge_all([check], Tables(builders, AS_OF))
    return verdict.status, verdict.value


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x bigint")


def test_equality_is_exact_and_its_tolerance_inclusive(spark):
    check = lambda tolerance: Equal(name="e", left=Measure("a", "sum(x)"), right=Measure("b", "sum(x)"), tolerance=tolerance)
    five, seven, none = numbers(spark, 5), numbers(spark, 3, 4), numbers(spark)
    assert judged(check(2), a=five, b=seven) == ("pass", 2.0)
    assert judged(check(1), a=five, b=seven) == ("fail", 2.0)
    assert judged(check(0), a=none, b=numbers(spark, 0)) == ("pass", 0.0)
    assert judged(check(0), a=numbers(spark, 2**53, 1), b=numbers(spark, 2**53)) == ("fail", 1.0)


@pytest.mark.parametrize(
    ("least", "most", "status"), [(10, 20, "pass"), (0, 10, "pass"), (None, 9, "fail"), (11, None, "fail"), (None, None, "pass")]
)
def test_bounds_are_inclusive(spark, least, most, status):
    check = Within(name="w", measure=Measure("t", "sum(x)"), least=least, most=most)
    assert judged(check, t=numbers(spark, 10)) == (status, 10.0)


def test_freshness_takes_the_newest_source_and_fails_without_data(spark):
    check = Fresh(name="f", newest=(Measure("a", "max(x)"), Measure("b", "max(x)")), seconds=300)
    now = int(AS_OF.timestamp()) * 1_000_000
    assert judged(check, a=numbers(spark, now - 300_999_999), b=numbers(spark)) == ("pass", 300.0)
    assert judged(check, a=numbers(spark, now - 301_000_000), b=numbers(spark, 5)) == ("fail", 301.0)
    assert judged(check, a=numbers(spark), b=numbers(spark)) == ("fail", None)


def test_positive(spark):
    check = Positive(name="p", measure=Measure("t", "sum(x)"))
    assert [judged(check, t=numbers(spark, v))[0] for v in (3, -3, 0)] == ["pass", "fail", "fail"]


def test_schema_drift(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    assert canonical_schema(df.schema, ["id"]) == "id:bigint,name:string|key=id"
    check = lambda expected: SameSchema(name="s", table="t", key=("id",), expected=expected)
    sha = schema_sha256(df.schema, ["id"])
    assert judged(check(sha), t=df) == ("pass", None)
    assert judged(check("BOOTSTRAP"), t=df)[0] == judged(check(""), t=df)[0] == "warn"
    assert judged(check(sha), t=df.select("name", "id"))[0] == "fail"


def test_adopted_schema_baseline_passes(spark, sf0001):
    baseline = {r["check_name"]: r["sha256"] for r in dq_schema_baseline(spark, sf0001).collect()}
    assert {r["status"] for r in dq_schema_drift(spark, sf0001, baseline).collect()} == {"pass"}


def test_message_shape(spark):
    good = json.dumps({k: 1 for k in EVENT_FIELDS})
    # Payloads made up for the test.
    cases = {
        "fail": [json.dumps({k: 1 for k in EVENT_FIELDS if k != "channel"}), "[" + good + "]"],
        "pass": [json.dumps({k: None for k in EVENT_FIELDS})],
    }
    extra = json.dumps(dict({k: 1 for k in EVENT_FIELDS}, more=1))
    shape = lambda forbid: MessageKeys(name="m", topic="user_events", required=tuple(EVENT_FIELDS), forbid_extra=forbid)
    log = lambda *payloads: {"log:user_events": log_frame(spark, [(0, i, "2025-10-01 10:00:00", p) for i, p in enumerate(payloads)])}
    for status, payloads in cases.items():
        for payload in payloads:
            assert judged(shape(True), **log(good, payload))[0] == status, payload
    assert judged(shape(True), **log(good, extra)) == ("fail", 1.0)
    assert judged(shape(False), **log(good, extra)) == ("pass", 0.0)
    assert judged(shape(True), **{"log:user_events": log(good)["log:user_events"].where("false")})[0] == "warn"


def test_topic_size_and_consumer_lag(spark):
    at = "2025-10-01 10:00:00"
    log = log_frame(spark, [(0, o, at, "{}") for o in range(10)] + [(1, o, at, "{}") for o in range(5)])
    # Commit history made up for the test: partition 0 read to 8 (after an older 3),
    # partition 1 reset to -1, which counts as 0.
    commits = spark.createDataFrame(
        [("g", "user_events", 0, 3, datetime(2025, 10, 1)), ("g", "user_events", 0, 8, datetime(2025, 10, 2)),
         ("g", "user_events", 1, -1, datetime(2025, 10, 2))],
        "group_name string, topic string, log_partition int, committed_offset bigint, commit_time timestamp",
    )
    read = {"log:user_events": log, "committed_offsets": commits}
    lag = lambda **more: judged(TopicLag(name="l", topic="user_events", **more), **read)
    assert lag() == ("pass", 15.0)
    assert lag(group="g", most=7) == ("pass", 7.0) and lag(group="g", most=6) == ("fail", 7.0)
    assert lag(group="nobody") == ("warn", 15.0)
    assert judged(TopicLag(name="l", topic="user_events"), **{"log:user_events": log.where("false")}) == ("warn", 0.0)


def test_a_faulty_check_leaves_the_others_alone(spark):
    checks = [
        declared({"name": "unknown", "type": "no_such_type"}),
        declared({"name": "column", "type": "sql_nonzero", "measure": ["t", "sum(no_such_column)"]}),
        declared({"name": "table", "type": "sql_nonzero", "measure": ["missing", "count(*)"]}),
        declared({"name": "fine", "type": "sql_nonzero", "measure": ["t", "sum(x)"], "severity": "critical"}),
    ]
    tables = Tables({"t": lambda: numbers(spark, 1)}, AS_OF)
    rows = {r["check_name"]: r for r in results(spark, judge_all(checks, tables), tables).collect()}
    assert [rows[n]["status"] for n in ("unknown", "column", "table", "fine")] == ["error", "error", "error", "pass"]
    assert rows["unknown"]["value"] is None and rows["unknown"]["check_type"] == "no_such_type"
    assert (rows["fine"]["severity"], rows["unknown"]["severity"]) == ("critical", "info")


def test_tables_are_measured_once_unless_replaced(spark):
    built, known = [], {}
    total = Measure("t", "sum(n)")

    def table():
        built.append("t")
        return spark.range(3).toDF("n")

    first = Tables({"t": table}, AS_OF, known)
    later = Tables({"t": table}, AS_OF, known)
    altered = Tables({"t": table}, AS_OF, known, {"t": spark.range(5).toDF("n")})
    assert [t.value(total) for t in (first, later, altered, later)] == [3, 3, 10, 3]
    assert built == ["t"]


def test_trend_latest_status_ties_take_the_worst(spark):
    t = datetime(2025, 11, 1, 10, 0)
    history = spark.createDataFrame(
        [("c", "pass", t), ("c", "fail", t + timedelta(hours=1)), ("c", "warn", t + timedelta(hours=1)),
         ("c", "pass", t + timedelta(days=1))],
        "check_name string, status string, ts timestamp",
    )
    rows = {str(r["day"]): r for r in check_trend(history).collect()}
    assert rows["2025-11-01"]["latest_status"] == "fail"
    assert (rows["2025-11-01"]["runs"], rows["2025-11-01"]["pass_count"]) == (3, 1)
    assert rows["2025-11-02"]["latest_status"] == "pass"


def test_retention_boundary(spark, scratch):
    """A result of exactly 30 days expires; older months go and newer rows stay as they are."""
    rows = [("exact", datetime(2025, 11, 1), 202511), ("younger", datetime(2025, 11, 1, 0, 0, 1), 202511), ("older", datetime(2025, 10, 1), 202510)]
    history = spark.createDataFrame([r[:2] for r in rows], "check_name string, ts timestamp")
    append_history(history, f"{scratch}/history")
    kept = expire_history(spark, f"{scratch}/history", AS_OF)
    assert [r["check_name"] for r in kept.collect()] == ["younger"]
    # The suite goes on appending, and what it adds expires in its turn.
    append_history(history.where("check_name != 'older'"), f"{scratch}/history")
    assert [r["check_name"] for r in expire_history(spark, f"{scratch}/history", AS_OF).collect()] == ["younger"] * 2
    assert expire_history(spark, f"{scratch}/history", AS_OF + timedelta(days=90)).count() == 0


def test_bad_messages_are_quoted(spark):
    # Messages made up for the test: broken JSON, a missing key, and the other partition's first one.
    log = log_frame(spark, [(1, 0, "2025-10-01 00:00:00", "{'a': 1}"), (0, 5, "2025-10-01 00:00:00", '{"b": 1}'),
                            (0, 6, "2025-10-01 00:00:00", '{"a": 1}'), (0, 7, "2025-10-01 00:00:00", "[]"), (2, 0, "2025-10-01 00:00:00", None)])
    check = MessageKeys(name="keys", topic="user_events", required=("a",))
    verdict = check.judge(Tables({"log:user_events": lambda: log}, AS_OF))
    assert (verdict.status, verdict.value) == ("fail", 4.0)
    assert verdict.message.split("\n") == [
        'partition 0, offset 5: {"b": 1}', "partition 0, offset 7: []", "partition 1, offset 0: {'a': 1}"
    ]


def test_mirror_freshness_against_brute_force(spark, sf001):
    log = read_log(spark, f"{sf001}/change_log.parquet").collect()
    newest = {}
    for r in log:
        newest[r["topic"]] = max(newest.get(r["topic"], r["log_time"]), r["log_time"])
    as_of = max(newest.values()).replace(tzinfo=timezone.utc) + timedelta(seconds=120)
    rows = {r["table_name"]: r for r in mirror_freshness(spark, sf001, as_of=as_of).collect()}
    assert set(rows) == {"third_order", "body_order", "medical_order", "fire_order", "financial_order"}
    for table, r in rows.items():
        age = (as_of - newest[f"ops.{table}"].replace(tzinfo=timezone.utc)).total_seconds()
        assert r["value"] == float(int(age // 1))
        assert r["status"] == ("pass" if age <= 300 else "fail")


def test_suite_results_stand_when_recording_fails(spark, sf0001, scratch):
    blocker = f"{scratch}/history"
    with open(blocker, "w") as fh:
        fh.write("a file where the history folder should go")
    results = dq_suite(spark, sf0001, history=blocker, json_lines=f"{scratch}/lines")
    assert results.count() == 15
