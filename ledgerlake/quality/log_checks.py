"""Checks over the log itself: topic volume, consumer lag and message shape.

Volume and lag come from per-partition end offsets (one partial-then-final aggregate)
joined to each group's newest commit. The shape check decodes every message in scope
with the strict JSON parser and counts the bad ones in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import is_json_object, parse_variant
from ledgerlake.operators.versioning import latest_per_key
from ledgerlake.sources.log import end_offsets


def newest_commits(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s newest commit: greatest commit_time, ties the
    larger offset."""
    latest = latest_per_key(
        commits,
        ["group_name", "topic", "log_partition"],
        [F.col("commit_time").desc_nulls_last(), F.col("committed_offset").desc_nulls_last()],
    )
    return latest.select("group_name", "topic", "log_partition", "committed_offset")


def lag_by_partition(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and log partition: end offset, newest commit (NULL if none)
    and lag = end minus the commit floored at 0, a missing commit counting 0.

    The groups come from the commit history; the partitions from the log."""
    ends = end_offsets(log)
    groups = commits.select("group_name", "topic").distinct()
    # One row per (group, topic) and one per (topic, partition): both bounded by the
    # number of consumer groups and partitions, never by the number of messages.
    grid = groups.join(ends, "topic")
    with_commit = grid.join(newest_commits(commits), ["group_name", "topic", "log_partition"], "left")
    committed = F.greatest(F.coalesce("committed_offset", F.lit(0)), F.lit(0))
    return with_commit.select(
        "group_name",
        "topic",
        "log_partition",
        "end_offset",
        "committed_offset",
        (F.col("end_offset") - committed).alias("lag"),
    )


def lag_by_group(log: DataFrame, commits: DataFrame, max_lag: int | None = None) -> DataFrame:
    """Per (group, topic) in the commit history: total lag and total end offset.

    ``status`` is 'fail' when lag exceeds ``max_lag``, else 'pass'."""
    per = lag_by_partition(log, commits)
    groups = commits.select("group_name", "topic").distinct()
    totals = per.groupBy("group_name", "topic").agg(
        F.sum("lag").alias("lag"), F.sum("end_offset").alias("total_end")
    )
    # Groups whose topic has no messages still get a row, with zero lag.
    out = groups.join(totals, ["group_name", "topic"], "left").select(
        "group_name",
        "topic",
        F.coalesce("lag", F.lit(0).cast("bigint")).alias("lag"),
        F.coalesce("total_end", F.lit(0).cast("bigint")).alias("total_end"),
    )
    if max_lag is None:
        status = F.lit("pass")
    else:
        status = F.when(F.col("lag") > F.lit(max_lag), "fail").otherwise("pass")
    return out.withColumn("status", status)


def topic_size(log: DataFrame, topic: str) -> DataFrame:
    """One row for ``topic``: partitions and value = sum of end offsets."""
    ends = end_offsets(log.where(F.col("topic") == F.lit(topic)))
    return ends.agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.coalesce(F.sum("end_offset"), F.lit(0).cast("bigint")).alias("value"),
    ).select(F.lit(topic).alias("topic"), "partitions", "value")


def newest_messages(log: DataFrame, topic: str, n: int) -> DataFrame:
    """The ``n`` newest messages of a topic with rank 1..n: log_time descending, then
    partition ascending, then offset descending. Each task keeps its own top ``n``."""
    order = [
        F.col("log_time").desc_nulls_last(),
        F.col("log_partition").asc_nulls_last(),
        F.col("log_offset").desc_nulls_last(),
    ]
    top = log.where(F.col("topic") == F.lit(topic)).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "log_partition",
        "log_offset",
        "log_time",
        "payload",
    )


def message_shape(
    messages: DataFrame, required: list[str], forbid_extra: bool = True
) -> DataFrame:
    """``messages`` plus ``bad``: payload is not one strict JSON object, lacks a
    required key, or (with ``forbid_extra``) has another key. Values and types are
    not checked; a key holding JSON null is present."""
    staged = messages.withColumn("_obj", is_json_object(parse_variant(F.col("payload"))))
    # Keys are listed only for payloads the strict parser accepted as an object.
    staged = staged.withColumn("_keys", F.when(F.col("_obj"), F.json_object_keys("payload")))
    required_arr = F.array(*[F.lit(k) for k in required])
    missing = F.size(F.array_except(required_arr, F.col("_keys"))) > 0
    bad = ~F.col("_obj") | missing
    if forbid_extra:
        extra = F.size(F.array_except(F.col("_keys"), required_arr)) > 0
        bad = bad | extra
    return staged.withColumn("bad", F.coalesce(bad, F.lit(True))).drop("_obj", "_keys")
