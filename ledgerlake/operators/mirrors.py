"""Change topics to typed mirrors of the operational tables.

Each change message carries one whole source row as JSON, both times in epoch
milliseconds. A message becomes a mirror row only when it is one JSON object holding
every column of its table with the right JSON type; anything else is quarantined with
a reason. A mirror is read through its newest version per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import decode_object
from ledgerlake.operators.versioning import latest_per_key
from ledgerlake.schemas import FINANCIAL_KEY, change_topic, table_columns

CHANGE_KEEP = ["topic", "log_partition", "log_offset", "log_time"]

REJECT_NOT_OBJECT = "not_object"
REJECT_MISSING_FIELD = "missing_field"
REJECT_BAD_TYPE = "bad_type"

# Messages a mirror tolerates as broken per block of this many offsets.
BROKEN_BLOCK_SIZE = 1000
DEFAULT_BROKEN_LIMIT = 1


def mirror_key(table: str) -> list[str]:
    """Key of a mirror: (order_id, product_type) for payments, order_id otherwise."""
    return FINANCIAL_KEY if table == "financial_order" else ["order_id"]


def decode_changes(changes: DataFrame, table: str) -> DataFrame:
    """Decode the messages of ``table``'s change topic (other topics are ignored).

    Adds the table's typed columns and ``reason``: NULL when accepted, else
    'not_object', 'missing_field' (a column absent or null) or 'bad_type'."""
    fields = table_columns(table)
    topic_rows = changes.where(F.col("topic") == F.lit(change_topic(table)))
    decoded = decode_object(topic_rows, "payload", fields, keep=CHANGE_KEEP)
    missing = " OR ".join(f"NOT `{k}__present`" for k in fields)
    bad = " OR ".join(f"NOT `{k}__ok`" for k in fields)
    reason = (
        f"CASE WHEN NOT _is_object THEN '{REJECT_NOT_OBJECT}' WHEN {missing} THEN '{REJECT_MISSING_FIELD}' "
        f"WHEN {bad} THEN '{REJECT_BAD_TYPE}' END AS reason"
    )
    return decoded.selectExpr(*CHANGE_KEEP, "payload", *[f"`{k}`" for k in fields], reason)


def accepted_changes(decoded: DataFrame, table: str) -> DataFrame:
    """Accepted messages as typed rows with their log coordinates."""
    return decoded.where(F.col("reason").isNull()).select(
        *table_columns(table), *CHANGE_KEEP
    )


def rejected_changes(decoded: DataFrame) -> DataFrame:
    """Quarantined messages: coordinates, payload unchanged and the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "log_partition", "log_offset", "payload", "reason"
    )


def change_order_desc():
    """Newest change first: greater broker time, then offset, then partition."""
    return [
        F.col("log_time").desc_nulls_last(),
        F.col("log_offset").desc_nulls_last(),
        F.col("log_partition").desc_nulls_last(),
    ]


def latest_mirror(versions: DataFrame, table: str) -> DataFrame:
    """Newest accepted version per mirror key; ``version_time`` is its broker time.

    Redeliveries collapse, and for payments a second payment of an order replaces the
    first. A version with nothing but its key withdraws the row: no message can lack
    ``created_at``, so that column tells."""
    latest = latest_per_key(versions, mirror_key(table), change_order_desc()).where("created_at IS NOT NULL")
    return latest.select(*table_columns(table), F.col("log_time").alias("version_time"))


def broken_blocks(rejects: DataFrame, limit: int) -> DataFrame:
    """Blocks of ``BROKEN_BLOCK_SIZE`` offsets per topic partition holding more than
    ``limit`` quarantined messages."""
    block = F.floor(F.col("log_offset") / F.lit(BROKEN_BLOCK_SIZE)).cast("bigint")
    return (
        rejects.groupBy("topic", "log_partition", block.alias("block"))
        .agg(F.count(F.lit(1)).alias("broken"))
        .where(F.col("broken") > F.lit(limit))
    )


def partition_stops(rejects: DataFrame, limit: int) -> DataFrame:
    """Where topic partitions stall: the start of their first block with more than ``limit``
    broken messages, as ``stop_offset``. Partitions without such a block have no row."""
    found = broken_blocks(rejects.select("topic", "log_partition", "log_offset").distinct(), limit)
    return found.groupBy("topic", "log_partition").agg((F.min("block") * F.lit(BROKEN_BLOCK_SIZE)).alias("stop_offset"))


def with_stops(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """``messages`` with the ``stop_offset`` of their partition, NULL where it goes on.

    There is at most one stop for each partition of a topic, so they are broadcast."""
    return messages.join(F.broadcast(stops), ["topic", "log_partition"], "left")


def is_released() -> Column:
    """Whether a message lies before the stop of its partition."""
    return F.col("stop_offset").isNull() | (F.col("log_offset") < F.col("stop_offset"))


class BrokenMessageLimitExceeded(RuntimeError):
    """A block of change messages held more broken messages than the mirror allows."""


def enforce_broken_limit(rejects: DataFrame, limit: int | None) -> None:
    """Raise when any block exceeds ``limit`` broken messages (``None``: no limit).

    Only the offending blocks (a bounded handful) reach the driver."""
    if limit is None:
        return
    offending = broken_blocks(rejects, limit).limit(20).collect()
    if offending:
        where = ", ".join(
            f"{r['topic']}[{r['log_partition']}] block {r['block']}: {r['broken']}"
            for r in offending
        )
        raise BrokenMessageLimitExceeded(
            f"more than {limit} broken message(s) per {BROKEN_BLOCK_SIZE}: {where}"
        )
