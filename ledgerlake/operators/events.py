"""User events: decode, quarantine, fingerprint, enrich and apply stored defaults.

Each function is ``DataFrame -> DataFrame`` and is shared by the batch jobs, the
stream and the backfills, so all three decode and fingerprint identically.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import decode_object, event_fingerprint
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.versioning import latest_per_key, log_order_desc
from ledgerlake.schemas import (
    EVENT_FIELDS,
    RAW_EVENT_KEY,
    USER_ATTRIBUTES,
)

LOG_KEEP = ["log_partition", "log_offset", "log_time"]
EVENT_VALUE_COLUMNS = list(EVENT_FIELDS)
PARSED_COLUMNS = ["event_time", "user_id", "session_id", "event_type", "channel", "premium_amount", "event_hash"]

# Reasons a message is quarantined, checked in this order.
REJECT_NOT_OBJECT = "not_object"
REJECT_BAD_TIME = "bad_time"
REJECT_BAD_TYPE = "bad_type"

UNKNOWN_SIGNUP_DATE = "1970-01-01"


def decode_events(log: DataFrame) -> DataFrame:
    """Decode every message of the events topic, valid or not.

    Adds the six typed event fields, ``event_hash`` (valid rows only) and ``reason``,
    which is NULL for a valid message and otherwise names why it is rejected:
    not one strict JSON object, no real ``yyyy-MM-dd HH:mm:ss`` event time, or a
    present field of the wrong JSON type. Missing keys and JSON null decode to NULL.
    """
    decoded = decode_object(log, "payload", EVENT_FIELDS, keep=LOG_KEEP)
    others_ok = reduce(
        lambda a, b: a & b,
        [F.col(f"{k}__ok") for k in EVENT_FIELDS if k != "event_time"],
    )
    time_ok = F.col("event_time__present") & F.col("event_time__ok")
    reason = (
        F.when(~F.col("_is_object"), F.lit(REJECT_NOT_OBJECT))
        .when(~time_ok, F.lit(REJECT_BAD_TIME))
        .when(~others_ok, F.lit(REJECT_BAD_TYPE))
    )
    fingerprint = event_fingerprint(
        F.col("event_time__text"), F.col("user_id"), F.col("session_id"), F.col("event_type")
    )
    return decoded.select(
        *LOG_KEEP,
        "payload",
        *EVENT_VALUE_COLUMNS,
        F.when(reason.isNull(), fingerprint).alias("event_hash"),
        reason.alias("reason"),
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Accepted messages: typed fields, fingerprint and log coordinates."""
    return decoded.where(F.col("reason").isNull()).select(*PARSED_COLUMNS, *LOG_KEEP)


def rejected_events(decoded: DataFrame) -> DataFrame:
    """Quarantined messages with the payload unchanged and the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "log_time", "payload", "reason"
    )


def enrich_with_users(
    events: DataFrame, users: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """Add city, device type and signup date by equal ``user_id``; unknown users and
    NULL ids keep the event with NULL attributes."""
    dim = users.select("user_id", *USER_ATTRIBUTES)
    return join_dimension(events, dim, "user_id", "left", broadcast=broadcast)


def apply_stored_defaults(enriched: DataFrame) -> DataFrame:
    """Replace NULLs the way the raw table stores them: '' for text, 0 for premium,
    and 1970-01-01 for the signup date of a user missing from the dimension."""
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in ("session_id", "event_type", "channel", "city", "device_type")}
    fills["premium_amount"] = F.coalesce(F.col("premium_amount"), F.lit(0).cast("bigint"))
    fills["signup_date"] = F.coalesce(F.col("signup_date"), F.lit(UNKNOWN_SIGNUP_DATE).cast("date"))
    return enriched.withColumns(fills)


def raw_event_rows(log: DataFrame, users: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """What the raw events table stores for each valid message, with its log
    coordinates (used as the row version) but without the write time."""
    valid = valid_events(decode_events(log))
    return apply_stored_defaults(enrich_with_users(valid, users, broadcast=broadcast))


def latest_raw_events(raw: DataFrame) -> DataFrame:
    """Newest row per (event_time, event_hash) by broker time, partition, offset.

    Exact resends collapse and a corrected premium replaces the older row; reading a
    table that also holds backfilled copies gives the same rows. Of rows made from one
    message the last one stored counts, such as a repair."""
    stored = [F.col("ingested_at").desc_nulls_last()] if "ingested_at" in raw.columns else []
    latest = latest_per_key(raw, RAW_EVENT_KEY, log_order_desc() + stored)
    return latest.withColumn("version_time", F.col("log_time"))


LATEST_COLUMNS = [
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "channel",
    "premium_amount",
    "city",
    "device_type",
    "signup_date",
    "event_hash",
    "version_time",
]


def is_purchase() -> F.Column:
    """``event_type`` exactly 'purchase' (case and blanks matter)."""
    return F.col("event_type") == F.lit("purchase")


def purchases(latest: DataFrame) -> DataFrame:
    """Purchase events: ``event_type`` exactly 'purchase' (case and blanks matter)."""
    return latest.where(is_purchase())
