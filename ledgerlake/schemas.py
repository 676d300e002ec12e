"""Declared schemas of the inputs and of the tables the jobs maintain.

Column kinds used for decoding JSON: ``int`` (64-bit JSON integer), ``int32`` (JSON
integer that fits 32 bits), ``string`` (JSON string), ``epoch_ms`` (JSON integer of
epoch milliseconds, stored as a timestamp cut to whole seconds) and ``time_text``
(text ``yyyy-MM-dd HH:mm:ss`` naming a real UTC time).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The log, as read from a topic: Kafka's record columns.
LOG_SCHEMA = StructType(
    [
        StructField("msg_key", StringType()),
        StructField("payload", StringType()),
        StructField("topic", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("log_time", TimestampType()),
    ]
)

EVENTS_TOPIC = "user_events"

# The six keys of a user event message, with their JSON kinds.
EVENT_FIELDS = {
    "event_time": "time_text",
    "user_id": "int",
    "session_id": "string",
    "event_type": "string",
    "channel": "string",
    "premium_amount": "int",
}

USERS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("signup_date", DateType()),
        StructField("city", StringType()),
        StructField("device_type", StringType()),
    ]
)

USER_ATTRIBUTES = ["city", "device_type", "signup_date"]

# Raw events table: decoded event, user attributes, fingerprint and write time.
RAW_EVENT_COLUMNS = [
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
    "ingested_at",
]
RAW_EVENT_KEY = ["event_time", "event_hash"]
# Stored beside the raw columns so any reader can resolve versions by log position.
LOG_COORDINATES = ["log_time", "log_partition", "log_offset"]

PRODUCTS = ["third", "body", "medical", "fire"]

# Columns common to the four product order tables, in table order before attributes.
ORDER_HEAD = {
    "order_id": "int",
    "user_id": "int",
    "session_id": "string",
    "event_time": "epoch_ms",
}
ORDER_TAIL = {"insurer": "string", "created_at": "epoch_ms"}

# Product attributes, in table column order.
PRODUCT_ATTRIBUTES = {
    "third": {
        "vehicle_type": "string",
        "vehicle_usage": "string",
        "no_claim_discount_pct": "int32",
        "coverage_amount": "int",
    },
    "body": {
        "vehicle_make": "string",
        "vehicle_model": "string",
        "vehicle_year": "int32",
        "coverage_amount": "int",
        "has_natural_disaster_cover": "int32",
    },
    "medical": {
        "plan_tier": "string",
        "num_insured": "int32",
        "has_dental": "int32",
        "has_vision": "int32",
        "annual_limit": "int",
    },
    "fire": {
        "property_type": "string",
        "property_area_m2": "int32",
        "building_value": "int",
        "contents_value": "int",
    },
}


def product_columns(product: str) -> dict[str, str]:
    """All columns of a product order table, in order, with their kinds."""
    return {**ORDER_HEAD, **PRODUCT_ATTRIBUTES[product], **ORDER_TAIL}


FINANCIAL_COLUMNS = {
    "financial_id": "int",
    "order_id": "int",
    "product_type": "string",
    "user_id": "int",
    "session_id": "string",
    "event_time": "epoch_ms",
    "premium_amount": "int",
    "discount_amount": "int",
    "tax_amount": "int",
    "final_amount": "int",
    "payment_method": "string",
    "payment_status": "string",
    "installments_count": "int32",
    "created_at": "epoch_ms",
}
FINANCIAL_KEY = ["order_id", "product_type"]

# Operational tables and the cursor column their change capture follows.
SOURCE_TABLES = {
    "third_order": "order_id",
    "body_order": "order_id",
    "medical_order": "order_id",
    "fire_order": "order_id",
    "financial_order": "financial_id",
}


def table_columns(table: str) -> dict[str, str]:
    """Columns and kinds of an operational table by name."""
    if table == "financial_order":
        return FINANCIAL_COLUMNS
    return product_columns(table.removesuffix("_order"))


def change_topic(table: str) -> str:
    """Name of the change topic that carries an operational table."""
    return f"ops.{table}"


KIND_TYPES = {
    "int": LongType(),
    "int32": IntegerType(),
    "string": StringType(),
    "epoch_ms": TimestampType(),
    "time_text": TimestampType(),
}

# Default for each stored kind when a value is missing ("not applicable" is '' or 0).
KIND_DEFAULTS = {"int": 0, "int32": 0, "string": ""}


def prefixed_attributes() -> list[tuple[str, str, str]]:
    """(product, attribute, prefixed column) for the wide table, in table order."""
    out = []
    for product in PRODUCTS:
        for attribute in PRODUCT_ATTRIBUTES[product]:
            out.append((product, attribute, f"{product}_{attribute}"))
    return out


WIDE_EVENT_COLUMNS = [
    "event_time",
    "user_id",
    "session_id",
    "channel",
    "premium_amount",
    "event_hash",
    "city",
    "device_type",
    "signup_date",
]
WIDE_ORDER_COLUMNS = [
    "order_id",
    "product_type",
    "financial_id",
    "discount_amount",
    "tax_amount",
    "final_amount",
    "payment_method",
    "payment_status",
    "installments_count",
    "insurer",
]


def wide_columns() -> list[str]:
    """Columns of the wide purchase table, in order."""
    return (
        WIDE_EVENT_COLUMNS
        + WIDE_ORDER_COLUMNS
        + [col for _, _, col in prefixed_attributes()]
        + ["_ingested_at"]
    )


# Payment columns the analyst role does not see.
ANALYST_HIDDEN_COLUMNS = ["payment_method", "financial_id", "installments_count"]
