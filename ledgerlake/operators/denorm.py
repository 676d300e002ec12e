"""The wide purchase table: each purchase with its payment, product order and insurer.

Joins are many-to-one throughout. Payments are reduced to one candidate per
(user, session, event time) and one per (user, session) before they meet purchases,
so a session with many purchases and many payments never expands into all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import tables
from ledgerlake.operators.layout import monthly_writer
from ledgerlake.operators.versioning import latest_per_key
from ledgerlake.schemas import (
    KIND_DEFAULTS,
    KIND_TYPES,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    RAW_EVENT_KEY,
    prefixed_attributes,
    wide_columns,
)

PAYMENT_COLUMNS = [
    "financial_id",
    "order_id",
    "product_type",
    "premium_amount",
    "discount_amount",
    "tax_amount",
    "final_amount",
    "payment_method",
    "payment_status",
    "installments_count",
]


def choose_payment(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Attach to each purchase exactly one payment of its (user_id, session_id).

    Preference: a payment with the same event_time, then the greatest financial_id.
    Purchases with no payment in their session drop out. Adds a struct column
    ``payment`` holding ``PAYMENT_COLUMNS``; text keys compare exactly."""
    pay = payments.select(
        "user_id", "session_id", "event_time", F.struct(*PAYMENT_COLUMNS).alias("payment")
    ).where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    newest = [F.col("payment.financial_id").desc_nulls_last()]
    same_time = latest_per_key(pay, ["user_id", "session_id", "event_time"], newest).select(
        "user_id", "session_id", "event_time", F.col("payment").alias("_same_time")
    )
    any_time = latest_per_key(pay, ["user_id", "session_id"], newest).select(
        "user_id", "session_id", F.col("payment").alias("_any_time")
    )
    joined = purchases.join(any_time, ["user_id", "session_id"], "inner").join(
        same_time, ["user_id", "session_id", "event_time"], "left"
    )
    return joined.withColumn("payment", F.coalesce("_same_time", "_any_time")).drop(
        "_same_time", "_any_time"
    )


def product_orders(orders: dict[str, DataFrame]) -> DataFrame:
    """One row per (product_type, order_id) across the product tables, with insurer
    and the product's attributes under prefixed names (other products' columns NULL).

    ``orders`` maps a product name to its table (source table or latest mirror)."""
    parts = []
    for product in PRODUCTS:
        if product not in orders:
            continue
        attrs = [
            F.col(a).alias(f"{product}_{a}") for a in PRODUCT_ATTRIBUTES[product]
        ]
        parts.append(
            orders[product].select(
                F.lit(product).alias("product_type"), "order_id", "insurer", *attrs
            )
        )
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Products absent from ``orders`` still get their (empty) prefixed columns.
    missing = {
        column: F.lit(None).cast(KIND_TYPES[PRODUCT_ATTRIBUTES[product][attribute]])
        for product, attribute, column in prefixed_attributes()
        if column not in union.columns
    }
    return union.withColumns(missing) if missing else union


def attach_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Left join on (product_type, order_id): only the product table named by the
    row's product_type can match, since order ids repeat across products. Unmatched
    rows keep insurer '' and every prefixed attribute at its default."""
    matched = rows.join(products, ["product_type", "order_id"], "left")
    fills = {"insurer": F.coalesce(F.col("insurer"), F.lit(""))}
    for product, attribute, column in prefixed_attributes():
        kind = PRODUCT_ATTRIBUTES[product][attribute]
        default = F.lit(KIND_DEFAULTS[kind]).cast(KIND_TYPES[kind])
        fills[column] = F.coalesce(F.col(column).cast(KIND_TYPES[kind]), default)
    return matched.withColumns(fills)


def wide_rows(purchases: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Build the wide table rows: event and user columns from the purchase (premium
    from the event), order and payment columns from the chosen payment, insurer and
    attributes from the matched product, and the write time."""
    chosen = choose_payment(purchases, payments)
    flat = chosen.select(
        "event_time",
        "user_id",
        "session_id",
        "channel",
        "premium_amount",
        "event_hash",
        "city",
        "device_type",
        "signup_date",
        *[F.col(f"payment.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "premium_amount"],
    )
    wide = attach_products(flat, products).withColumn("_ingested_at", F.current_timestamp())
    return wide.select(*wide_columns())


def store_wide(wide: DataFrame, root: str) -> None:
    """Write the wide table by month of the event and make it the current one at ``root``."""
    tables.publish(wide, root, writer=lambda df: monthly_writer(df, RAW_EVENT_KEY))


def update_wide(spark: SparkSession, root: str, purchases: DataFrame, payments: DataFrame, products: DataFrame) -> None:
    """Give the stored wide table at ``root`` new rows for ``purchases``; all others stay.

    A purchase without any payment now gets a row without one, which readers leave out."""
    rows = wide_rows(purchases, payments, products)
    newest = purchases.select(*RAW_EVENT_KEY).join(rows, RAW_EVENT_KEY, "left").withColumn("_ingested_at", F.current_timestamp())
    [(_, folder)] = tables.manifest(spark, root)
    monthly_writer(newest.select(*wide_columns()), RAW_EVENT_KEY).mode("append").parquet(folder)


def read_wide(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide table, newest row per purchase. The month is part of the key, so a
    filter on ``month`` reads only those months."""
    stored = tables.read_current(spark, root)
    latest = latest_per_key(stored, ["month", *RAW_EVENT_KEY], [F.col("_ingested_at").desc_nulls_last()])
    return latest.where("financial_id IS NOT NULL")
