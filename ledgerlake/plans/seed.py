"""Seed the operational order tables from purchases: one product order and one payment
per purchase, reproducible from the purchase's fingerprint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import seed, tables
from ledgerlake.plans import inputs
from ledgerlake.schemas import FINANCIAL_COLUMNS, PRODUCTS, product_columns
from ledgerlake.session import run_dir

SEEDED_PAYMENT_COLUMNS = [
    "financial_id",
    "order_id",
    "product_type",
    "user_id",
    "session_id",
    "event_time",
    "event_hash",
    "premium_amount",
    "discount_amount",
    "tax_amount",
    "final_amount",
    "payment_method",
    "payment_status",
    "installments_count",
]


@inputs.shared
def seed_tables(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Replace the four product tables and the payment table kept at ``target`` and return
    the folder of the new set. The whole set is written before one manifest row makes it
    current, so a failed run leaves the previous set in place (see ``seeded_folder``)."""
    target = target or run_dir(spark, "order-seed")
    new = tables.new_folder(target, "orders")
    seed.seed_payments(inputs.latest_purchases(spark, folder)).write.parquet(f"{new}/_seeded_payments")
    seeded = spark.read.parquet(f"{new}/_seeded_payments")
    seeded.select(*FINANCIAL_COLUMNS).write.parquet(f"{new}/financial_order.parquet")
    for product in PRODUCTS:
        rows = seed.seed_product_orders(seeded, product).select(*product_columns(product))
        rows.write.parquet(f"{new}/{product}_order.parquet")
    tables.record(spark, target, {tables.WHOLE: new})
    return new


def seeded_folder(spark: SparkSession, target: str) -> str:
    """The folder of the order tables that are current at ``target``."""
    return dict(tables.manifest(spark, target))[tables.WHOLE]


@inputs.shared
def order_seed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One payment per latest purchase, with its product, dense ids and amounts; the
    product and payment tables are written alongside."""
    return spark.read.parquet(f"{seed_tables(spark, folder, target)}/_seeded_payments").select(*SEEDED_PAYMENT_COLUMNS)


@inputs.shared
def order_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each seeded order's attributes and insurer in long form (attribute, value)."""
    payments = seed.seed_payments(inputs.latest_purchases(spark, folder))
    parts = [
        seed.attributes_long(seed.seed_product_orders(payments, p), p) for p in PRODUCTS
    ]
    return reduce(DataFrame.unionByName, parts)
