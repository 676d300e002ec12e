"""Derive product orders and payments from purchases, reproducibly.

Every choice is a keyed draw from the purchase's fingerprint (``keyed_draw``), so the
result does not depend on partitioning, retries or run order. Ids are dense numbers in
(event_time, event_hash) order: per product for orders, over all rows for payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import keyed_draw
from ledgerlake.operators.dense_ids import dense_number

# Product shares as cumulative percent thresholds: third 40, body 25, medical 20, fire 15.
PRODUCT_THRESHOLDS = [("third", 40), ("body", 65), ("medical", 85)]
PRODUCT_LAST = "fire"

# Discount is premium * (draw mod 1501) / 10000, i.e. 0 to 15.00 percent; tax is 9 percent.
DISCOUNT_STEPS = 1501
DISCOUNT_SCALE = 10000
TAX_PERCENT = 9

PAYMENT_METHODS = ["card", "wallet", "installments"]
# Payment status shares as cumulative percent thresholds: paid 95, pending 4, failed 1.
STATUS_THRESHOLDS = [("paid", 95), ("pending", 99)]
STATUS_LAST = "failed"
INSTALLMENT_COUNTS = [3, 6, 12]

# Product attribute vocabularies.
INSURERS = [
    "Cedar Assurance",
    "Harbor Shield",
    "Lantern Indemnity",
    "Meridian Cover",
    "Nimbus Mutual",
    "Oakridge Underwriters",
    "Tern Insurance",
]
VEHICLE_TYPES = ["sedan", "suv", "motorcycle", "truck", "van"]
VEHICLE_USAGES = ["personal", "taxi", "cargo"]
NO_CLAIM_DISCOUNT_PCTS = [0, 5, 10, 15, 20, 30, 50, 70]
THIRD_COVERAGES = [500000000, 1000000000, 2000000000]
VEHICLE_MODELS = {
    "Daeil": ["Elanor", "Sorell", "Tesan"],
    "Hoshi": ["Corvan", "Kestrel", "Ridge 4", "Tundra Max"],
    "Kaito": ["Cerul", "Optix", "Spira"],
    "Karun Motors": ["Delvar", "Nasim 2", "Nasim Pars", "Sahra", "Tiva"],
    "Parvaz Auto": ["Pardis", "Rahe", "Shahab", "Tuka"],
}
VEHICLE_YEARS = (2005, 2024)
BODY_COVERAGES = [800000000, 1500000000, 3000000000]
PLAN_TIERS = ["bronze", "silver", "gold", "platinum"]
# Annual limit by plan tier, in PLAN_TIERS order.
ANNUAL_LIMITS = [200000000, 500000000, 1500000000, 5000000000]
NUM_INSURED = (1, 6)
PROPERTY_TYPES = ["apartment", "villa", "commercial", "warehouse"]
PROPERTY_AREA_M2 = (45, 600)
BUILDING_VALUE = (2000000000, 30000000000)
CONTENTS_VALUE = (200000000, 3000000000)
# Seconds from the purchase to the order row, and from the order row to its payment.
ORDER_DELAY_SECONDS = (1, 300)
PAYMENT_DELAY_SECONDS = (1, 120)


def _draw(salt: str, digits: int = 8) -> Column:
    return keyed_draw(salt, F.col("event_hash"), digits)


def _pick(salt: str, values: list) -> Column:
    """One of ``values`` by a keyed draw."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_draw(salt), F.lit(len(values))) + 1).cast("int"))


def _between(salt: str, low: int, high: int, digits: int = 8) -> Column:
    """An integer in [low, high] by a keyed draw (more hex digits for wide ranges)."""
    span = high - low + 1
    return (F.lit(low) + F.pmod(_draw(salt, digits), F.lit(span))).cast("bigint")


def _by_thresholds(salt: str, thresholds: list[tuple[str, int]], last: str) -> Column:
    pct = F.pmod(_draw(salt), F.lit(100))
    out = F.when(pct < thresholds[0][1], F.lit(thresholds[0][0]))
    for value, below in thresholds[1:]:
        out = out.when(pct < below, F.lit(value))
    return out.otherwise(F.lit(last))


def seed_payments(purchases: DataFrame) -> DataFrame:
    """One payment row per purchase: product, ids, money, method, status, instalments."""
    routed = purchases.select(
        "user_id",
        "session_id",
        "event_time",
        "event_hash",
        F.coalesce("premium_amount", F.lit(0).cast("bigint")).alias("premium_amount"),
        _by_thresholds("product", PRODUCT_THRESHOLDS, PRODUCT_LAST).alias("product_type"),
    )
    with_fin = dense_number(routed, ["event_time", "event_hash"], "financial_id")
    with_ids = dense_number(with_fin, ["event_time", "event_hash"], "order_id", group="product_type")
    with_ids = with_ids.withColumn("_discount_step", F.pmod(_draw("discount"), F.lit(DISCOUNT_STEPS)))
    premium = F.col("premium_amount")
    # Integer division, exact for any premium (no floating point).
    discount = F.expr(f"premium_amount * _discount_step div {DISCOUNT_SCALE}")
    tax = F.expr(f"premium_amount * {TAX_PERCENT} div 100")
    method = _pick("method", PAYMENT_METHODS)
    installments = F.when(method == F.lit("installments"), _pick("installments", INSTALLMENT_COUNTS)).otherwise(
        F.lit(1)
    )
    order_delay = _between("order_delay", *ORDER_DELAY_SECONDS)
    pay_delay = _between("payment_delay", *PAYMENT_DELAY_SECONDS)
    return with_ids.select(
        "financial_id",
        "order_id",
        "product_type",
        "user_id",
        "session_id",
        "event_time",
        "event_hash",
        premium.alias("premium_amount"),
        discount.cast("bigint").alias("discount_amount"),
        tax.cast("bigint").alias("tax_amount"),
        (premium + tax - discount).cast("bigint").alias("final_amount"),
        method.alias("payment_method"),
        _by_thresholds("status", STATUS_THRESHOLDS, STATUS_LAST).alias("payment_status"),
        installments.cast("int").alias("installments_count"),
        (F.col("event_time") + F.make_interval(secs=order_delay + pay_delay)).alias("created_at"),
        (F.col("event_time") + F.make_interval(secs=order_delay)).alias("_order_created_at"),
    )


def product_attributes(product: str) -> dict[str, Column]:
    """Attribute columns of one product, drawn from the order's fingerprint; dependent
    attributes (model from make, annual limit from tier) follow their parent."""
    if product == "third":
        return {
            "vehicle_type": _pick("vehicle_type", VEHICLE_TYPES),
            "vehicle_usage": _pick("vehicle_usage", VEHICLE_USAGES),
            "no_claim_discount_pct": _pick("no_claim_discount_pct", NO_CLAIM_DISCOUNT_PCTS).cast("int"),
            "coverage_amount": _pick("coverage_amount", THIRD_COVERAGES).cast("bigint"),
        }
    if product == "body":
        makes = list(VEHICLE_MODELS)
        make = _pick("vehicle_make", makes)
        models = F.create_map(
            *[x for m in makes for x in (F.lit(m), F.array(*[F.lit(v) for v in VEHICLE_MODELS[m]]))]
        )
        chosen = F.element_at(models, make)
        model = F.element_at(chosen, (F.pmod(_draw("vehicle_model"), F.size(chosen)) + 1).cast("int"))
        return {
            "vehicle_make": make,
            "vehicle_model": model,
            "vehicle_year": _between("vehicle_year", *VEHICLE_YEARS).cast("int"),
            "coverage_amount": _pick("coverage_amount", BODY_COVERAGES).cast("bigint"),
            "has_natural_disaster_cover": _between("has_natural_disaster_cover", 0, 1).cast("int"),
        }
    if product == "medical":
        tier_index = (F.pmod(_draw("plan_tier"), F.lit(len(PLAN_TIERS))) + 1).cast("int")
        return {
            "plan_tier": F.element_at(F.array(*[F.lit(t) for t in PLAN_TIERS]), tier_index),
            "num_insured": _between("num_insured", *NUM_INSURED).cast("int"),
            "has_dental": _between("has_dental", 0, 1).cast("int"),
            "has_vision": _between("has_vision", 0, 1).cast("int"),
            "annual_limit": F.element_at(F.array(*[F.lit(v) for v in ANNUAL_LIMITS]), tier_index).cast("bigint"),
        }
    if product == "fire":
        return {
            "property_type": _pick("property_type", PROPERTY_TYPES),
            "property_area_m2": _between("property_area_m2", *PROPERTY_AREA_M2).cast("int"),
            "building_value": _between("building_value", *BUILDING_VALUE, digits=12),
            "contents_value": _between("contents_value", *CONTENTS_VALUE, digits=12),
        }
    raise ValueError(f"unknown product {product!r}")


def seed_product_orders(payments: DataFrame, product: str) -> DataFrame:
    """The product table rows for the seeded payments of one product."""
    attrs = product_attributes(product)
    rows = payments.where(F.col("product_type") == F.lit(product))
    return rows.select(
        "order_id",
        "user_id",
        "session_id",
        "event_time",
        *[c.alias(name) for name, c in attrs.items()],
        _pick("insurer", INSURERS).alias("insurer"),
        F.col("_order_created_at").alias("created_at"),
        "event_hash",
    )


def attributes_long(orders: DataFrame, product: str) -> DataFrame:
    """One row per (order, attribute) with the value as decimal text; insurer included."""
    names = list(product_attributes(product)) + ["insurer"]
    pairs = F.array(*[F.struct(F.lit(n).alias("attribute"), F.col(n).cast("string").alias("value")) for n in names])
    return orders.select(
        F.lit(product).alias("product_type"), "order_id", F.inline(pairs)
    )
