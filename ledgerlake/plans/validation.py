"""Validation jobs over the operational tables: payment rule violations (with a
quarantine table) and gaps between the sources and their change capture."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import mirrors
from ledgerlake.operators.denorm import product_orders
from ledgerlake.plans import inputs
from ledgerlake.schemas import PRODUCTS, SOURCE_TABLES, change_topic, table_columns
from ledgerlake.session import run_dir

# Allowed values of the payment rules.
PAYMENT_STATUSES = ["paid", "pending", "failed"]
INSTALLMENT_COUNTS = [3, 6, 12]
TAX_PERCENT = 9
MAX_DISCOUNT_PERCENT = 15


def payment_rule_breaks(payments: DataFrame, products: DataFrame) -> DataFrame:
    """``payments`` plus ``rules``: the sorted names of the rules each row breaks.

    ``products`` is one row per (product_type, order_id) of the product tables; the
    lookup is a left join on that key, so only the named product's table can match."""
    known = products.select("product_type", "order_id", F.lit(True).alias("_has_order"))
    p, tax, disc, final = (F.col(c) for c in ("premium_amount", "tax_amount", "discount_amount", "final_amount"))
    method, count = F.col("payment_method"), F.col("installments_count")
    checks = {
        "final": final != p + tax - disc,
        "tax": tax != F.expr(f"premium_amount * {TAX_PERCENT} div 100"),
        "discount": (disc < 0) | (disc * 100 > p * MAX_DISCOUNT_PERCENT),
        "installments": F.when(method == F.lit("installments"), ~count.isin(INSTALLMENT_COUNTS)).otherwise(
            count != 1
        ),
        "status": ~F.col("payment_status").isin(PAYMENT_STATUSES),
        "product": ~F.col("product_type").isin(PRODUCTS),
        "no_order": F.col("_has_order").isNull(),
    }
    flagged = payments.join(known, ["product_type", "order_id"], "left")
    rules = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    )
    return flagged.withColumn("rules", rules).drop("_has_order")


@inputs.shared
def split_payments(spark: SparkSession, folder: str, quarantine: str | None = None):
    """Validate source payments: write breaking rows with their rules to a quarantine
    table and return ``(violations, clean)``; clean rows pass on unchanged."""
    pays = inputs.source_table(spark, folder, "financial_order")
    products = product_orders({p: inputs.source_table(spark, folder, f"{p}_order") for p in PRODUCTS})
    flagged = payment_rule_breaks(pays, products)
    broken = flagged.where(F.size("rules") > 0)
    quarantine = quarantine or f"{run_dir(spark, 'payment-quarantine')}/financial_order_quarantine"
    # A new quarantine folder per run; an existing one is never overwritten.
    broken.write.mode("errorifexists").parquet(quarantine)
    stored = spark.read.parquet(quarantine)
    violations = stored.select("financial_id", F.explode("rules").alias("rule"))
    clean = flagged.where(F.size("rules") == 0).select(*pays.columns)
    return violations, clean


@inputs.shared
def financial_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per source payment and money or payment rule it breaks."""
    violations, _ = split_payments(spark, folder)
    return violations


def _comparable(col: str, kind: str) -> F.Column:
    if kind == "epoch_ms":
        return F.date_trunc("second", F.col(col))
    return F.col(col)


def capture_gaps_for(source: DataFrame, accepted: DataFrame, table: str, key: str) -> DataFrame:
    """Keys of one table that the change capture missed ('missing'), invented
    ('extra') or carried with different values ('changed').

    Identical redeliveries are collapsed before the join, so a key with many copies
    meets its one source row only once per distinct message."""
    cols = table_columns(table)
    src = source.select(*[_comparable(c, k).alias(c) for c, k in cols.items()])
    msgs = accepted.select(*cols).distinct()
    src_tagged = src.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    joined = msgs.join(src_tagged, msgs[key] == src_tagged[f"s_{key}"], "left")
    differs = reduce(
        lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in cols]
    )
    per_key = joined.groupBy(key).agg(
        F.max(F.col(f"s_{key}").isNotNull()).alias("in_source"),
        F.max(differs).alias("differs"),
    )
    found = per_key.select(
        F.col(key).alias("id"),
        F.when(~F.col("in_source"), F.lit("extra"))
        .when(F.col("differs"), F.lit("changed"))
        .alias("kind"),
    ).where(F.col("kind").isNotNull())
    missing = src.join(msgs.select(key), key, "left_anti").select(
        F.col(key).alias("id"), F.lit("missing").alias("kind")
    )
    return found.unionByName(missing).select(F.lit(table).alias("source_table"), "id", "kind")


@inputs.shared
def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows the change capture missed, captured keys with no source row, and
    keys whose captured values differ from the source, for all five tables."""
    parts = []
    for table, key in SOURCE_TABLES.items():
        decoded = mirrors.decode_changes(inputs.change_log(spark, folder, change_topic(table)), table)
        parts.append(
            capture_gaps_for(
                inputs.source_table(spark, folder, table),
                mirrors.accepted_changes(decoded, table),
                table,
                key,
            )
        )
    return reduce(DataFrame.unionByName, parts)
