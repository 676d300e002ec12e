"""Keep the wide purchase table current whatever order purchases, payments and product
rows arrive in, with no time limit.

One streaming query reads the events log and the change log together, so a single
writer sees all three kinds of input and no race lets each side miss the other. Each
micro-batch:

1. appends its new purchases to a state table bucketed by (user_id, session_id), and its
   payment and product versions to tables bucketed by (order_id, product_type);
2. collects the affected sessions: those of new purchases, and every session that any
   version of a changed order's payment has named;
3. re-enriches the stored purchases of those sessions against the newest payment and
   product versions, looked up by order in the touched buckets only;
4. appends the resulting wide rows with ``_ingested_at``; a purchase without a payment
   gets a withdrawal, since its payment may have moved to another session.

Readers take the newest row per (event_time, event_hash) and leave withdrawn ones out; a
late product row replaces the defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import denorm, mirrors
from ledgerlake.operators import events as ev
from ledgerlake.operators.joins import fits_broadcast, join_dimension
from ledgerlake.operators.partitioning import spread
from ledgerlake.operators.tables import read_if_stored
from ledgerlake.operators.versioning import latest_per_key
from ledgerlake.schemas import EVENTS_TOPIC, FINANCIAL_KEY, PRODUCTS, RAW_EVENT_KEY, change_topic, wide_columns
from ledgerlake.session import prepare
from ledgerlake.sources import stream_log
from ledgerlake.streaming.common import run_foreach_batch

# State tables are split into this many buckets of their key unless the job says
# otherwise; the count is fixed for the life of a state folder.
STATE_BUCKETS = 32
PAIR = ["user_id", "session_id"]


def _bucket(key: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


class ConvergeState:
    """Paths of the job's state and output tables under one root."""

    def __init__(self, root: str, buckets: int = STATE_BUCKETS):
        self.root = root.rstrip("/")
        self.buckets = buckets

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def purchases(self) -> str:
        return self.table("purchases")

    @property
    def payments(self) -> str:
        return self.table("payments_by_order")

    @property
    def session_orders(self) -> str:
        return self.table("orders_by_session")

    def products(self, product: str) -> str:
        return self.table(f"{product}_by_order")

    @property
    def wide(self) -> str:
        return self.table("purchase_enriched_denorm")


def _append(df: DataFrame, path: str, key: list[str], buckets: int) -> None:
    """Append rows to a bucketed state table: one file per bucket per batch."""
    bucketed = df.withColumn("bucket", _bucket(key, buckets))
    bucketed.repartition(buckets, "bucket").write.mode("append").partitionBy("bucket").parquet(path)


def _lookup(spark: SparkSession, path: str, keys: DataFrame, key: list[str], buckets: int) -> DataFrame | None:
    """The stored rows of ``keys``, or None if the table has none yet."""
    df = read_if_stored(spark, path)
    if df is None:
        return None
    # One row per touched bucket reaches the driver; the literal list prunes the scan.
    touched = [r[0] for r in keys.select(_bucket(key, buckets)).distinct().collect()]
    return join_dimension(df.where(F.col("bucket").isin(touched)).drop("bucket"), keys, key, "left_semi")


def converge_handler(state: ConvergeState, users: DataFrame, broadcast_users: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        cached = spread(batch).persist()
        held = [cached]
        try:
            events = cached.where(F.col("topic") == F.lit(EVENTS_TOPIC))
            # Each decoded input feeds both the state append and the affected pairs.
            new_buys = ev.purchases(ev.raw_event_rows(events, users, broadcast=broadcast_users)).persist()
            new_pays = mirrors.accepted_changes(
                mirrors.decode_changes(cached, "financial_order"), "financial_order"
            ).persist()
            new_products = {
                p: mirrors.accepted_changes(mirrors.decode_changes(cached, f"{p}_order"), f"{p}_order")
                .withColumn("product_type", F.lit(p))
                .persist()
                for p in PRODUCTS
            }
            held += [new_buys, new_pays, *new_products.values()]
            changed = [d.select(*FINANCIAL_KEY) for d in (new_pays, *new_products.values())]
            orders = reduce(DataFrame.unionByName, changed).distinct().persist()
            held.append(orders)
            n = state.buckets
            _append(new_buys, state.purchases, PAIR, n)
            _append(new_pays, state.payments, FINANCIAL_KEY, n)
            _append(new_pays.select(*PAIR, *FINANCIAL_KEY).distinct(), state.session_orders, PAIR, n)
            for p, d in new_products.items():
                _append(d, state.products(p), FINANCIAL_KEY, n)
            affected = new_buys.select(*PAIR)
            payments = _lookup(spark, state.payments, orders, FINANCIAL_KEY, n)
            if payments is not None:
                affected = affected.unionByName(payments.select(*PAIR))
            affected = affected.distinct().persist()
            held.append(affected)
            _reenrich(spark, state, affected, batch_id)
        finally:
            for df in held:
                df.unpersist()

    return handle


def _reenrich(spark: SparkSession, state: ConvergeState, affected: DataFrame, batch_id: int) -> None:
    purchases = _lookup(spark, state.purchases, affected, PAIR, state.buckets)
    session_orders = _lookup(spark, state.session_orders, affected, PAIR, state.buckets)
    if purchases is None or session_orders is None:
        return
    buys = ev.latest_raw_events(purchases)
    keys = session_orders.select(*FINANCIAL_KEY).distinct()
    by_order = lambda path: _lookup(spark, path, keys, FINANCIAL_KEY, state.buckets)
    # The newest version of each order's payment, wherever its session is now.
    pays = mirrors.latest_mirror(by_order(state.payments), "financial_order")
    orders = {}
    for p in PRODUCTS:
        versions = by_order(state.products(p))
        if versions is not None:
            orders[p] = mirrors.latest_mirror(versions, f"{p}_order")
    if not orders:
        orders = {"third": spark.createDataFrame([], "order_id bigint, vehicle_type string, vehicle_usage string, "
                                                     "no_claim_discount_pct int, coverage_amount bigint, insurer string")}
    products = denorm.product_orders(orders)
    wide = buys.select(*RAW_EVENT_KEY).join(denorm.wide_rows(buys, pays, products), RAW_EVENT_KEY, "left")
    wide = wide.withColumns({
        "_withdrawn": F.col("financial_id").isNull(),
        "_ingested_at": F.current_timestamp(),
        "_batch": F.lit(batch_id).cast("bigint"),
    })
    wide.write.mode("append").parquet(state.wide)


def start_converge(
    spark: SparkSession,
    event_log_path: str,
    change_log_path: str,
    users: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "10 seconds",
    buckets: int = STATE_BUCKETS,
    event_source: DataFrame | None = None,
    change_source: DataFrame | None = None,
) -> StreamingQuery:
    """One writer over the events topic and the payment and product change topics.
    ``buckets`` splits each state table by its key; size it to the state (a few
    hundred MB per bucket) and keep it for the life of ``root``."""
    prepare(spark)
    topics = [change_topic("financial_order")] + [change_topic(f"{p}_order") for p in PRODUCTS]
    events = event_source if event_source is not None else stream_log(
        spark, event_log_path, EVENTS_TOPIC, max_files_per_trigger
    )
    changes = change_source if change_source is not None else stream_log(
        spark, change_log_path, None, max_files_per_trigger
    )
    changes = changes.where(F.col("topic").isin(topics))
    handler = converge_handler(ConvergeState(root, buckets), users, fits_broadcast(users))
    return run_foreach_batch(
        events.unionByName(changes), handler, checkpoint, available_now=available_now,
        processing_time=processing_time,
    )


def read_converged(spark: SparkSession, root: str) -> DataFrame:
    """Newest wide row per (event_time, event_hash), without purchases that lost their payment."""
    wide = spark.read.parquet(ConvergeState(root).wide)
    newest = [F.col("_batch").desc_nulls_last(), F.col("_ingested_at").desc_nulls_last()]
    latest = latest_per_key(wide, RAW_EVENT_KEY, newest)
    return latest.where(~F.col("_withdrawn")).select(*wide_columns())
