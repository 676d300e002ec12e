"""Analytical reports over the event and order layers.

All are aggregates planned as partial-then-final hash (or sort) aggregates, so a hot
user, city, session or day is combined on the map side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import month_number
from ledgerlake.functions.text import spelling_key
from ledgerlake.operators import events as ev
from ledgerlake.operators.joins import join_dimension
from ledgerlake.plans import inputs
from ledgerlake.schemas import PRODUCTS

TOP_USERS = 100


def _zero(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


@inputs.shared
def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quote-to-purchase funnel per channel over the latest events.

    A session is a (user_id, session_id) pair; its day and channel are those of its
    earliest event (ties: smallest event_hash)."""
    latest = inputs.latest_events(spark, folder)
    sessions = latest.groupBy("user_id", "session_id").agg(
        F.min(F.struct("event_time", "event_hash", "channel")).alias("first"),
        F.max(F.col("event_type") == F.lit("quote_view")).alias("quoted"),
        F.max(F.col("event_type") == F.lit("click")).alias("clicked"),
        F.max(F.col("event_type") == F.lit("purchase")).alias("purchased"),
    )
    daily = sessions.groupBy(
        F.to_date(F.col("first.event_time")).alias("day"),
        F.col("first.channel").alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("quoted").alias("quoted"),
        F.count_if("clicked").alias("clicked"),
        F.count_if("purchased").alias("purchased"),
    )
    return daily.withColumn(
        "purchase_rate", (F.col("purchased") / F.col("sessions")).cast("double")
    )


@inputs.shared
def event_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late events reach the log (broker time minus event time), by event type."""
    parsed = ev.valid_events(inputs.decoded_events(spark, folder))
    delay_us = F.unix_micros("log_time") - F.unix_micros("event_time")
    second = 1_000_000
    bucket = (
        F.when(delay_us < 0, "early")
        .when(delay_us < 60 * second, "under_1m")
        .when(delay_us < 3600 * second, "under_1h")
        .when(delay_us < 86400 * second, "under_1d")
        .otherwise("over_1d")
    )
    return parsed.groupBy("event_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.floor(F.max(delay_us) / F.lit(second)).cast("bigint").alias("max_delay_seconds"),
    )


@inputs.shared
def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: messages, distinct events, extra copies and events whose copies
    carry more than one premium (NULL counting as a value)."""
    parsed = ev.valid_events(inputs.decoded_events(spark, folder))
    p = F.col("premium_amount")
    per_event = parsed.groupBy("event_time", "event_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(p).alias("low"),
        F.max(p).alias("high"),
        F.count(p).alias("with_premium"),
    )
    corrected = (F.col("low") < F.col("high")) | (
        (F.col("with_premium") > 0) & (F.col("with_premium") < F.col("copies"))
    )
    daily = per_event.groupBy(F.to_date("event_time").alias("day")).agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(corrected).alias("corrected"),
    )
    return daily.select(
        "day",
        "messages",
        "events",
        (F.col("messages") - F.col("events")).alias("extra_copies"),
        "corrected",
    )


@inputs.shared
def unknown_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity of user ids absent from the user dimension (NULL ids included)."""
    latest = inputs.latest_events(spark, folder)
    known = inputs.users(spark, folder).select("user_id")
    unknown = join_dimension(latest, known, "user_id", "left_anti")
    is_purchase = F.col("event_type") == F.lit("purchase")
    return unknown.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(
            F.sum(F.when(is_purchase, F.col("premium_amount"))), F.lit(0).cast("bigint")
        ).alias("purchase_premium"),
    )


@inputs.shared
def top_users_by_premium(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 users with the largest total purchase premium, ranked.

    Per-user totals are a partial aggregate; the top 100 is taken per partition and
    merged, so only 100 rows per task travel."""
    per_user = (
        inputs.latest_purchases(spark, folder)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), _zero("premium_amount").alias("total_premium"))
    )
    order = [F.col("total_premium").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(TOP_USERS)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "purchases",
        "total_premium",
    )


@inputs.shared
def user_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first and last purchase, purchases, premium, collected amount and
    distinct products, from the wide table."""
    wide = inputs.wide_purchases(spark, folder)
    return wide.groupBy("user_id").agg(
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        _zero("premium_amount").alias("total_premium"),
        _zero("final_amount").alias("total_final"),
        F.count_distinct("product_type").alias("products"),
    )


@inputs.shared
def signup_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of known users by signup-month cohort and purchase month, with the
    cohort's size."""
    users = inputs.users(spark, folder).select(
        "user_id", month_number(F.col("signup_date")).alias("cohort_month")
    )
    buys = join_dimension(
        inputs.latest_purchases(spark, folder).select("user_id", "event_time", "premium_amount"),
        users,
        "user_id",
        "inner",
    )
    grid = buys.groupBy("cohort_month", month_number(F.col("event_time")).alias("purchase_month")).agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("purchases"),
        _zero("premium_amount").alias("total_premium"),
    )
    # One row per signup month: bounded by the calendar, not by the data.
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return grid.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "purchase_month", "cohort_size", "buyers", "purchases", "total_premium"
    )


@inputs.shared
def city_revenue_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue per city with spelling variants merged (Unicode composition,
    surrounding blanks and case ignored).

    Purchases are first reduced per (stored city, user). The spelling key is computed
    once per distinct city of the user dimension (plus '' for unknown users), never
    per event, and joined to the reduced rows."""
    per_city_user = (
        inputs.latest_purchases(spark, folder)
        .groupBy("city", "user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), _zero("premium_amount").alias("premium"))
    )
    cities = inputs.users(spark, folder).select("city").union(spark.range(1).select(F.lit("").alias("city")))
    keys = cities.distinct().select("city", spelling_key(F.col("city")).alias("city_key"))
    keyed = join_dimension(per_city_user, keys, "city", "inner")
    return keyed.groupBy("city_key").agg(
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("premium").alias("total_premium"),
    )


@inputs.shared
def insurer_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each insurer's monthly share of policies and premium within its product."""
    wide = inputs.wide_purchases(spark, folder)
    per = wide.groupBy(
        month_number(F.col("event_time")).alias("month"), "product_type", "insurer"
    ).agg(F.count(F.lit(1)).alias("policies"), _zero("premium_amount").alias("premium"))
    # Windows run over the aggregated rows: a handful per (month, product).
    group = Window.partitionBy("month", "product_type")
    product_premium = F.sum("premium").over(group)
    return per.select(
        "month",
        "product_type",
        "insurer",
        "policies",
        (F.col("policies") / F.sum("policies").over(group)).cast("double").alias("share"),
        F.when(product_premium != 0, F.col("premium") / product_premium)
        .cast("double")
        .alias("premium_share"),
    )


@inputs.shared
def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user_id, session_id): events, first and last event, duration and purchase
    value. Session ids are compared whole, however long."""
    latest = inputs.latest_events(spark, folder)
    is_purchase = F.col("event_type") == F.lit("purchase")
    stats = latest.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(
            F.sum(F.when(is_purchase, F.col("premium_amount"))), F.lit(0).cast("bigint")
        ).alias("purchase_premium"),
    )
    duration = (F.unix_seconds("last_event") - F.unix_seconds("first_event")).cast("bigint")
    return stats.select(
        "user_id",
        "session_id",
        "events",
        "first_event",
        "last_event",
        duration.alias("duration_seconds"),
        "purchases",
        "purchase_premium",
    )


# Relative standard deviation of the distinct-user sketch (HyperLogLog++).
DISTINCT_USERS_RSD = 0.01


@inputs.shared
def approx_distinct_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active users per event hour and channel, with exact event
    counts. A fixed-size sketch per group keeps memory flat however many users."""
    parsed = ev.valid_events(inputs.decoded_events(spark, folder)).where(
        F.col("user_id").isNotNull()
    )
    return parsed.groupBy(
        F.date_trunc("hour", F.col("event_time")).alias("window_start"), "channel"
    ).agg(
        F.approx_count_distinct("user_id", DISTINCT_USERS_RSD).alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


# Rank accuracy of the premium quantile sketch: error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


@inputs.shared
def premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile premium per month and product."""
    wide = inputs.wide_purchases(spark, folder)
    q = F.percentile_approx("premium_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = wide.groupBy(month_number(F.col("event_time")).alias("month"), "product_type").agg(
        F.count(F.lit(1)).alias("policies"), q.alias("q")
    )
    return per.select(
        "month",
        "product_type",
        "policies",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


@inputs.shared
def product_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly policies, premium, discounts, tax and collected amount per product and
    insurer ('' when the product row is missing)."""
    wide = inputs.wide_purchases(spark, folder)
    return wide.groupBy(
        month_number(F.col("event_time")).alias("month"), "product_type", "insurer"
    ).agg(
        F.count(F.lit(1)).alias("policies"),
        _zero("premium_amount").alias("total_premium"),
        _zero("discount_amount").alias("total_discount"),
        _zero("tax_amount").alias("total_tax"),
        _zero("final_amount").alias("total_final"),
        F.coalesce(
            F.sum(F.when(F.col("payment_status") == F.lit("paid"), F.col("final_amount"))),
            F.lit(0).cast("bigint"),
        ).alias("paid_final"),
    )


@inputs.shared
def quote_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the last quote its buyer saw in the same session: how many
    quotes came before, how long the buyer took and how the price changed.

    A price change is NULL without a quote, or when the quote showed no price (0). One
    ordered pass over each session that has a purchase, so no purchase-quote pairs are
    built; events that belong to no session skip it."""
    kinds = ["purchase", "quote_view"]
    events = inputs.latest_events(spark, folder).where(F.col("event_type").isin(kinds))
    is_quote = F.col("event_type") == F.lit("quote_view")
    in_session = F.col("user_id").isNotNull() & (F.col("session_id") != F.lit(""))
    so_far = (
        Window.partitionBy("user_id", "session_id")
        .orderBy("event_time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote = F.when(is_quote, F.struct("event_time", "event_hash", "premium_amount"))
    traced = events.where(in_session).withColumns(
        {"quotes": F.count(quote).over(so_far), "quote": F.max(quote).over(so_far)}
    )
    alone = events.where(~in_session).withColumns({"quotes": F.lit(0).cast("bigint"), "quote": F.lit(None)})
    shown = F.nullif(F.col("quote.premium_amount"), F.lit(0))
    return (
        traced.unionByName(alone)
        .where(ev.is_purchase())
        .select(
            "event_time",
            "event_hash",
            "user_id",
            "premium_amount",
            "quotes",
            F.col("quote.event_time").alias("quote_time"),
            F.col("quote.premium_amount").alias("quote_premium"),
            (F.unix_seconds("event_time") - F.unix_seconds("quote.event_time")).alias("wait_seconds"),
            (F.col("premium_amount") - shown).alias("price_change"),
        )
    )


@inputs.shared
def revenue_development(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's purchase revenue looked at the end of every later day on which
    more of its messages arrived: late events add to it, corrections change it.

    Each purchase is reduced to its newest message per arrival day and then to what that
    day changed; the daily changes are summed and run up per event day, so nothing is
    recomputed for each report date."""
    buys = ev.valid_events(inputs.decoded_events(spark, folder)).where(ev.is_purchase())
    premium = F.coalesce("premium_amount", F.lit(0).cast("bigint"))
    position = F.struct("log_time", "log_partition", "log_offset")
    per_day = buys.groupBy("event_time", "event_hash", F.to_date("log_time").alias("known_day")).agg(
        F.max_by(premium, position).alias("premium")
    )
    versions = Window.partitionBy("event_time", "event_hash").orderBy("known_day")
    before = F.lag("premium").over(versions)
    changes = per_day.select(
        F.to_date("event_time").alias("event_day"),
        "known_day",
        before.isNull().cast("bigint").alias("added"),
        (F.col("premium") - F.coalesce(before, F.lit(0))).alias("change"),
    )
    daily = changes.groupBy("event_day", "known_day").agg(
        F.sum("added").alias("added"), F.sum("change").alias("premium_change")
    )
    # One row per arrival day meets in each window partition.
    so_far = Window.partitionBy("event_day").orderBy("known_day")
    return daily.select(
        "event_day",
        "known_day",
        F.sum("added").over(so_far).alias("purchases"),
        F.sum("premium_change").over(so_far).alias("total_premium"),
        "premium_change",
    )


@inputs.shared
def open_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Users who saw a price and have bought nothing since, with their last such quote.

    Purchases are first reduced to each user's last one; a user with very many quotes is
    split by the join's skew handling and combined before the final aggregate."""
    bought = inputs.latest_purchases(spark, folder).groupBy("user_id").agg(F.max("event_time").alias("last_purchase"))
    quotes = inputs.latest_events(spark, folder).where(
        "event_type = 'quote_view' and premium_amount > 0 and user_id is not null"
    )
    still_open = F.col("last_purchase").isNull() | (F.col("event_time") > F.col("last_purchase"))
    shown = F.struct("event_time", "event_hash", "premium_amount", "channel", "city", "device_type")
    return (
        quotes.join(bought, "user_id", "left")
        .where(still_open)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("open_quotes"), F.max(shown).alias("last"), F.min("premium_amount").alias("lowest_premium"))
        .select(
            "user_id",
            "open_quotes",
            F.col("last.event_time").alias("quote_time"),
            F.col("last.premium_amount").alias("quote_premium"),
            "lowest_premium",
            "last.channel",
            "last.city",
            "last.device_type",
        )
    )


# A purchase is enriched in time when its last input arrives within so many seconds.
ENRICHED_IN_TIME_SECONDS = 300


@inputs.shared
def enrichment_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How long purchases take until all their inputs have arrived, by day and by the
    input that came last: the event itself, its payment or its product order."""
    first = F.min("log_time")
    seen = ev.valid_events(inputs.decoded_events(spark, folder)).where(ev.is_purchase())
    events = seen.groupBy("event_time", "event_hash").agg(first.alias("event"))
    payments = inputs.mirror_versions(spark, folder, "financial_order").groupBy("financial_id").agg(first.alias("payment"))
    orders = [
        inputs.mirror_versions(spark, folder, f"{p}_order").select(F.lit(p).alias("product_type"), "order_id", "log_time")
        for p in PRODUCTS
    ]
    products = reduce(DataFrame.unionByName, orders).groupBy("product_type", "order_id").agg(first.alias("product"))
    last = F.greatest("event", "payment", "product")
    delays = (
        inputs.wide_purchases(spark, folder)
        .select("event_time", "event_hash", "financial_id", "product_type", "order_id")
        .join(events, ["event_time", "event_hash"], "left")
        .join(payments, "financial_id", "left")
        .join(products, ["product_type", "order_id"], "left")
        .select(
            F.to_date("event_time").alias("day"),
            F.when(F.col("event") == last, "event").when(F.col("payment") == last, "payment").otherwise("product").alias("last_input"),
            (F.unix_seconds(last) - F.unix_seconds("event_time")).alias("delay"),
        )
    )
    return delays.groupBy("day", "last_input").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("delay") <= ENRICHED_IN_TIME_SECONDS).alias("on_time"),
        F.expr("percentile_disc(0.95) within group (order by delay)").cast("bigint").alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )
