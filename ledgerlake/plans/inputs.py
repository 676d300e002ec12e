"""Shared inputs of the named jobs: the tables of a folder and the layers derived from
them (decoded events, raw rows, latest view, purchases, mirrors).

Within one job (a function decorated with ``shared``), each layer is built once and
handed to every branch that needs it, so a plan reading the same layer twice holds one
subtree (Spark reuses its exchanges) and the driver builds it once. Nothing is kept
between jobs, so every job sees the folder's files as they are when it starts.
"""

from __future__ import annotations

import functools
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import denorm, mirrors
from ledgerlake.operators import events as ev
from ledgerlake.operators.joins import fits_broadcast
from ledgerlake.operators.monthly import read_months
from ledgerlake.operators.partitioning import spread
from ledgerlake.operators.warehouse import published
from ledgerlake.schemas import EVENTS_TOPIC, KIND_TYPES, PRODUCTS, change_topic, table_columns, wide_columns
from ledgerlake.session import prepare, table_path
from ledgerlake.sources import read_log, read_table, read_users


# Root of the wide table that ``orders.purchase_denorm`` stored. Reports, checks and
# analyst views of a session with this setting read it and build nothing from the logs.
WIDE_TABLE_SETTING = "ledgerlake.wideTable"

# Root at which a rebuild published all stored tables. The latest events, the mirrors and the
# wide table of a session with this setting come from there, and no log is decoded for them.
WAREHOUSE_SETTING = "ledgerlake.warehouse"

# Layers of the job running in this thread (jobs in parallel threads do not mix).
_current = threading.local()


def shared(job):
    """Decorator: layers built while ``job`` runs are built once and shared."""

    @functools.wraps(job)
    def run(*args, **kwargs):
        if getattr(_current, "layers", None) is not None:
            return job(*args, **kwargs)
        _current.layers = {}
        try:
            return job(*args, **kwargs)
        finally:
            _current.layers = None

    return run


def _layer(builder):
    """Memoise a layer builder for the duration of the current job."""

    @functools.wraps(builder)
    def build(*args):
        layers = getattr(_current, "layers", None)
        if layers is None:
            return builder(*args)
        key = (builder.__name__, id(args[0]), *args[1:])
        if key not in layers:
            layers[key] = builder(*args)
        return layers[key]

    return build


@_layer
def event_log(spark: SparkSession, folder: str, topic: str | None = EVENTS_TOPIC) -> DataFrame:
    """Messages of the events topic (or every topic with ``topic=None``), spread over
    the cluster's cores before decoding."""
    prepare(spark)
    return spread(read_log(spark, table_path(folder, "event_log"), topic))


@_layer
def _whole_change_log(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return spread(read_log(spark, table_path(folder, "change_log")))


@_layer
def change_log(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Messages of the change topics, or of one topic, spread before decoding.

    The log is read and spread once per job and the topic selected after, so the five
    topic decodes of one plan share one exchange; when no spread is needed the topic
    filter goes straight to the scan."""
    log = _whole_change_log(spark, folder)
    return log if topic is None else log.where(F.col("topic") == F.lit(topic))


@_layer
def users(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_users(spark, folder)


@_layer
def users_fit_broadcast(spark: SparkSession, folder: str) -> bool:
    """Whether the user dimension may be broadcast, checked once per job."""
    return fits_broadcast(users(spark, folder))


@_layer
def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.decode_events(event_log(spark, folder))


@_layer
def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the raw events table holds after ingesting the whole log."""
    return ev.raw_event_rows(event_log(spark, folder), users(spark, folder), users_fit_broadcast(spark, folder))


@_layer
def _published(spark: SparkSession, root: str) -> dict[str, str]:
    return published(spark, root)


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    """A published table, if the session names a root."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if not root:
        return None
    prepare(spark)
    return read_months(spark, _published(spark, root)[table])


@_layer
def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each event, with stored defaults, and ``version_time``."""
    stored = _stored(spark, "raw_user_events")
    return ev.latest_raw_events(raw_rows(spark, folder) if stored is None else stored)


@_layer
def latest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each purchase event.

    The event type is part of the fingerprint, so every version of a key has the same
    type: keeping purchases before the user join and the latest-per-key step gives the
    same rows while joining and ranking only the purchases."""
    stored = _stored(spark, "raw_user_events")
    if stored is not None:
        return ev.latest_raw_events(ev.purchases(stored))
    valid = ev.valid_events(decoded_events(spark, folder))
    buys = valid.where(ev.is_purchase())
    enriched = ev.enrich_with_users(buys, users(spark, folder), users_fit_broadcast(spark, folder))
    return ev.latest_raw_events(ev.apply_stored_defaults(enriched))


@_layer
def mirror_versions(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Accepted change messages of one operational table, as typed versions."""
    decoded = mirrors.decode_changes(change_log(spark, folder, change_topic(table)), table)
    return mirrors.accepted_changes(decoded, table)


@_layer
def mirror_latest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Current mirror of one operational table: newest accepted version per key."""
    stored = _stored(spark, f"{table}_mirror")
    if stored is not None:
        return stored
    return mirrors.latest_mirror(mirror_versions(spark, folder, table), table)


@_layer
def product_mirrors(spark: SparkSession, folder: str) -> DataFrame:
    """The four current product mirrors as one keyed, prefixed table."""
    return denorm.product_orders(
        {p: mirror_latest(spark, folder, f"{p}_order") for p in PRODUCTS}
    )


@_layer
def wide_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The wide purchase table: the stored one if the session names it, else built from
    the whole input."""
    table = _stored(spark, "purchase_enriched_denorm")
    if table is not None:
        return table.select(*wide_columns())
    stored = spark.conf.get(WIDE_TABLE_SETTING, None)
    if stored:
        prepare(spark)
        return denorm.read_wide(spark, stored).select(*wide_columns())
    return built_wide_purchases(spark, folder)


@_layer
def built_wide_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The wide purchase table, built from the logs."""
    return denorm.wide_rows(
        latest_purchases(spark, folder),
        mirror_latest(spark, folder, "financial_order"),
        product_mirrors(spark, folder),
    )


@_layer
def measured(spark: SparkSession, folder: str) -> dict:
    """What checks have measured on the folder's tables, so that a job which runs the suite
    at several times reads them once."""
    return {}


@_layer
def source_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """An operational table with its declared columns."""
    prepare(spark)
    df = read_table(spark, folder, table)
    return df.select(*[F.col(c).cast(KIND_TYPES[k]).alias(c) for c, k in table_columns(table).items()])


@_layer
def source_table_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as stored."""
    prepare(spark)
    return read_table(spark, folder, name)
