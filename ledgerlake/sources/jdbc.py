"""Operational tables over JDBC: the user dimension, cursor reads and appends.

Reads push the cursor predicate into the database's WHERE clause and split the rows
into ranges of the cursor column, so each task fetches its own slice with a large
fetch size. Writes batch inserts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import USERS_SCHEMA, table_columns

FETCH_SIZE = 10000
WRITE_BATCH = 5000


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = FETCH_SIZE,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A table (or a parenthesised query) over JDBC, optionally read in ``partitions``
    ranges of ``split_column`` between ``lower`` and ``upper``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column and partitions and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", int(lower))
            .option("upperBound", int(upper))
            .option("numPartitions", int(partitions))
        )
    return reader.load()


def read_users_jdbc(spark: SparkSession, url: str, table: str = "users", properties=None) -> DataFrame:
    """The user dimension with its declared column types."""
    df = read_jdbc(spark, url, table, properties)
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[f.name]).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA.fields])


def read_above_cursor(
    spark: SparkSession,
    url: str,
    table: str,
    cursor_column: str,
    last: int,
    properties=None,
    partitions: int | None = None,
) -> DataFrame:
    """Rows of ``table`` whose cursor exceeds ``last``, with the table's declared
    columns. The predicate is evaluated by the database; with ``partitions`` the rows
    are fetched in that many cursor ranges (bounds from one MIN/MAX query)."""
    lower = upper = None
    if partitions:
        bounds = read_jdbc(
            spark,
            url,
            f'(SELECT MIN("{cursor_column}") AS lo, MAX("{cursor_column}") AS hi FROM {table} '
            f'WHERE "{cursor_column}" > {int(last)}) bounds',
            properties,
        ).first()
        lower, upper = bounds[0], bounds[1]
    df = read_jdbc(spark, url, table, properties, split_column=cursor_column if lower is not None else None,
                   lower=lower, upper=upper, partitions=partitions)
    cols = {c.lower(): c for c in df.columns}
    kinds = table_columns(table.lower()) if table.lower() in _KNOWN else {}
    typed = df.select(
        *[F.col(cols[c]).cast(_spark_type(k)).alias(c) for c, k in kinds.items()]
    ) if kinds else df
    return typed.where(F.col(cursor_column) > F.lit(int(last)))


_KNOWN = {"third_order", "body_order", "medical_order", "fire_order", "financial_order"}


def _spark_type(kind: str) -> str:
    return {"int": "bigint", "int32": "int", "string": "string", "epoch_ms": "timestamp", "time_text": "timestamp"}[kind]


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties=None,
               batch_size: int = WRITE_BATCH, isolation: str = "READ_COMMITTED") -> None:
    """Append (or replace, with ``mode='overwrite'`` and truncation) a table over JDBC."""
    writer = (
        df.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", batch_size).option("isolationLevel", isolation)
    )
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
