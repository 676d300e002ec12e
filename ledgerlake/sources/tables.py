"""Readers for parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import USERS_SCHEMA
from ledgerlake.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of a folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension with its declared column types."""
    users = read_table(spark, folder, "users")
    return users.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA.fields]
    )
