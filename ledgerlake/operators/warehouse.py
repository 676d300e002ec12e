"""Several stored tables that are replaced together.

Each rebuild writes its tables to new folders. One small file then names all of them, so
readers of any session go from the old tables to the new ones at one moment; until it is
written, also after a failure, they read the old ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.monthly import read_months
from ledgerlake.operators.tables import read_if_stored

RECORD_SCHEMA = "generation string, published_at timestamp, table_name string, path string"


def _record_path(root: str) -> str:
    return f"{root.rstrip('/')}/_published"


#: Folders that this process has written, the only ones it may remove.
_own: set[str] = set()


class Generation:
    """Tables being written under ``root`` that nobody reads before ``publish``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.name = spark, root.rstrip("/"), uuid.uuid4().hex[:12]
        self.tables: dict[str, str] = {}

    def add(self, name: str, write: Callable[[str], None]) -> DataFrame:
        """Write a table with ``write(path)`` and read it back."""
        path = f"{self.root}/{name}/{self.name}"
        _own.add(path)
        write(path)
        self.tables[name] = path
        return read_months(self.spark, path)

    def publish(self) -> None:
        """Let all tables take the place of the former ones of their names."""
        now = datetime.now(timezone.utc)
        rows = [(self.name, now, name, path) for name, path in self.tables.items()]
        self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(_record_path(self.root))


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each table's current data lies: one row for each table and rebuild reaches the driver."""
    records = read_if_stored(spark, _record_path(root))
    if records is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    newest = records.groupBy("table_name").agg(F.max_by("path", F.struct("published_at", "generation")).alias("path"))
    return {r["table_name"]: r["path"] for r in newest.collect()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current data of one table, with rows that were appended to it since."""
    return read_months(spark, published(spark, root)[name])


def replaced(spark: SparkSession, root: str) -> list[str]:
    """Folders of former data that nobody reads any more and that still exist."""
    current = set(published(spark, root).values())
    former = {r["path"] for r in spark.read.parquet(_record_path(root)).select("path").distinct().collect()}
    return sorted(p for p in former - current if read_if_stored(spark, p) is not None)


def remove_own_replaced(spark: SparkSession, root: str) -> None:
    """Remove former data that this process wrote itself. Jobs still reading it will fail."""
    for path in replaced(spark, root):
        if path in _own:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            _own.discard(path)
