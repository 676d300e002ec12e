"""Tables that are replaced by swapping in new data, never by overwriting in place.

A table root holds data folders and a small manifest (parquet, append-only) that maps
each part of the table (the whole table, or one month) to the folder holding its
current data. Publishing writes new data to a fresh folder first and appends manifest
rows only after the write succeeded, so readers see either the old or the new data and
a failed write leaves the table unchanged. Nothing being read is overwritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerlake.operators.versioning import latest_per_key

WHOLE = -1  # manifest part for a table that is not split by month
MANIFEST_SCHEMA = StructType(
    [
        StructField("part", LongType()),
        StructField("path", StringType()),
        StructField("published_at", TimestampType()),
    ]
)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no file has been written there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def new_folder(root: str, label: str) -> str:
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def record(spark: SparkSession, root: str, parts: dict[int, str]) -> None:
    """Append manifest rows pointing ``parts`` (part -> folder) at new folders."""
    now = datetime.now(timezone.utc)
    rows = [(int(p), path, now) for p, path in parts.items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(_manifest_path(root))


def manifest(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Current (part, folder) pairs: the newest manifest row per part. One row per
    month at most, so it is read to the driver."""
    rows = spark.read.parquet(_manifest_path(root))
    current = latest_per_key(rows, ["part"], [F.col("published_at").desc()])
    return sorted((r["part"], r["path"]) for r in current.collect())


def publish(df: DataFrame, root: str, writer=None) -> str:
    """Write ``df`` as the whole table's new data and swap it in."""
    folder = new_folder(root, "data")
    (writer(df) if writer else df.write).mode("errorifexists").parquet(folder)
    record(df.sparkSession, root, {WHOLE: folder})
    return folder


def read_current(spark: SparkSession, root: str, month_column: str | None = "month") -> DataFrame:
    """The table as its manifest names it: the whole-table folder, or every month's
    folder with the month restored as a column."""
    parts = manifest(spark, root)
    frames = []
    for part, path in parts:
        df = spark.read.parquet(path)
        if part != WHOLE and month_column:
            df = df.withColumn(month_column, F.lit(part).cast("int"))
        frames.append(df)
    if not frames:
        raise FileNotFoundError(f"table at {root} has nothing published")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
