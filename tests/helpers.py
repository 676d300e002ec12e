"""Test helpers: building small logs, DuckDB views and order-free frame comparison."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import LOG_SCHEMA

TABLES = [
    "event_log",
    "users",
    "change_log",
    "financial_order",
    "third_order",
    "body_order",
    "medical_order",
    "fire_order",
    "committed_offsets",
]


def scale(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def log_frame(spark: SparkSession, rows: list[tuple], topic: str = "user_events") -> DataFrame:
    """A log from (partition, offset, log_time text, payload) rows."""
    data = [
        (None, payload, topic, part, off, utc(t)) for part, off, t, payload in rows
    ]
    return spark.createDataFrame(data, LOG_SCHEMA)


def event_payload(**fields) -> str:
    return json.dumps(fields)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=cols)
    return cols, rows_of(pdf, cols)


def assert_same_rows(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result and the DuckDB result hold the same rows (any order)."""
    cols, left = spark_rows(spark_df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    right_pdf = pd.DataFrame(cur.fetchall(), columns=names)
    assert sorted(names) == sorted(cols), (cols, names)
    right = rows_of(right_pdf, cols)
    assert len(left) == len(right), (len(left), len(right))
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, diffs[:3]
    return len(left)


def plan_text(df: DataFrame, section: str = "Optimized Logical Plan") -> str:
    """One section of ``explain(extended)`` output."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(extended=True)
    text = buf.getvalue()
    start = text.index(f"== {section} ==")
    end = text.find("\n== ", start + 1)
    return text[start:] if end < 0 else text[start:end]
