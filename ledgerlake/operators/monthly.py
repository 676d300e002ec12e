"""Stored tables that some jobs append to while another compacts them or drops old rows.

Rows are appended to the table's folder, most tables having a ``month=<m>`` folder in it for
each month. Compaction writes the rows that stay to a fresh folder beside them, then records that folder and the files it
replaces in one small file. Readers take every file but the replaced ones, so a file
appended while compaction runs, or after it, is read like any other. A table has one
compaction at a time and any number of appending jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.layout import raw_events_writer
from ledgerlake.operators.tables import new_folder, read_if_stored

REPLACED_SCHEMA = "folder string, file string"


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_replaced"


def _files(df: DataFrame) -> list[str]:
    return [unquote(f) for f in df.inputFiles()]


def _remaining(spark: SparkSession, base: str, replaced: set[str]) -> DataFrame | None:
    """The rows below ``base`` outside replaced files; untouched months are read as folders."""
    whole = read_if_stored(spark, base)
    if whole is None:
        return None
    kept: dict[str, list[str]] = {}
    touched = set()
    for file in _files(whole):
        folder = file.rsplit("/", 1)[0]
        if file in replaced:
            touched.add(folder)
        else:
            kept.setdefault(folder, []).append(file)
    if not touched:
        return whole
    paths = [p for folder, files in kept.items() for p in (files if folder in touched else [folder])]
    return spark.read.schema(whole.schema).option("basePath", base).parquet(*paths) if paths else None


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows. File names reach the driver, as in any file listing."""
    log = read_if_stored(spark, _log_path(path))
    if log is None:
        return spark.read.parquet(path)
    rows = log.collect()
    replaced = {r["file"] for r in rows}
    parts = [_remaining(spark, base, replaced) for base in [path, *sorted({r["folder"] for r in rows if r["folder"]})]]
    first, *others = [p for p in parts if p is not None] or [spark.read.parquet(path).where("false")]
    for part in others:
        first = first.unionByName(part, allowMissingColumns=True)
    return first


def replace_files(current: DataFrame, path: str, old: list[str], rows: DataFrame | None, write: Callable[[DataFrame, str], None]) -> None:
    """Let ``rows``, stored by ``write(rows, folder)``, take the place of the files ``old`` of ``current``.

    ``current`` is the table as ``read_months`` gave it; without ``rows`` the files are
    only left out from now on. After a failure the table is as it was.
    """
    folder = None
    if rows is not None:
        folder = new_folder(f"{path.rstrip('/')}/_compacted", "months")
        write(rows, folder)
    log = current.sparkSession.createDataFrame([(folder, f) for f in old], REPLACED_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(_log_path(path))


def files_by_month(current: DataFrame) -> dict[int, list[str]]:
    """The files of a table laid out by month."""
    found: dict[int, list[str]] = {}
    for file in _files(current):
        found.setdefault(int(file.split("/")[-2].removeprefix("month=")), []).append(file)
    return found


def replace_months(rows: DataFrame, current: DataFrame, path: str, months: list[int], sort_key: list[str]) -> None:
    """Let ``rows`` take the place of the given months of ``current``, a raw events table."""
    old = [f for month, files in files_by_month(current).items() if month in months for f in files]
    ordered = rows.repartitionByRange("month", *sort_key)
    replace_files(current, path, old, ordered, lambda df, folder: raw_events_writer(df, "errorifexists").parquet(folder))


def replace_all(rows: DataFrame, current: DataFrame, path: str) -> None:
    """Let ``rows`` take the place of all files of ``current``, a table that is not laid out by month."""
    replace_files(current, path, _files(current), rows, lambda df, folder: df.write.parquet(folder))


def months_with_repeats(df: DataFrame, key: list[str]) -> list[int]:
    """Months with more than one row for some key: one row per month reaches the driver."""
    repeated = df.groupBy("month", *key).count().where("count > 1")
    return sorted(r["month"] for r in repeated.select("month").distinct().collect())
