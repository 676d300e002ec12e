"""Joins against dimension-sized inputs, broadcast only behind a size check."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest dimension shipped whole to every task, in rows and in bytes of its values;
# anything larger takes the shuffle path. A session can change either bound.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
BROADCAST_ROWS_SETTING = "ledgerlake.broadcast.maxRows"
BROADCAST_BYTES_SETTING = "ledgerlake.broadcast.maxBytes"
# Bytes a value takes in a row besides its text.
FIXED_BYTES = 8


def _bound(df: DataFrame, setting: str, default: int) -> int:
    value = df.sparkSession.conf.get(setting, None)
    return int(value) if value else default


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row of numbers, dates and text."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    lengths = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in texts]
    return reduce(add, lengths, F.lit(FIXED_BYTES * (len(df.columns) + 1))).cast("bigint")


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` is within both bounds.

    Looks at most at one row more than allowed, and only at row sizes, so the check
    stays cheap on a large input."""
    max_rows = max_rows or _bound(df, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS)
    sizes = df.select(row_bytes(df).alias("bytes")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return rows <= max_rows and size <= _bound(df, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str] | str,
    how: str = "left",
    max_broadcast_rows: int | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join a fact table to a dimension.

    A dimension of bounded size is broadcast, so the (possibly skewed) fact side is
    never shuffled. Past the bound the join shuffles on the key and adaptive execution
    splits partitions of a hot key. ``broadcast`` forces the decision when the caller
    has already checked the size (for example once per stream rather than per batch).
    """
    if broadcast is None:
        broadcast = fits_broadcast(dimension, max_broadcast_rows)
    if broadcast:
        dimension = F.broadcast(dimension)
    return facts.join(dimension, on, how)
