"""Whole texts in numpy: slices of bounded size, words, and hashes of every window.

Texts reach Python as Arrow batches. Each batch is worked on in slices of a few MB, so
that the temporary arrays of a task stay small whatever the batch; a text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import run_dir

SLICE_BYTES = 2 << 20

#: The ASCII white space that separates words.
WORD_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


#: Rows that Spark hands to Python at once; its own 10,000 long texts would fill a worker's memory.
BATCH_ROWS = "500"
#: And bytes, where rows are long; a single longer row comes alone.
BATCH_BYTES = str(2 << 20)


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows, in a session that hands few of them to Python at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, named doc_id and text; a null text becomes empty."""
    return in_small_batches(df).select(
        df[id_col].cast("long").alias("doc_id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text")
    )


def give_back() -> None:
    """Return to the system what a worker's earlier tasks have freed; Python workers outlive them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU library has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that the column has about ``size`` bytes, or one row."""
    give_back()
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start, done = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]


def compute(
    df: DataFrame,
    make: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    fields: str,
    keep: Sequence[str] | None = None,
    column: str = "text",
) -> DataFrame:
    """``df`` with columns computed from its texts, one row for each input row.

    ``make()`` runs once per task and returns a function from an array of texts (nulls
    are empty) to one array per field of ``fields``. ``keep`` names the input columns to
    return, all by default; an input column named like a new one gives way to it.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = in_small_batches(df).select(df[column].alias("_text"), *(df[c] for c in kept))
    schema = StructType([*source.schema.fields[1:], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in slices(batches, 0):
            made = work(pc.fill_null(batch.column(0), ""))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts one after another, and where each text begins and ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def owners(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The number of the text that each place lies in."""
    return np.searchsorted(offsets, places, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, and text number of every word (a run without ASCII white space)."""
    inside = np.ones(256, bool)
    inside[list(WORD_SPACE)] = False
    inside = inside[data]
    before = np.concatenate([[False], inside])
    before[offsets] = False  # a word never goes on into the next text
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.concatenate([inside, [False]])
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, owners(offsets, starts)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values whose every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Spans:
    """Hashes of any spans of a sequence, each in constant time after one pass over it."""

    def __init__(self, values: np.ndarray) -> None:
        size = 1 << max(16, int(len(values)).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> Spans:
        return cls(_BYTE_VALUES[data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal spans; the length counts, so that no span equals a part of it."""
        value = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mixed(value + (ends - starts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list per row: the next ``count`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


#: Places within a slice, which a single long text may fill, take so many bits.
_PLACE_BITS = np.uint64(31)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least value of each window of ``width`` lies, the last one among equals.

    Equal windows give the same relative place wherever they stand, so texts can be
    compared at these few places alone without missing a common window.
    """
    size = len(values) - width + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    last = np.uint64((1 << 31) - 1)
    keys = ((values >> _PLACE_BITS) << _PLACE_BITS) | (last - np.arange(len(values), dtype=np.uint64))
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < width:
        keys = np.minimum(keys[:size], keys[width - span : width - span + size])
    return (last - (keys & last)).astype(np.int64)


def versions(spans: Spans, offsets: np.ndarray, bits: int) -> np.ndarray:
    """A few bits of each text's hash, which tell texts apart that share an id."""
    return (spans.hashes(offsets[:-1], offsets[1:]) >> np.uint64(64 - bits)).astype(np.int64)


#: Stands for a null id in joins and comparisons; it counts as the smallest id.
NO_ID = -(1 << 63)


def keyed(df: DataFrame, id_col: str, text_col: str, others: Sequence[str] = ()) -> DataFrame:
    """``documents`` with NO_ID for null ids, and further columns of the input."""
    return in_small_batches(df).select(
        F.coalesce(df[id_col].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"),
        *(df[c] for c in others),
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back, which ends their lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
