"""Substring dedup: remove passages that a document with a smaller id already has.

Word windows are compared level by level. At first only short ones are, and of these only
the one with the least hash in every full window, so most of a corpus drops out after
one narrow shuffle. Windows repeated at one length alone are extended to twice that
length, up to the full one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.llm.texts import NO_ID, Spans, keyed, least, raw, slices, stored, versions, words

#: Words of a passage that must repeat, and of the windows compared first.
WINDOW, FIRST = 13, 7
#: Text worked on at once; its hashes and runs take some hundred times as much memory.
SLICE_BYTES = 1 << 19
#: A run of windows is one number: its text's version, its first word and its length.
_VERSION_BITS, _COUNT_BITS = 16, 16


class _Slice:
    """The words of some texts, and hashes of their sequences."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = raw(texts)
        spans = Spans.of_bytes(self.data)
        self.starts, self.ends, self.owner = words(self.data, self.offsets)
        self.sequences = Spans(spans.hashes(self.starts, self.ends))
        self.versions = versions(spans, self.offsets, _VERSION_BITS)
        self.first = np.searchsorted(self.owner, np.arange(len(texts)))

    def runs(self, window: int, length: int, candidates: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Windows that share their least sequence of ``length`` words: its hash, the text, and the run."""
        size = len(self.owner) - window + 1
        if size <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.arange(len(self.owner) - length + 1)
        hashes = self.sequences.hashes(at, at + length)
        chosen = least(hashes, window - length + 1)
        valid = self.owner[:size] == self.owner[window - 1 :]
        if candidates is not None:
            valid &= candidates[:size]
        at = np.flatnonzero(valid)
        new = np.ones(len(at), bool)
        new[1:] = (chosen[at[1:]] != chosen[at[:-1]]) | (at[1:] != at[:-1] + 1)
        begins = np.flatnonzero(new)
        counts, at = np.diff(np.append(begins, len(at))), at[begins]
        owner = self.owner[at]
        place = (at - self.first[owner]) << _COUNT_BITS | counts
        # 48 bits suffice here: what they confuse is told apart at the next length.
        key = hashes[chosen[at]] >> np.uint64(16 if length < window else 0)
        return key.view(np.int64), owner, self.versions[owner] << 47 | place

    def windows(self, runs: pa.Array) -> np.ndarray:
        """Which windows lie in one of the runs listed for each text."""
        lengths = np.diff(runs.offsets.to_numpy())
        owner, run = np.repeat(np.arange(len(runs)), lengths), runs.flatten().to_numpy(zero_copy_only=False)
        same = run >> 47 == self.versions[owner]
        owner, run = owner[same], run[same]
        start = self.first[owner] + (run >> _COUNT_BITS & ((1 << 31) - 1))
        change = np.zeros(len(self.owner) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + (run & ((1 << _COUNT_BITS) - 1)), -1)
        return np.cumsum(change)[:-1] > 0


def _level(texts: DataFrame, window: int, length: int) -> DataFrame:
    """``key``, ``doc_id`` and ``run`` for every run of windows, among ``runs`` if there are such."""
    limited = "runs" in texts.columns

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE_BYTES):
            part = _Slice(batch.column(1))
            key, owner, run = part.runs(window, length, part.windows(batch.column(2)) if limited else None)
            doc = batch.column(0).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(key), doc, pa.array(run)], names=["key", "doc_id", "run"])

    return texts.mapInArrow(emit, "key long, doc_id long, run long")


def remove_repeated_passages(
    df: DataFrame,
    window: int = WINDOW,
    first: int = FIRST,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each document without the words that stand in a passage of an earlier document.

    A word goes if some ``window`` consecutive words around it also stand, in this order,
    in a document with a smaller id; all windows are judged on the input. The result has
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the rest, with its white space) and
    the columns named in ``keep``, one row for each input row. A null text becomes empty,
    a null id counts as the smallest, and rows with one id don't affect each other.
    """
    texts = keyed(df, id_col, text_col)
    candidates, length = texts, min(first, window)
    while length < window:
        level = _level(candidates, window, length)
        repeated = level.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
        runs = level.join(repeated.select("key"), "key", "left_semi")
        runs = stored(runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "repeated-passages")
        candidates, length = texts.join(runs, "doc_id"), min(2 * length, window)
    level = _level(candidates, window, window)
    earliest = level.groupBy("key").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    runs = level.join(earliest.where("earliest < latest"), "key").where("doc_id > earliest")
    runs = runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))

    new = ["doc_id", "n_words", "n_removed", "text"]
    kept = [c for c in keep if c not in new]
    source = keyed(df, id_col, text_col, kept).join(runs, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("runs", F.array().cast("array<bigint>")).alias("runs"), *kept
    )
    types = [LongType(), LongType(), LongType(), StringType()]
    schema = StructType([*(StructField(n, t) for n, t in zip(new, types, strict=True)), *source.schema.fields[3:]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE_BYTES):
            part = _Slice(batch.column(1))
            change = np.zeros(len(part.owner) + 1, np.int64)
            at = np.flatnonzero(part.windows(batch.column(2)))
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            removed = np.cumsum(change)[:-1] > 0
            count = lambda owner: pa.array(np.bincount(owner, minlength=batch.num_rows).astype(np.int64))
            # A word goes with the white space after it.
            after = np.append(part.starts[1:], len(part.data))
            after = np.minimum(after, part.offsets[part.owner + 1])
            edges = np.zeros(len(part.data) + 1, np.int8)
            np.add.at(edges, part.starts[removed], 1)
            np.add.at(edges, after[removed], -1)
            left = np.cumsum(edges[:-1], dtype=np.int8) == 0
            sizes = np.concatenate([[0], np.cumsum(left)])[part.offsets]
            texts = pa.Array.from_buffers(
                pa.string(), batch.num_rows, [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(part.data[left])]
            )
            counts = [count(part.owner), count(part.owner[removed])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, texts, *batch.columns[3:]], names=schema.names)

    return source.mapInArrow(cut, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

