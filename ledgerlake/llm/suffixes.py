"""Suffix-array dedup: remove every long string of bytes that occurs more than once.

Sorting all suffixes of a corpus would move many times its size. As in induced sorting,
only a sample is sorted, the suffixes that begin at local minima, and the others follow
from it. Spark's external sort, which merges spilled runs, orders the sample with the
lengths of common prefixes; the order one byte further left is then induced from each
order in turn, by that byte alone, and carries the common prefixes along. A string is
repeated where a neighbour shares its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import NO_ID, Spans, keyed, least, lists, owners, raw, slices, stored, versions

#: Bytes of a string that must not repeat, and of the sequence whose least hash marks a minimum.
LENGTH, MARK = 200, 32
#: Suffixes that share a mark and are sorted within one task; larger groups are hashed instead.
GROUP = 20_000
_VERSION_BITS = 31


def _sample(texts: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes: ``mark``, ``context`` (a hash of all bytes that matter), and place."""
    reach = length - MARK

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = raw(batch.column(1))
            if len(data) < length:
                continue
            spans, at = Spans.of_bytes(data), np.arange(len(data) - MARK + 1)
            marks = spans.hashes(at, at + MARK)
            whole = np.zeros(len(data) - length + 1, bool)  # strings that lie within one text
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                whole[a : max(a, b - length + 1)] = True
            chosen = least(marks, reach + 1)[whole]
            chosen = chosen[np.diff(chosen, prepend=-1) != 0]
            owner = owners(offsets, chosen)
            start, end = np.maximum(chosen - reach, offsets[owner]), np.minimum(chosen + length, offsets[owner + 1])
            context = spans.hashes(start, end) + (chosen - start).astype(np.uint64)
            columns = [
                pa.array(marks[chosen].view(np.int64)),
                pa.array(context.view(np.int64)),
                batch.column(0).take(pa.array(owner)),
                pa.array(versions(spans, offsets, _VERSION_BITS)[owner].astype(np.int32)),
                pa.array((chosen - offsets[owner]).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["mark", "context", "doc_id", "version", "at"])

    return texts.mapInArrow(emit, "mark long, context long, doc_id long, version int, at int")


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """For the places listed in ``found``, the bytes that follow and, backwards, those before."""
    reach = length - MARK

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = raw(batch.column(1))
            version, whole = versions(Spans.of_bytes(data), offsets, _VERSION_BITS), data.tobytes()
            rows = []
            for i, found in enumerate(batch.column(2).to_pylist()):
                start, end = int(offsets[i]), int(offsets[i + 1])
                for x in found:
                    if x["version"] == version[i]:
                        a = start + x["at"]
                        before = whole[max(start, a - reach) : a][::-1]
                        rows.append((x["mark"], x["context"], x["copies"], whole[a : min(end, a + length)], before))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["mark", "context", "copies", "suffix", "before"])

    return texts.mapInArrow(emit, "mark long, context long, copies long, suffix binary, before binary")


def _matrix(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The values as rows of bytes, and their lengths."""
    data, offsets = raw(values)
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), width), np.uint8)
    out[np.arange(width) < lengths[:, None]] = data
    return out, lengths


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first : last + 1]`` for every pair."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    out, table = np.empty(len(first), values.dtype), values
    for k in range(int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[first[at]], table[last[at] - (1 << k) + 1])
        if len(table) > 1 << k:
            table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


def induce(marks: np.ndarray, copies: np.ndarray, suffixes: pa.Array, before: pa.Array, length: int) -> np.ndarray:
    """Which strings of ``length`` repeat, by suffix and by how far left of it they begin.

    The suffixes come sorted within each mark. ``copies`` tells how many places share all
    bytes of a row; with two or more, each string of the row repeats.
    """
    right, size = _matrix(suffixes, length)
    left, reach = _matrix(before, length - MARK)
    rows = len(marks)
    group = np.cumsum(np.diff(marks, prepend=marks[:1]) != 0)
    # common[i]: bytes that row i of the order shares with the one before it
    common = np.zeros(rows, np.int64)
    if rows > 1:
        differs = right[1:] != right[:-1]
        common[1:] = np.where(differs.any(1), differs.argmax(1), length)
        common[1:] = np.minimum(common[1:], np.minimum(size[1:], size[:-1])) * (group[1:] == group[:-1])
    repeated, order = np.zeros((rows, length - MARK + 1), bool), np.arange(rows)
    for step in range(length - MARK + 1):
        if step:
            alive = reach[order] >= step
            order, kept = order[alive], np.flatnonzero(alive)
            if not len(order):
                break
            byte = group[order] * 256 + left[order, step - 1]
            by = np.argsort(byte, kind="stable")
            places, same = kept[by], np.diff(byte[by], prepend=-1) == 0
            following = np.zeros(len(order), np.int64)
            at = np.flatnonzero(same)
            following[at] = 1 + _least_between(common, places[at - 1] + 1, places[at])
            order, common = order[by], following
        found = common >= length
        found[:-1] |= found[1:] & (common[1:] >= length)
        repeated[order, step] = found | ((copies[order] > 1) & (size[order] + step >= length))
    return repeated


def _spans(repeated: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes covered by repeated strings, as pairs of places from the suffix's first byte on."""
    rows, reach = repeated.shape
    change = np.zeros((rows, reach + length + 1), np.int16)
    change[:, :reach] += repeated[:, ::-1]
    change[:, length : length + reach] -= repeated[:, ::-1]
    covered = np.cumsum(change, 1, dtype=np.int16) > 0
    edges = np.diff(covered.astype(np.int8), prepend=0, axis=1)
    row, place = np.nonzero(edges)
    return (place - (reach - 1)).astype(np.int32), np.bincount(row, minlength=rows)


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Whole groups of one mark, several at a time; groups beyond ``most`` rows in parts, with true."""
    held, large = None, None
    for piece in (b.slice(i, most) for b in batches for i in range(0, b.num_rows, most)):
        table = pa.Table.from_batches([piece])
        table = table if held is None else pa.concat_tables([held, table])
        held, marks = None, table.column("mark").to_numpy()
        if large is not None and (end := np.count_nonzero(marks == large)):
            yield table.slice(0, end), True
            table, marks = table.slice(end), marks[end:]
        if not len(marks):
            continue
        if end := int(np.searchsorted(marks, marks[-1])):
            yield table.slice(0, end), False
        held, large = table.slice(end), None
        if held.num_rows > most:
            yield held, True
            held, large = None, marks[-1]
    if held is not None:
        yield held, False


def _repeats(suffixes: DataFrame, length: int, most: int) -> DataFrame:
    """``spans`` for each context: where repeated strings cover it, relative to its mark."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, large in _groups(batches, most):
            mark, context, copies, suffix, before = (c.combine_chunks() for c in table.columns)
            if large:  # more than one task should hold: passed on with all its bytes
                reach, spans = pa.array([len(b) for b in before.to_pylist()], pa.int32()), pa.nulls(len(mark), spans_type)
                both = zip(before.to_pylist(), suffix.to_pylist(), strict=True)
                whole = pa.array([b[::-1] + s for b, s in both], pa.binary())
            else:
                found = induce(mark.to_numpy(), copies.to_numpy(), suffix, before, length)
                spans = lists(*_spans(found, length), pa.int32())
                reach, whole = pa.nulls(len(mark), pa.int32()), pa.nulls(len(mark), pa.binary())
            yield pa.RecordBatch.from_arrays([mark, context, copies, spans, reach, whole], names=names)

    spans_type = pa.list_(pa.int32())
    names = ["mark", "context", "copies", "spans", "reach", "whole"]
    ordered = suffixes.repartition("mark").sortWithinPartitions("mark", "suffix")
    done = stored(
        ordered.mapInArrow(sort, "mark long, context long, copies long, spans array<int>, reach int, whole binary"),
        "repeated-strings",
    )
    # A large group's strings become rows with their hashes, which are counted before the shuffle.
    strings = (
        done.where("spans is null")
        .selectExpr("mark", "context", "copies", "reach", "whole", "explode(sequence(0, reach)) as step")
        .selectExpr("mark", "context", "copies", "step", f"substring(whole, reach - step + 1, {length}) as string")
        .where(F.length("string") == length)
        .selectExpr("mark", "context", "copies", "step", "xxhash64(string) as string", "hash(string) as more")
    )
    key = ["mark", "step", "string", "more"]
    often = strings.groupBy(*key).agg(F.sum("copies").alias("n")).where("n > 1").select(*key)
    found = strings.join(often, key, "left_semi").groupBy("mark", "context")
    found = found.agg(F.flatten(F.collect_list(F.array(-F.col("step"), length - F.col("step")))).alias("spans"))
    return done.where("size(spans) > 0").select("mark", "context", "spans").unionByName(found)


def remove_repeated_strings(
    df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", group: int = GROUP
) -> DataFrame:
    """Each document without the strings of ``length`` bytes that occur anywhere else too.

    Strings are UTF-8 bytes within one document, may overlap, and are judged on the input.
    The result has ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed
    stretches) and ``kept``, the other bytes, one row for each input row. A null text is
    empty. Every row counts as a document, also one that repeats another or has no id.
    ``length`` must exceed the 32 bytes of a mark.
    """
    texts = keyed(df, id_col, text_col)
    sample = _sample(texts, length)
    often = sample.groupBy("mark").count().where("count > 1").select("mark")
    sample = stored(sample.join(often, "mark", "left_semi"), "sampled-suffixes")
    place = F.struct("doc_id", "version", "at")
    contexts = sample.groupBy("mark", "context").agg(F.min(place).alias("place"), F.count("*").alias("copies"))
    found = contexts.select("place.*", "mark", "context", "copies").groupBy("doc_id")
    found = found.agg(F.collect_list(F.struct("version", "at", "mark", "context", "copies")).alias("found"))
    repeats = _repeats(_suffixes(texts.join(found, "doc_id"), length), length, group)
    covered = sample.join(repeats, ["mark", "context"]).groupBy("doc_id")
    covered = covered.agg(F.collect_list(F.struct("version", "at", "spans")).alias("covered"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = raw(batch.column(1))
            change = np.zeros(len(data) + 1, np.int32)
            found = batch.column(2)
            row = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            if len(row):
                version, at, spans = found.flatten().flatten()
                start = offsets[row] + at.to_numpy()
                same = version.to_numpy() == versions(Spans.of_bytes(data), offsets, _VERSION_BITS)[row]
                sizes = np.diff(spans.offsets.to_numpy())
                edges = np.repeat(start, sizes) + spans.flatten().to_numpy()
                edges = edges[np.repeat(same, sizes)]
                np.add.at(change, edges[0::2], 1)
                np.add.at(change, edges[1::2], -1)
            removed = np.cumsum(change)[:-1] > 0
            before = np.concatenate([[False], removed])
            before[offsets] = False
            first = removed & ~before[:-1]
            upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])[offsets]
            kept = upto(~removed)
            kept = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~removed])]
            )
            counts = [pa.array(np.diff(x)) for x in (offsets, upto(removed), upto(first))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, kept], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    empty = F.array().cast("array<struct<version:int,at:int,spans:array<int>>>")
    return (
        texts.join(covered, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("covered", empty).alias("covered"))
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
