"""Token files: corpora as compact ids in document order, written once and read often.

A file is a Parquet file of blocks. Within a block the most frequent id is written as 0,
the next as 1 and so on; each number takes as few whole bytes as it needs. The byte
counts stand apart, four to a control byte, so numpy decodes a block by table lookup.
Spark's commit makes the write safe against lost executors, and any reader may split it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.subwords import WordEncoder
from ledgerlake.llm.texts import documents, slices

#: Ids in a block, apart from a last document that may exceed them.
BLOCK_IDS = 1 << 19

BLOCKS = """part int, block int, ids_before long, n_ids long, doc_ids array<bigint>, lengths array<int>,
    ranked_ids binary, control binary, data binary"""

#: For every control byte, which of the 16 bytes of four ids are written.
_WRITTEN = np.array([[j % 4 <= (c >> 2 * (j // 4)) & 3 for j in range(16)] for c in range(256)])


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, control bytes, and the bytes of each id's rank."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    ranks = np.zeros(len(counts), "<u4")
    ranks[ranked] = np.arange(len(ranked))
    numbers = np.zeros(-(-len(ids) // 4) * 4, "<u4")  # a last group is filled with zeros
    numbers[: len(ids)] = ranks[ids]
    sizes = ((numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)).reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return ranked.tobytes(), control.tobytes(), numbers.view(np.uint8)[_WRITTEN[control].ravel()].tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, size: int) -> np.ndarray:
    """The ``size`` ids that ``pack`` was given."""
    numbers = np.zeros(len(control) * 16, np.uint8)
    numbers[_WRITTEN[np.frombuffer(control, np.uint8)].ravel()] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[numbers.view("<u4")[:size]]


def write_tokens(
    df: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every whole text, ``end_id`` after each, in ascending order of id.

    Null and empty texts have only the end id. Rows without an id come first; rows that
    share an id stay apart, in any order.
    """
    ordered = documents(df, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, names = TaskContext.get().partitionId(), WordEncoder(tokenizer), BLOCKS_NAMES
        number = before = 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def block() -> pa.RecordBatch:
            nonlocal number, before
            ids, lengths = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
            docs = pa.concat_arrays([x[2] for x in held])
            row = [part, number, before, len(ids), docs.to_pylist(), lengths.tolist(), *pack(ids)]
            number, before = number + 1, before + len(ids)
            held.clear()
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            kinds += [pa.binary()] * 3
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in slices(batches, 1, 1 << 20):
            ids, counts = encoder.encode(batch.column(1).to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id)
            held.append((ids, counts + 1, batch.column(0)))
            if sum(len(x[0]) for x in held) >= BLOCK_IDS:
                yield block()
        if held:
            yield block()

    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


BLOCKS_NAMES = [x.split()[0] for x in BLOCKS.split(",")]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``tokens``, the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each task that wrote: as many as shuffle partitions, whatever the corpus.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("parts_before"))

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                start, size, docs, lengths, *packed = (c[0] for c in row.columns)
                ids = unpack(*(x.as_py() for x in packed), size.as_py())
                counts = lengths.values.to_numpy()
                ends = np.cumsum(counts, dtype=np.int64)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                tokens = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)])
                starts = pa.array(start.as_py() + ends - counts)
                yield pa.RecordBatch.from_arrays(
                    [docs.values, starts, pc.cast(lengths.values, pa.int64()), tokens],
                    names=["doc_id", "start", "n_tokens", "tokens"],
                )

    return (
        blocks.join(F.broadcast(parts), "part")
        .select(
            (F.col("parts_before") + F.col("ids_before")).alias("start"),
            *["n_ids", "doc_ids", "lengths", "ranked_ids", "control", "data"],
        )
        .mapInArrow(documents_of, "doc_id long, start long, n_tokens long, tokens binary")
    )
