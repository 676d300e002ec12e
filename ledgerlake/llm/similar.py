"""N-gram Jaccard join: which texts share most of their word sequences.

MinHash values in bands bring together texts that are likely alike; bands and rows follow
from the similarity and the recall asked for. What meets in a band is then compared on its
full sets, in groups small enough for one task. Texts with equal sets count as one node
throughout, so copies cost nothing, and no pair of texts is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import Spans, documents, lists, mixed, raw, slices, stored, words

#: Words of a sequence, the similarity that counts as alike, and the share of such pairs to find.
WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
#: MinHash values at most, and the texts in each half of a comparison.
MAX_HASHES, BLOCK = 128, 2_000
#: Sequences are told apart by so many bits; the others of a number hold the text's place in its slice.
_BITS = np.uint64(44)


def bands_and_rows(similarity: float, recall: float, most: int = MAX_HASHES) -> tuple[int, int]:
    """The most selective banding by at most ``most`` hashes that finds pairs of this similarity."""
    for rows in range(most, 0, -1):
        met = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - met)) if met < 1 else 1
        if bands * rows <= most:
            return bands, rows
    return most, 1


def sequences(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word sequences of all texts as numbers, and how many each text has.

    A text of fewer words than ``size`` is one sequence; one without a word has none.
    """
    data, offsets = raw(texts)
    starts, ends, owner = words(data, offsets)
    hashes = Spans(Spans.of_bytes(data).hashes(starts, ends))
    counts = np.bincount(owner, minlength=len(texts))
    at = np.flatnonzero(owner[: max(len(owner) - size + 1, 0)] == owner[size - 1 :]) if len(owner) >= size else owner[:0]
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.searchsorted(owner, short)
    found = np.concatenate([hashes.hashes(at, at + size), hashes.hashes(first, first + counts[short])])
    who = np.concatenate([owner[at], short]).astype(np.uint64)
    found = np.unique(who << _BITS | found >> (np.uint64(64) - _BITS))
    return found & ((np.uint64(1) << _BITS) - np.uint64(1)), np.bincount((found >> _BITS).astype(np.int64), minlength=len(texts))


def set_hashes(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each text's set of sequences."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found + np.uint64(1)))])
    ends = np.cumsum(counts)
    return mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _signatures(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``place``, ``node`` (the text's set; null without a word) and one hash for each band."""
    salts = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).reshape(2, -1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found, counts = sequences(batch.column(1), size)
            full = np.flatnonzero(counts)
            begin = (np.cumsum(counts) - counts)[full]
            spread, keys = mixed(found + np.uint64(1)), np.zeros((batch.num_rows, bands), np.uint64)
            for i, (a, b) in enumerate(zip(*salts, strict=True)):
                if len(full):
                    value = np.minimum.reduceat((spread ^ a) * (b | np.uint64(1)), begin)
                    keys[full, i // rows] = mixed(keys[full, i // rows] + value)
            node = pa.array(set_hashes(found, counts), mask=counts == 0)
            bands_of = lists(keys.view(np.int64).ravel(), np.full(batch.num_rows, bands), pa.int64())
            columns = [batch.column(0), batch.column(2), node, bands_of]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "node", "bands"])

    return texts.mapInArrow(emit, "doc_id long, place long, node long, bands array<bigint>")


def components(edges: DataFrame) -> DataFrame:
    """For each ``a`` joined to others by edges (a, b), the least node it is joined to, as ``b``.

    Each round ties all neighbours of a node to the least of them, first the larger and
    then the smaller ones, until every node hangs on its component's least node; that node
    itself is not listed. The number of rounds grows with the logarithm of the nodes.
    """
    edges, before = stored(edges.where("a != b").distinct(), "components"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        lower = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(lower.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links among the texts of one block or between two, and the least node each is tied to."""
    node, copies, half = (table.column(c).to_numpy() for c in ("node", "copies", "half"))
    found = table.column("sequences").combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    kinds, column = np.unique(found.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(node)), sizes)
    shared = np.bincount(column, minlength=len(kinds)) > 1  # the others are in no intersection
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(node), len(node)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(node), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(alike, False)
    if table.column("low")[0] != table.column("high")[0]:
        alike &= half[:, None] != half  # pairs within a half are compared elsewhere
    links, tied = alike @ copies, node.copy()
    pairs = np.nonzero(alike)
    while True:  # the least node spreads along the links
        new = tied.copy()
        np.minimum.at(new, pairs[0], tied[pairs[1]])
        if (new == tied).all():
            break
        tied = new
    return pa.table({"node": node, "tied": tied, "links": links.astype(np.int64)})


def similar_texts(
    df: DataFrame,
    similarity: float = SIMILARITY,
    size: int = WORDS,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """Each document's class of alike texts: ``doc_id``, ``class_id`` and ``links``.

    Texts are alike if their sets of ``size``-word sequences have a Jaccard similarity of
    at least ``similarity``; ``links`` counts the documents alike to this one. A class
    joins all that are linked, also through others, and is named by its least id. Each
    input row gives one row. A text without a word, null or empty, is alike to none and
    has its own id as class; a class whose documents all lack an id has none.
    """
    # Where a set's text is looked up again: by id, or by a hash of the text if it has none.
    texts = documents(df, id_col, text_col).withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
    signed = stored(_signatures(texts, size, *bands_and_rows(similarity, recall)), "signatures")
    nodes = signed.where("node is not null").groupBy("node")
    place = F.coalesce(F.min("doc_id"), F.min("place")).alias("place")
    nodes = stored(nodes.agg(F.min("doc_id").alias("doc_id"), place, F.count("*").alias("copies"), F.first("bands").alias("bands")), "nodes")

    met = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    hubs = met.groupBy("band", "key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = components(met.join(hubs, ["band", "key"]).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    near = near.union(near.select("b", "b").distinct()).toDF("node", "group")

    # A group is compared in blocks, each with itself and with every other block.
    blocks = near.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = near.join(blocks, "group").join(nodes.drop("bands", "doc_id"), "node")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            found, counts = sequences(batch.column(0), size)
            same = pa.array(set_hashes(found, counts) == batch.column(1).to_numpy())
            made = pa.RecordBatch.from_arrays(
                [*batch.columns[1:], lists(found.view(np.int64), counts, pa.int64())], names=[*batch.schema.names[1:], "sequences"]
            )
            yield made.filter(same)  # an id may come with several texts

    columns = "node long, copies long, group long, blocks int, own int"
    chosen = texts.join(placed, "place").select("text", "node", "copies", "group", "blocks", "own")
    chosen = chosen.mapInArrow(sets, f"{columns}, sequences array<bigint>").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    compared = (
        chosen.select("node", "copies", "group", "own", "sequences", other)
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("half", F.col("own") > F.col("low"))
        .groupBy("group", "low", "high")
        .applyInArrow(lambda table: _compare(table, similarity), "node long, tied long, links long")
    )
    compared = stored(compared, "compared")
    classes = components(compared.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    members = nodes.select("node", "doc_id", "copies").join(links, "node", "left")
    members = members.join(classes.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    members = members.join(names, "root").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return signed.select("doc_id", "node").join(members, "node", "left").select(
        "doc_id",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )
