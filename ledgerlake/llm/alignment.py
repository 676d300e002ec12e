"""Cross-tokenizer alignment: which tokens of two vocabularies end together, and how often.

Linked token pairs are counted over the whole corpus and the counts brought back to each
document. The pairs of some thousand documents at a time become a run: sorted with the second
vocabulary's side first, dealt by that side's id into a few parts, and compressed. A heap
merge of the runs of a part counts each pair, and as all pairs of one id stand together it
sees which is the most frequent. A second pass over the runs adds these counts up by document.

Runs already hold one entry for each pair, so a pair found in every document weighs no more
than any other, and no task reads more than its share of the runs.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm.subwords import WHITE_SPACE, token_bytes
from ledgerlake.llm.texts import gathered, in_small_batches, slices, stored

#: A word with the white space before it. No token of either vocabulary goes from a word into
#: white space, but for some that end in a carriage return.
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]*(?:\r[{WHITE_SPACE}]*[^{WHITE_SPACE}]*)*")
#: Distinct words that a task remembers before it starts afresh, and those encoded at a time.
REMEMBERED, LEARNED = 150_000, 5_000
#: The marker of a space in pieces.
_MARK = "▁"

#: Linked pairs in a run, entries of a run compressed together, and parts it is dealt into.
RUN, BLOCK, PARTS = 1_000_000, 1 << 14, 8
#: Groups of runs merged first, and shares of the runs that get their counts at once.
GROUPS, SHARES = 64, 16
#: A pair is one number: the second side's id, then the first's; then a document's place.
_ID_BITS, _PLACE_BITS = 20, 20


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_MARK, " ").encode() for i, p in enumerate(pieces)]


class Aligner:
    """Tokens of both vocabularies, side by side, with each distinct word aligned once."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True  # their names in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.marker = self.second.piece_to_id(_MARK)
        self.first_lengths = token_bytes(byte_level)[2]
        self.second_bytes = _piece_bytes(self.second)
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        size = max(len(self.first_lengths), len(self.second_lengths))
        signs = [f"{i}{sign}".encode() for i in range(size) for sign in ",|;"]
        self.sign_lengths = np.array([len(s) for s in signs])
        self.sign_starts = np.cumsum(self.sign_lengths) - self.sign_lengths
        self.signs = np.frombuffer(b"".join(signs), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.counts = np.zeros((4, 0), np.int64)  # first and second tokens, links; 1 if the bytes differ
        self.written, self.links = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.places = np.zeros((2, 0), np.int64)

    def _pieces(self, chunks: list[str]) -> list[list[int]]:
        """The model puts a space before each text; one that stands there already gives way to it."""
        found = self.second.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)
        plain = [ids if c[0] == " " else ids[1:] if ids[:1] == [self.marker] else [] for c, ids in zip(chunks, found, strict=True)]
        return [[self.marker] if c == " " else ids for c, ids in zip(chunks, plain, strict=True)]

    def learn(self, chunks: list[str]) -> None:
        a = [x.ids for x in self.first.encode_batch_fast(chunks, add_special_tokens=False)]
        b, table = self._pieces(chunks), self.second_bytes
        differs = np.array([b"".join([table[i] for i in ids]) != c.encode() for c, ids in zip(chunks, b, strict=True)])
        for i in np.flatnonzero(differs):
            a[i] = b[i] = []
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = (np.fromiter((i for ids in x for i in ids), np.int64, int(n.sum())) for x, n in ((a, n_a), (b, n_b)))
        ends_a, ends_b = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        # With the same bytes on both sides, the last ends are equal and every place is found.
        linked_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a if len(a) else np.zeros(0, bool)
        linked_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b if len(b) else np.zeros(0, bool)
        last_a, last_b = np.flatnonzero(linked_a), np.flatnonzero(linked_b)
        links = b[last_b] << _ID_BITS | a[last_a]
        # Each group's first tokens stand before its second ones.
        group_a, group_b = np.cumsum(linked_a) - linked_a, np.cumsum(linked_b) - linked_b
        written = np.zeros(len(a) + len(b), np.int32)
        written[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a * 3 + linked_a
        written[np.arange(len(b)) + (last_a + 1)[group_b]] = b * 3 + linked_b * 2
        n_links = np.diff(np.concatenate([[0], np.cumsum(linked_a)])[np.concatenate([[0], np.cumsum(n_a)])])

        places = np.stack([np.cumsum(n_a + n_b) - n_a - n_b + len(self.written), np.cumsum(n_links) - n_links + len(self.links)])
        self.places = np.concatenate([self.places, places], 1)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_links, differs])], 1)
        self.written, self.links = np.concatenate([self.written, written]), np.concatenate([self.links, links])
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks)), strict=True))

    def align(self, texts: Sequence[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """For each text the counts of first and second tokens and links, and its groups; then all links."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        chunks: list[str] = []
        upto = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            if text:
                chunks += _CHUNK.findall(" " + text)
                chunks.pop()  # the empty match at the end
            upto[i + 1] = len(chunks)
        new = [x for x in dict.fromkeys(chunks) if x not in self.codes]
        for i in range(0, len(new), LEARNED):
            self.learn(new[i : i + LEARNED])
        codes = np.fromiter(map(self.codes.__getitem__, chunks), np.int64, len(chunks))
        total = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(self.counts[:, codes], 1)], 1)[:, upto]
        sound = np.diff(total[3]) == 0
        codes = codes[np.repeat(sound, np.diff(upto))]
        counts = np.diff(total[:3]) * sound
        links = gathered(self.links, self.places[1][codes], self.counts[2][codes])
        written = gathered(self.written, self.places[0][codes], self.counts[0][codes] + self.counts[1][codes])
        data = gathered(self.signs, self.sign_starts[written], self.sign_lengths[written]).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.sign_lengths[written])])[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])]
        return counts, [data[s : max(s, e - 1)] for s, e in zip(ends, ends[1:], strict=False)], links


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers in compressed blocks; the first column rises and is kept as steps."""
    squeeze = zstandard.ZstdCompressor(level=1)
    out = []
    for at in range(0, len(columns[0]), BLOCK):
        part = np.stack([c[at : at + BLOCK] for c in columns])
        part[0, 1:] = np.diff(part[0])
        # Bytes of one rank lie together, mostly zeros.
        data = squeeze.compress(np.ascontiguousarray(part.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes())
        out += [np.array([len(data), part.shape[1]], np.int64).tobytes(), data]
    return b"".join(out)


def _blocks(data: bytes, columns: int) -> Iterator[np.ndarray]:
    """The blocks of ``_packed``, each unpacked when it is needed."""
    squeeze, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        size, rows = np.frombuffer(data, np.int64, 2, at)
        plain = np.frombuffer(squeeze.decompress(data[at + 16 : at + 16 + int(size)]), np.uint8)
        part = np.ascontiguousarray(plain.reshape(8, -1).T).view(np.int64).reshape(columns, int(rows))
        part[0] = np.cumsum(part[0])
        yield part
        at += 16 + int(size)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.concatenate([np.zeros((columns, 0), np.int64), *_blocks(data, columns)], 1)


def _summed(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Distinct keys, in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return np.stack([keys[first], np.add.reduceat(values[order], first) if len(keys) else values])


def merged(runs: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Pairs with their counts over all runs, in order; all pairs of a second id come together.

    The heap hands out the runs' blocks by their first pair, so what is less than the next
    block's first id is complete. Only blocks that overlap are unpacked at one time.
    """
    waiting, size = [], 0
    for block in heapq.merge(*(_blocks(run, 2) for run in runs), key=lambda b: b[0, 0]):
        if size > RUN:
            counts = _summed(*np.concatenate(waiting, 1))
            done = int(np.searchsorted(counts[0], block[0, 0] >> _ID_BITS << _ID_BITS))
            if done:
                yield counts[:, :done]
            waiting, size = [counts[:, done:]], 0
        waiting.append(block)
        size += block.shape[1]
    if waiting:
        yield _summed(*np.concatenate(waiting, 1))


def _most(counts: np.ndarray) -> np.ndarray:
    """1 for pairs whose count is the highest of their second id."""
    ids = counts[0] >> _ID_BITS
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return (np.repeat(np.maximum.reduceat(counts[1], first), np.diff(np.append(first, len(ids)))) == counts[1]).astype(np.int64)


def _merge(runs: DataFrame, *keys: str, most: bool = False) -> DataFrame:
    """The runs that share the keys merged into one, cut into rows; with ``most`` a third column marks the most frequent."""
    source = in_small_batches(runs.repartition(*keys).sortWithinPartitions(*keys)).select(*keys, "pairs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for key, same in groupby(rows, itemgetter(*range(len(keys)))):
            for counts in merged([row[-1] for row in same]):
                data = _packed(*counts, *([_most(counts)] if most else []))
                values = key if len(keys) > 1 else (key,)
                yield pa.RecordBatch.from_arrays([*(pa.array([k], pa.int32()) for k in values), pa.array([data])], names=[*keys, "pairs"])

    return source.mapInArrow(run, source.schema)


def _runs(links: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The parts of a run: its pairs with their counts, and for each pair the documents with theirs."""
    entries = _summed(links << _PLACE_BITS | places, np.ones(len(links), np.int64))
    pairs = entries[0] >> _PLACE_BITS
    part = (pairs >> _ID_BITS) % PARTS
    for p in range(PARTS):
        here = part == p
        if here.any():
            yield p, _packed(*_summed(pairs[here], entries[1][here])), _packed(*entries[:, here])


def align(
    df: DataFrame,
    byte_level: str,
    pieces: bytes,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    digest: bool = False,
) -> DataFrame:
    """Each text's tokens in two vocabularies, grouped where both end, with corpus-wide counts.

    ``byte_level`` is a byte-level tokenizer as the tokenizers library's JSON, ``pieces`` a
    sentencepiece model with byte fallback. Both read the text with a space before it, and
    take names of special tokens as plain text. The new columns are ``n_a`` and ``n_b``, the
    tokens of each; ``n_groups``; ``n_links``, the pairs of tokens that end together;
    ``n_best``, those links whose pair is the most frequent one of its second id in the corpus
    (or one of several); ``count_sum``, the sum over links of how often the corpus links their
    pair; and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256.

    Null and empty texts, and those that the pieces don't spell exactly, have no tokens: all
    numbers are 0 and ``groups`` is empty. ``keep`` names the input columns to return, all by
    default; one named like a new column gives way to it. Each input row gives one row.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in (*numbers, "groups")]
    source = in_small_batches(df).select(df[text_col].alias("_text"), F.struct(F.lit(0).alias("_"), *(df[c] for c in kept)).alias("row"))
    own = "run long, place int, n_a long, n_b long, n_links long, groups string, part int, pairs binary, entries binary"
    schema = StructType([StructField("row", source.schema["row"].dataType), *StructType.fromDDL(own).fields])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        run = TaskContext.get().partitionId() << 32
        links, places, row_type, rows = [], [], None, 0

        def finished() -> Iterator[pa.RecordBatch]:
            if sum(map(len, links)):
                for part, pairs, entries in _runs(np.concatenate(links), np.concatenate(places)):
                    made = [[None], [run], [None], [None], [None], [None], [None], [part], [pairs], [entries]]
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(made, types, strict=True)], names=schema.names)

        for batch in slices(batches, 0):
            row_type = batch.schema.field(1).type
            types = [row_type, pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.string(), pa.int32(), pa.binary(), pa.binary()]
            counts, groups, found = aligner.align(batch.column(0).to_pylist())
            groups = [(hashlib.sha256(g).hexdigest() if digest else g.decode()) if g else "" for g in groups]
            own = np.arange(rows, rows + len(groups))
            links.append(found)
            places.append(np.repeat(own, counts[2]))
            made = [np.full(len(own), run), own, *counts, groups, *[[None] * len(own)] * 3]
            made = [pa.array(x, k) for x, k in zip(made, types[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *made], names=schema.names)
            rows += len(own)
            if sum(map(len, links)) >= RUN or rows >= 1 << _PLACE_BITS - 1:
                yield from finished()
                run, rows, links, places = run + 1, 0, [], []
        yield from finished()

    both = stored(source.mapInArrow(tokenize, schema), "token-alignment")
    runs = both.where("part is not null").withColumn("share", F.pmod(F.xxhash64("run"), F.lit(GROUPS)).cast("int"))
    counts = _merge(_merge(runs, "part", "share"), "part", most=True)
    sums = _contributions(runs, stored(counts, "pair-counts")).groupBy("run", "place").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    texts = both.where("part is null").drop("part", "pairs", "entries")
    return texts.join(sums, ["run", "place"], "left").select(
        *(F.col("row").getField(c).alias(c) for c in kept),
        "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups",
    )


def _contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """What each part of each run adds to its documents, by ``run`` and ``place``."""
    share = F.pmod("share", F.lit(SHARES)).cast("int")
    every = counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"), F.lit(None).cast("long").alias("run"), F.col("pairs").alias("data"))
    rows = every.unionByName(runs.select("part", share.alias("share"), "run", F.col("entries").alias("data")))
    rows = in_small_batches(rows.repartition("part", "share").sortWithinPartitions("part", "share", F.col("run").asc_nulls_first()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, known, table = None, [], None
        for batch in batches:
            for *group, run, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != share:
                    share, known, table = group, [], None
                if run is None:
                    known.append(_unpacked(data, 3))
                    continue
                if table is None:
                    table = np.concatenate(known, 1)
                    table, known = table[:, np.argsort(table[0])], []
                sums = np.zeros((2, 1 << _PLACE_BITS), np.int64)
                most = 0
                for keys, times in _blocks(data, 2):
                    at = np.searchsorted(table[0], keys >> _PLACE_BITS)
                    place = keys & (1 << _PLACE_BITS) - 1
                    np.add.at(sums[0], place, times * table[2][at])
                    np.add.at(sums[1], place, times * table[1][at])
                    most = max(most, int(place.max()))
                found = np.flatnonzero(sums[1, : most + 1])
                made = [pa.array(np.full(len(found), run)), pa.array(found.astype(np.int32)), *(pa.array(s[found]) for s in sums)]
                yield pa.RecordBatch.from_arrays(made, names=["run", "place", "n_best", "count_sum"])

    return rows.mapInArrow(add, "run long, place int, n_best long, count_sum long")
