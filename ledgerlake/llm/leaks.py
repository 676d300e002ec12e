"""Benchmark decontamination: find test items in a corpus, also slightly edited ones.

An item of n letters may differ from the corpus in a set share of n. Cut into one piece
more than these edits, at least one piece must occur unchanged; an Aho-Corasick automaton
finds all pieces in one pass over a text, and Myers' bit-parallel edit distance then
decides the few places found. Short items must occur unchanged, as whole words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import documents, slices

#: Edits allowed, as a share of the item's letters.
ERROR_SHARE = 0.05
#: Items below this many letters may be ordinary phrases: found word for word only, and no proof of a leak.
MIN_LETTERS = 40
#: Letters of benchmark items that one pass over the corpus looks for.
BLOCK_LETTERS = 4_000_000

_BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@cache
def _other_breaks() -> np.ndarray:
    """For every character, whether it is punctuation, a sign or a space beyond ASCII."""
    return np.array([c >= 128 and unicodedata.category(chr(c))[0] in "PSZ" for c in range(sys.maxunicode + 1)])


def plain(text: str) -> str:
    """Lower case, with one space for each run of white space, signs and punctuation."""
    if not text.isascii():
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        text = np.where(_other_breaks()[letters], np.uint32(32), letters).tobytes().decode("utf-32-le", "surrogatepass")
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_BREAKS).split()).decode()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item in ``errors + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class Pattern:
    """An item prepared for Myers' algorithm: one bit for each of its letters."""

    def __init__(self, item: str) -> None:
        self.size, self.places = len(item), {}
        for i, letter in enumerate(item):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def distance(self, text: str) -> int:
        """The fewest edits that turn the item into some part of the text."""
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, score = full, 0, self.size
        best = score
        for letter in text:
            match = self.places.get(letter, 0) | down
            diagonal = (((match & up) + up) ^ up) | match
            falls, rises = up & diagonal, down | (full & ~(up | diagonal))
            if rises & last:
                score += 1
            elif falls & last:
                score -= 1
                best = min(best, score)
            rises <<= 1
            down = full & rises & diagonal
            up = full & ((falls << 1) | ~(rises | diagonal))
        return best


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items, self.automaton = items, ahocorasick.Automaton()
        self.short = [len(t) < MIN_LETTERS for _, t in items]
        self.errors = [0 if s else int(len(t) * ERROR_SHARE) for s, (_, t) in zip(self.short, items, strict=True)]
        self.patterns = [Pattern(t) for _, t in items]
        where: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(items):
            for at, piece in pieces(text, self.errors[n]):
                where.setdefault(piece, []).append((n, at))
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """Every item that the text holds, with its least number of edits."""
        text, found, seen = plain(text), {}, {}
        for end, (size, places) in self.automaton.iter(text):
            for n, at in places:
                if found.get(n) == 0:
                    continue
                start, errors = end + 1 - size - at, self.errors[n]
                if self.short[n]:
                    if text[max(0, start - 1) : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found[n] = 0
                    continue
                if n in seen and seen[n] <= start <= seen[n] + errors:  # the window just tried covers this one
                    continue
                window = text[max(0, start - errors) : start + len(self.items[n][1]) + 2 * errors]
                seen[n] = start
                edits = self.patterns[n].distance(window)
                if edits <= errors:
                    found[n] = min(edits, found.get(n, edits))
        return [(self.items[n][0], edits) for n, edits in found.items()]


def _blocks(benchmark: DataFrame, letters: int, least: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    held, size = [], 0
    for row in benchmark.toLocalIterator():
        text = plain(row["text"])
        if row["item_id"] is None or len(text) < max(1, least):
            continue
        if held and size + len(text) > letters:
            yield held
            held, size = [], 0
        held.append((row["item_id"], text))
        size += len(text)
    if held:
        yield held


def find_leaks(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_letters: int = BLOCK_LETTERS,
    min_letters: int = 1,
) -> DataFrame:
    """Which texts hold which benchmark items: ``doc_id``, ``item_id`` and ``edits``.

    Case, punctuation and white space don't count. Items of under ``MIN_LETTERS`` letters
    are found only without edits and as whole words; a caller to whom they prove nothing
    leaves them out by ``min_letters``. Items without an id are not searched for; null and
    empty texts hold none. The corpus is read once for each block of items; repeated rows
    give repeated results.
    """
    texts = documents(df, id_col, text_col)
    items = documents(benchmark, item_col, item_text_col).select(F.col("doc_id").alias("item_id"), "text")
    found = None
    for block in _blocks(items, block_letters, min_letters):

        def search(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            finder = Finder(block)
            for batch in slices(batches, 1):
                rows = [
                    (doc, item, edits)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for item, edits in finder.find(text)
                ]
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "edits"])

        part = texts.mapInArrow(search, "doc_id long, item_id long, edits long")
        found = part if found is None else found.union(part)
    if found is None:
        return texts.where("false").selectExpr("doc_id", "doc_id as item_id", "doc_id as edits")
    return found
