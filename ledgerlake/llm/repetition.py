"""Quality rules: how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.texts import Spans, compute, mixed, owners, raw, words

#: The share of a text's word characters that may lie in word sequences, of each length, that it has used before.
MAX_REPEATED = {5: 0.15, 7: 0.13, 10: 0.10}
#: The share of word characters that may lie in lines that repeat an earlier line.
MAX_REPEATED_LINES = 0.20
#: A text needs this many words, and no more than this share of them in repeated five-word windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

SYMBOLS = b"#*$%&|<>"

FIELDS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, repeated_share double, repeated_line_share double, kept boolean"""


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often = later.copy()
    often[order[:-1][same]] = True
    return often, later


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change)[:size] > 0


def measure(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``FIELDS`` for an array of texts."""
    data, offsets = raw(texts)
    size, spans = len(texts), Spans.of_bytes(data)
    starts, ends, owner = words(data, offsets)
    per_text = lambda who, weights=None: np.bincount(who, weights, size).astype(np.int64)[:size]
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = begun[ends] - begun[starts]
    n_words, word_chars = per_text(owner), per_text(owner, chars)
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, list(SYMBOLS)))])

    word_ids, salt = spans.hashes(starts, ends), mixed(np.arange(1, size + 1, dtype=np.uint64))
    word_spans = Spans(word_ids)

    def windows(width: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(owner[: len(owner) - width + 1] == owner[width - 1 :]) if len(owner) >= width else owner[:0]
        return at, word_spans.hashes(at, at + width) ^ salt[owner[at]]

    at, keys = windows(5)
    repeat_words = per_text(owner[covered(at[repeats(keys)[0]], 5, len(owner))])

    share = np.zeros(size)
    over = np.zeros(size, bool)
    for width, most in MAX_REPEATED.items():
        at, keys = (at, keys) if width == 5 else windows(width)
        inside = covered(at[repeats(keys)[1]], width, len(owner))
        part = per_text(owner[inside], chars[inside]) / np.maximum(word_chars, 1)
        share, over = np.maximum(share, part), over | (part > most)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1])) if size else offsets[:0]
    line_ends = np.sort(np.concatenate([offsets[1:], breaks])) if size else offsets[:0]
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last > first
    line_owner = owner[first[full]]
    again = repeats(spans.hashes(line_starts[full], line_ends[full]) ^ salt[line_owner])[1]
    upto = np.concatenate([[0], np.cumsum(chars)])
    line_chars = (upto[last] - upto[first])[full]
    line_share = per_text(line_owner[again], line_chars[again]) / np.maximum(word_chars, 1)

    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    made = [n_words, word_chars, np.diff(symbols[offsets]), per_text(line_owner[again]), repeat_words, failed]
    return [pa.array(x) for x in (*made, share, line_share, ~failed & ~over & (line_share <= MAX_REPEATED_LINES))]


def repetition(df: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add measures of repetition to each row, and ``kept``, whether the text passes.

    Words are runs without ASCII white space. ``repeated_share`` is the largest share of
    word characters in word sequences of 5, 7 or 10 words that the text has used before;
    ``repeated_line_share`` the same for whole lines. A null text counts as empty, and a
    text under ten words is not kept. Each input row gives one row.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return measure

    return compute(df, make, FIELDS, keep, text_col)
