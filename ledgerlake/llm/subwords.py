"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

The tokenizers library does the merging. Training texts repeat their words, so each task
hands it every distinct word once and looks the others up. No token of these vocabularies
crosses the place where a word with its leading white space begins, which makes this exact.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from ledgerlake.llm.texts import compute, gathered, lists, raw

#: How the rank files' vocabularies cut a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Unicode's White_Space characters, as the tokenizers library understands \s.
WHITE_SPACE = "".join(
    map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_CHUNK = re.compile(f"[{WHITE_SPACE}]?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])")

#: Distinct words that a task remembers before it starts afresh, and those encoded at a time.
REMEMBERED, LEARNED = 300_000, 5_000


@lru_cache(1)
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The last merge that makes a token out of lower-ranked ones."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        found = [(ranks.get(a + b, ranks[token]), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
        rank, i = min(found)
        if rank >= ranks[token]:
            return None  # not reachable by merges: only a whole word can be this token
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


@lru_cache(4)
def from_ranks(path: str) -> str:
    """A tokenizer, as the library's JSON, that encodes by the ranks in a rank file."""
    ranks, names = read_ranks(path), byte_characters()
    name = lambda token: "".join(names[b] for b in token)
    merges = [_halves(t, ranks) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(
        models.BPE(
            vocab={name(t): r for t, r in ranks.items()},
            merges=[(name(a), name(b)) for a, b in filter(None, merges)],
            ignore_merges=True,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes many texts with one tokenizer, each distinct word once."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, chunks: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum()))])
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks)), strict=True))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        chunks: list[str] = []
        upto = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            chunks += _CHUNK.findall(text)
            upto[i + 1] = len(chunks)
        if new := [x for x in dict.fromkeys(chunks) if x not in self.codes]:
            for i in range(0, len(new), LEARNED):
                self.learn(new[i : i + LEARNED])
        codes = np.fromiter(map(self.codes.__getitem__, chunks), np.int64, len(chunks))
        lengths = self.lengths[codes]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return gathered(self.ids, self.starts[codes], lengths), np.diff(total[upto])


@lru_cache(2)
def token_bytes(tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's bytes one after another, with the start and length of each id."""
    back = {c: b for b, c in byte_characters().items()}
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=False)
    tokens = {i: bytes(back[c] for c in t) for t, i in vocabulary.items() if all(c in back for c in t)}
    size = max(tokens, default=-1) + 2  # the last stands for ids outside the vocabulary
    lengths = np.fromiter((len(tokens.get(i, b"")) for i in range(size)), np.int64, size)
    return np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode(
    df: DataFrame, tokenizer: str, text_col: str = "text", keep: Sequence[str] | None = None, offsets: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, without special tokens.

    ``tokenizer`` is the library's JSON (see ``from_ranks``). With ``offsets``, ``starts``
    tells the character in which each token begins; tokens that share a character share
    its place. Null and empty texts have no ids. Each input row gives one row.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = WordEncoder(tokenizer)

        def work(texts: pa.Array) -> list[pa.Array]:
            ids, counts = encoder.encode(texts.to_pylist())
            made = [lists(ids, counts, pa.int32())]
            if offsets:
                made.append(lists(_characters(texts, ids, counts), counts, pa.int32()))
            return made

        return work

    def _characters(texts: pa.Array, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        data, at = raw(texts)
        before = np.cumsum((data & 0xC0) != 0x80)  # characters begun up to and with each byte
        lengths = token_bytes(tokenizer)[2][ids]
        character = before[np.cumsum(lengths) - lengths] - 1 if len(ids) else np.zeros(0, np.int64)
        first = np.concatenate([[0], before])[at[:-1]]
        return (character - np.repeat(first, counts)).astype(np.int32)

    return compute(df, make, "ids array<int>" + ", starts array<int>" * offsets, keep, text_col)


def decode(
    df: DataFrame, tokenizer: str, ids_col: str = "ids", keep: Sequence[str] | None = None, as_text: bool = True
) -> DataFrame:
    """Add ``decoded``, the text (or with ``as_text`` false the bytes) that the ids stand for.

    A token may hold part of a character, so bytes are joined before they become text;
    what is then still incomplete shows as U+FFFD. Null lists decode to nothing, and so
    do ids outside the vocabulary.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c != "decoded"]
    source = df.select(df[ids_col].alias("_ids"), *(df[c] for c in kept))
    schema = StructType([*source.schema.fields[1:], StructField("decoded", StringType() if as_text else BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts, lengths = token_bytes(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = batch.column(0)
                counts = np.diff(found.offsets.to_numpy()) if len(found) else np.zeros(0, np.int64)
                ids = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = np.where((ids < 0) | (ids >= len(lengths)), len(lengths) - 1, ids)
                data = gathered(values, starts[ids], lengths[ids]).tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
                cut = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
                made = pa.array([x.decode("utf-8", "replace") for x in cut] if as_text else cut, pa.string() if as_text else pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], made], names=schema.names)

    return source.mapInArrow(run, schema)
