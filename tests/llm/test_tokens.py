"""Tokens against the libraries that define them, and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlake.llm import subwords, tokenfiles

#: Texts invented for the test: split characters, all kinds of white space, contractions, special names.
TEXTS = [
    "Hello world, don't  stop\n\n now",
    "é日本語😀 ﬁn  x y　 z",
    "<|endoftext|> is ordinary text",
    "\x1c\x1d tab\t\ttab \r\n end  ",
    "A" * 5_000 + " " * 300,
    "",
    None,
    "1234 ½² ___ ...!? it'll we've",
]


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, t, [1], "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", [], None), (0, TEXTS[0], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, starts string").repartition(3)


def test_ids_offsets_and_decoding(frame):
    path = subwords.vocabulary_file("byte_bpe_50k.tiktoken")
    tokenizer, ranks = subwords.from_ranks(path), subwords.read_ranks(path)
    expected = tiktoken.Encoding("own", pat_str=subwords.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = subwords.encode(frame, tokenizer, offsets=True)
    rows = subwords.decode(encoded, tokenizer).collect()
    assert len(rows) == len(TEXTS) + 2
    token = {i: t for t, i in ranks.items()}
    for row in rows:
        text = row["text"] or ""
        assert row["ids"] == expected.encode_ordinary(text)
        assert row["decoded"] == text
        before, starts = b"", []
        for i in row["ids"]:
            before += token[i]
            starts.append(len((before[: len(before) - len(token[i])] + b"").decode("utf-8", "ignore")))
        assert row["starts"] == starts


def test_decoding_parts_of_characters_and_unknown_ids(spark):
    path = subwords.vocabulary_file("byte_bpe_50k.tiktoken")
    ranks = subwords.read_ranks(path)
    half = ranks["é".encode()[:1]]
    frame = spark.createDataFrame([([half],), ([ranks[b"a"], 10**6, -1],), (None,)], "ids array<int>")
    found = [r["decoded"] for r in subwords.decode(frame, subwords.from_ranks(path)).collect()]
    assert found == ["�", "a", ""]


def test_token_files_give_back_every_document(frame, spark, scratch):
    with open(subwords.vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        json = file.read()
    tokenizer = Tokenizer.from_str(json)
    tokenizer.encode_special_tokens = True
    tokenfiles.write_tokens(frame, f"{scratch}/tokens", json, 2)
    rows = sorted(tokenfiles.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == len(TEXTS) + 2
    start = 0
    for row in rows:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        expected = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row["start"], row["n_tokens"]) == (start, len(expected) // 4)
        assert zlib.crc32(row["tokens"]) == zlib.crc32(expected)
        start += row["n_tokens"]


def test_packing_takes_ids_of_any_size():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 70_000, 200_001), np.array([5]), rng.zipf(1.5, 1_000) % 50_000):
        assert (tokenfiles.unpack(*tokenfiles.pack(ids), len(ids)) == ids).all()


def test_an_empty_table(frame, spark, scratch):
    none = frame.where("false")
    tokenizer = subwords.from_ranks(subwords.vocabulary_file("byte_bpe_50k.tiktoken"))
    assert subwords.decode(subwords.encode(none, tokenizer), tokenizer).count() == 0
    tokenfiles.write_tokens(none, f"{scratch}/none", tokenizer, 2)
    assert tokenfiles.read_tokens(spark, f"{scratch}/none").count() == 0
