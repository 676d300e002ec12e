"""Token alignment against whole texts encoded by both libraries and compared byte by byte."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import alignment
from ledgerlake.llm.subwords import byte_characters, vocabulary_file


@pytest.fixture(scope="module")
def files():
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(vocabulary_file("piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain(texts, files):
    """n_a, n_b, groups and links of each text, without the aligner."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    back = {c: x for x, c in byte_characters().items()}
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(back[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            yield 0, 0, "", []
            continue
        ends_a, ends_b = (list(np.cumsum([len(x) for x in y])) for y in (bytes_a, bytes_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        yield len(ids_a), len(ids_b), ";".join(groups), links


def corpus():
    """Invented texts with all kinds of white space, marks, controls and names of special tokens."""
    draw = random.Random(7)
    parts = ["the", "house", " ", "  ", "\n", "\r\n", "\r", "\t", " \n ", " ", "　", "\x1c", "\x0b", ";\r", "{", "x;", "'s", "é", "日本", "ﬁ", "①", "🙂", "12", "3.5", "\x00", "́"]
    parts += ["<|endoftext|>", "<s>", "</s>", "<0x41>", "<unk>", "Überraschung", "http://a.b/c", " and", " of", "…"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(600)]
    return texts + ["", None, " ", "a▁b", "the house " * 2_000, "x" * 3_000] + ["the same text."] * 40


def test_equals_whole_texts_encoded_by_both_libraries(spark, files):
    texts = corpus()
    want = list(plain(texts, files))
    count = Counter(link for *_, links in want for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    df = spark.createDataFrame([(i, t, "clash", 5) for i, t in enumerate(texts)], "doc_id long, text string, groups string, run int")
    found = alignment.align(df.repartition(5), *files, keep=["doc_id", "run", "groups"])
    assert found.columns == ["doc_id", "run", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        best = sum(count[x] == most[x[1]] for x in links)
        assert rows[i] == (5, n_a, n_b, len(links), len(links), best, sum(count[x] for x in links), groups), texts[i]


def test_runs_are_merged_in_order(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 7)
    monkeypatch.setattr(alignment, "RUN", 50)
    draw = np.random.default_rng(1)
    runs = [np.sort(draw.choice(400, 90, replace=False)) * 300_000 for _ in range(9)]
    total = Counter()
    for i, keys in enumerate(runs):
        total.update(dict.fromkeys(keys.tolist(), i + 1))
    parts = list(alignment.merged([alignment._packed(k, np.full(len(k), i + 1)) for i, k in enumerate(runs)]))
    assert len(parts) > 3
    for before, after in zip(parts, parts[1:]):
        assert before[0, -1] >> 20 < after[0, 0] >> 20
    assert np.concatenate(parts, 1).T.tolist() == [list(x) for x in sorted(total.items())]
    assert list(alignment.merged([])) == []


def test_null_ids_and_an_empty_table(spark, files):
    df = spark.createDataFrame([(None, "a b")] * 3, "doc_id long, text string").coalesce(1)
    assert [r["count_sum"] for r in alignment.align(df, *files).collect()] == [6, 6, 6]
    assert alignment.align(df.where("false"), *files).count() == 0
