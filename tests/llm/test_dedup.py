"""The deduplication operators against brute force, on small texts invented for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm.phrases import remove_repeated_passages
from ledgerlake.llm.similar import bands_and_rows, similar_texts
from ledgerlake.llm.suffixes import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, class_id int, kept double"


def corpus() -> list[tuple]:
    """Invented texts that share passages, with copies, ties, empty, null and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["é", "日本", "a|b", "x y"]
    shared = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 2)):
            cut = rng.choice(shared).split(" ")[rng.randint(0, 12) :]
            parts += [" ".join(cut), " ".join(rng.choices(words, k=rng.randint(0, 9)))]
        rows.append((i * 3, rng.choice([" ", "\n", " \t "]).join(parts)))
    near = rows[7][1] + " " + " ".join(rng.choices(words, k=60))
    rows += [(500 + i, near + f" end{i}") for i in range(6)]
    rows += [(600, near), (601, near), (602, ""), (603, None), (604, " \n "), (605, "a b a b " * 40), (606, "one two"), (607, "one two")]
    rows += [(700, "ab" * 300), (None, near), (600, near), (701, shared[0]), (701, shared[1])]
    return [(*r, "clash", 1, 0.5) for r in rows]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def order(doc):
    return -(1 << 63) if doc is None else doc


def test_passages_of_earlier_documents(frame):
    rows = [(r[0], WORD.findall(r[1] or "")) for r in corpus()]
    first: dict = {}
    for doc, words in sorted(rows, key=lambda r: order(r[0])):
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), order(doc))
    expected = []
    for doc, words in rows:
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < order(doc):
                gone |= set(range(i, i + 13))
        expected.append((doc, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    found = [(r[0], r[1], r[2], WORD.findall(r[3])) for r in remove_repeated_passages(frame).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert sum(r[2] for r in found) > 100


@pytest.mark.parametrize("group", [20_000, 2])
def test_strings_that_repeat_anywhere(frame, group):
    """Small groups are sorted, large ones hashed: both find the same strings."""
    length = 60
    rows = [(r[0], (r[1] or "").encode()) for r in corpus()]
    seen = Counter(text[i : i + length] for _, text in rows for i in range(len(text) - length + 1))
    expected = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected.append((doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    found = [(*r[:4], bytes(r[4])) for r in remove_repeated_strings(frame, length, group=group).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("block", [2_000, 2])
def test_classes_and_links_of_similar_texts(frame, block):
    rows = [(r[0], WORD.findall(r[1] or "")) for r in corpus()]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for _, w in rows]
    alike = lambda a, b: bool(a) and 10 * len(a & b) >= 8 * len(a | b)
    links = [[j for j, b in enumerate(sets) if j != i and alike(a, b)] for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
    ids = {k: [rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None] for k in set(label)}
    expected = [(doc, min(ids[label[i]], default=None), len(links[i])) for i, (doc, _) in enumerate(rows)]
    assert sorted(map(tuple, similar_texts(frame, block=block).collect()), key=repr) == sorted(expected, key=repr)


def test_similar_texts_without_ids_have_links(spark):
    words = [f"word{i}" for i in range(100)]
    near = " ".join([*words[:99], "other"])
    rows = [(None, " ".join(words)), (None, near), (None, near), (None, "something else entirely"), (7, " ".join(words[:98]))]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == [(7, 7, 3), (None, 7, 3), (None, 7, 3), (None, 7, 3), (None, None, 0)]


def test_banding_meets_the_recall():
    bands, rows = bands_and_rows(0.8, 0.999)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.999


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, similar_texts])
def test_an_empty_table(frame, operator):
    assert operator(frame.where("false")).count() == 0
