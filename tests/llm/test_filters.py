"""Filters and scans: held-out accuracy, brute force, and small texts invented for the test."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import pytest

from ledgerlake.llm import leaks, licences, maintext, repetition, toxicity
from ledgerlake.llm.jobs import toxicity_scores

SCHEMA = "doc_id long, text string, kept string, toxicity int, dice int"


def frame_of(spark, texts):
    rows = [(i, t, "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) / len(toxic) > 0.88 and sum(clean) / len(clean) < 0.01


def test_toxicity_knows_misspelt_words_and_odd_texts(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choices(["the", "house", "and", "garden", "river", "of", "stone"], k=30)) for _ in range(200)]
    texts = [t + (" you worthless clown" if i % 4 == 0 else "") for i, t in enumerate(plain)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(200)])
    frame = frame_of(spark, [plain[0] + " you worthlesss clownn", plain[1], "", None, "12 % 3"])
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(frame, model).collect()}
    assert scores[0] > 0.5 > scores[1]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores.values())
    for known in ([], [1, 1], [0, 0]):
        assert len(toxicity.score(frame, toxicity.train(texts[: len(known)], known)).collect()) == 5


def test_repetition_counts(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))) + "\n" + rng.choice(["x #y\nx #y", "", "é é\n\n"])
        for _ in range(80)
    ] + ["", None, "\n\n \n", "one line of words\n" * 20, " ".join(f"w{i}" for i in range(500))]
    found = {r["doc_id"]: r for r in repetition.repetition(frame_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(inside)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert found[len(texts) - 1]["kept"]


def test_edit_distance_equals_the_table_of_all_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert leaks.Pattern(item).distance(text) == min(row)


def test_leaks_with_and_without_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly boil their jugs of quince."
    around = "Some other words stand here before it. "
    texts = [
        around + item + around,
        around + item.upper().replace(" ", "\n") + around,
        around + item.replace("lazy", "lasy").replace("seven", "sevn"),
        around + item[:40],
        "",
        None,
    ]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item), (4, item)], "item_id long, text string")
    for letters in (1_000_000, 10):
        found = {tuple(r) for r in leaks.find_leaks(frame_of(spark, texts), benchmark, block_letters=letters).collect()}
        assert found == {(d, i, e) for d, e in ((0, 0), (1, 0), (2, 2)) for i in (1, 4)}
    assert leaks.find_leaks(frame_of(spark, texts), benchmark.where("false")).count() == 0


def test_punctuation_of_any_script_does_not_count(spark):
    item = "\u201cDon\u2019t look\u201d \u2014 said the seventh wizard\u2026 and\u00a0boiled another jug of caf\u00e9 quince\u3002"
    text = "Before. \"Don't look\" - said the seventh wizard... and boiled another jug of caf\u00e9 quince. After."
    for found_in, searched in ((text, item), (f"Before {item} after", text.removeprefix("Before. ").removesuffix(" After."))):
        benchmark = spark.createDataFrame([(1, searched)], "item_id long, text string")
        assert [tuple(r) for r in leaks.find_leaks(frame_of(spark, [found_in]), benchmark).collect()] == [(0, 1, 0)]
    assert leaks.plain("\u0939\u093f\u0928\u094d\u0926\u0940") == "\u0939\u093f\u0928\u094d\u0926\u0940"  # marks belong to words


def test_long_texts_beyond_ascii_are_made_plain_quickly():
    text = "\u0421\u043b\u043e\u0432\u043e \u2014 \U0001f600 " * 60_000
    begun = time.process_time()
    assert leaks.plain(text) == " ".join(["\u0441\u043b\u043e\u0432\u043e"] * 60_000)
    assert time.process_time() - begun < 2


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Q: What is 7 times 8? A: 56", "what is 7 times 8", "Somewhat is 7 times 8", "What is 7 times 80?", "What is 7 time 8?",
             "What is 7 times 81, and what is 7 times 8?"]
    benchmark = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "?!")], "item_id long, text string")
    found = leaks.find_leaks(frame_of(spark, texts), benchmark)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0), (1, 1, 0), (5, 1, 0)]
    assert leaks.find_leaks(frame_of(spark, texts), benchmark, min_letters=leaks.MIN_LETTERS).count() == 0


def test_licence_wordings(spark):
    grant = licences.TEMPLATES["MIT"][3].replace(". ", ".\n\n")
    texts = [
        "Some text.\nReleased under the MIT license\nMore text.",
        f"Title\n\n{licences.TEMPLATES['ISC'][1]}\n\nend",
        "Nothing of the kind is said here, in so many words.",
        grant,
        "",
        None,
        "Licensed under the Apache License, Version 2.0.\n" * 3,
    ]
    found = [(r["doc_id"], r["licence"]) for r in licences.find_licences(frame_of(spark, texts)).collect()]
    assert sorted(set(found)) == [(0, "MIT"), (1, "ISC"), (3, "MIT"), (6, "Apache-2.0")]
    assert licences.find_licences(frame_of(spark, texts), {}).count() == 0


def test_licence_wordings_within_other_words(spark):
    # Made-up notices; the names and years belong to nobody.
    notices = licences.TEMPLATES
    warranty = "The software is provided as is, without warranty of any kind, express or implied."
    block = "\n".join(f"// {line}" for line in [*notices["MIT"][3].split("\n"), "", *[warranty] * 4])
    edited = notices["BSD-3-Clause"][1].replace("copyright holder", "Example Company").replace("Redistribution and", "")
    texts = [
        "Copyright (c) 2020 Jane Doe. Released under the MIT License.",
        f"This file has seven words before it. {notices['Apache-2.0'][0]} And more after it.",
        block,
        f"int x; /* {edited} */ int y;",
        f"{notices['BSD-2-Clause'][1]} {warranty}",
        *(f"Notes of Jane Doe. {notices[name][2]} See there." for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")),
        "One part is released under the MIT License, the other is licensed under CC BY 4.0. Both are small.",
        "The license of the software is under review, and the terms of the work are not yet public.",
    ]
    rows = licences.find_licences(frame_of(spark, texts)).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in rows) == [
        (0, "MIT"), (1, "Apache-2.0"), (2, "MIT"), (3, "BSD-3-Clause"), (4, "BSD-2-Clause"), (5, "GPL-2.0"),
        (6, "GPL-3.0"), (7, "LGPL-2.1"), (8, "LGPL-3.0"), (9, "AGPL-3.0"), (10, "CC-BY-4.0"), (10, "MIT"),
    ]
    passages = {(r["doc_id"], r["licence"]): (r["dice"], r["passage"]) for r in rows}
    assert passages[0, "MIT"] == (1.0, "Released under the MIT License.")
    assert passages[1, "Apache-2.0"] == (1.0, notices["Apache-2.0"][0])


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Head &amp; line</h1><p>First  paragraph<br>of the
<b>text</b>, long enough to be one.<p>Second paragraph, which also ends with a full stop.</p>
<section class="comments"><p>A reader wrote this comment, and it ends with a full stop.</p></section></article>
<div class="sidebar"><p>Read more</p></div><footer>&copy; 2025</footer></body></html>"""


@pytest.mark.parametrize("pages", [[], [PAGE] * 20])
def test_main_text(spark, pages):
    frame = frame_of(spark, [PAGE, "", None, "<div", "<p>Only a paragraph that is long enough to be the text.</p>"])
    rows = {r["doc_id"]: r["text"] for r in maintext.main_text(frame, maintext.train(pages), "text", ["doc_id"]).collect()}
    assert rows[0] == (
        "Head & line\n\nFirst paragraph of the text, long enough to be one.\n\n"
        "Second paragraph, which also ends with a full stop."
    )
    assert rows[1] == rows[2] == "" and rows[4].startswith("Only a paragraph")


#: Parts of an article made up for the test, and how they read.
PARTS = {
    '<section id="discussion"><p>We discuss the results of the study here.</p></section>': "We discuss the results of the study here.",
    '<h2 id="related-work">Related work</h2>': "Related work",
    "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds for all of them.</p>": "So x=2 holds for all of them.",
    "<object><p>A map of the town is shown here.</p></object>": "A map of the town is shown here.",
    '<p>An icon <svg><path d="x">and the text goes on from there.</p>': "An icon and the text goes on from there.",
    "<p>A chart: <svg><text x='1'>Sales <tspan>2024</tspan></text></svg> as drawn.</p>": "A chart: Sales 2024 as drawn.",
    '<section id="comments"><p>I like this article very much, thanks.</p></section>': "",
    '<div class="share"><p>Send this page to all of your friends.</p></div>': "",
}


@pytest.mark.parametrize("pages", [[], [PAGE] * 20])
def test_articles_keep_all_their_parts(pages):
    model = maintext.train(pages)
    for part, text in PARTS.items():
        end = "The last words of this article are these."
        page = f"<body><nav>Home</nav><article><h1>Title here</h1>{part}<p>{end}</p></article><footer>x</footer></body>"
        tree = maintext.Tree()
        maintext.parse(page, tree)
        content = maintext.Beliefs(tree, model.weights, model.pairs).content >= 0.5
        found = [t for t, c in zip(tree.texts, content, strict=True) if c and t]
        assert " ".join(found) == " ".join(filter(None, ["Title here", text, end])), part


@pytest.mark.parametrize("piece", ["i<n ", "<a '", "<!", "<svg>", "<div>", "<ul><li>", "<li></ul>"])
def test_broken_pages_take_linear_time(piece):
    began = time.process_time()
    tree = maintext.Tree()
    maintext.parse(piece * (500_000 // len(piece)), tree)
    maintext.Beliefs(tree, maintext.PRIOR, maintext.PAIRS)
    assert time.process_time() - began < 30
