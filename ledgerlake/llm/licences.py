"""Licence scans: which passages of a text are the wording of a known licence."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import documents

MIN_DICE = 0.8

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""


def _gnu_notice(subject: str, name: str, version: str) -> str:
    return f"""{subject} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
    version."""


#: Licence identifiers (SPDX) and the wordings by which texts state them.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        _MIT_GRANT,
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License v3.0.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "Released under the GNU General Public License v2.0.",
        _gnu_notice("This program", "General Public License", "2"),
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU Lesser General Public License v2.1.",
        _gnu_notice("This library", "Lesser General Public License", "2.1"),
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU Lesser General Public License v3.0.",
        _gnu_notice("This library", "Lesser General Public License", "3"),
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU Affero General Public License v3.0.",
        _gnu_notice("This program", "Affero General Public License", "3"),
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        _BSD_CONDITIONS,
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "ISC": (
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}


#: A word with the signs and white space after it.
_WORD = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"


def _once(column: Column) -> Column:
    """The column as a generator's output: computed once, where a plain one would be for each use."""
    return F.explode(F.array(column))


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def _template_pairs(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _template(name: str, pairs: list[str], min_dice: float) -> Column:
    """A template with the fewest pairs a passage must share with it, and the most it may have."""
    known = sorted(set(pairs))
    return F.struct(
        F.lit(name).alias("licence"),
        F.array(*map(F.lit, known)).alias("known"),
        F.lit(max(1, math.ceil(len(known) * min_dice / (2 - min_dice) - 1e-9))).alias("least"),
        F.lit(math.floor(len(pairs) * (2 - min_dice) / min_dice + 1e-9)).alias("most"),
    )


def _stretches(template: Column, pairs: Column) -> Column:
    """Every stretch that may be the best for the template: it begins and ends with a run of shared pairs.

    A stretch without its whole run, or with other pairs at its ends, has no better coefficient.
    """
    places, least, most = template["places"], template["least"], template["most"]

    def place(i: Column) -> Column:
        return F.get(places, i)

    def ends(i: Column) -> Column:
        def is_end(j: Column) -> Column:
            after = F.coalesce(place(j + 1), F.lit(2**31 - 1))
            return (place(j) - place(i) < most) & ((after > place(j) + 1) | (after - place(i) >= most))

        last = F.least(i + most, F.size(places)) - 1
        return F.filter(F.sequence(i + least - 1, last), is_end)

    def stretch(i: Column, j: Column) -> Column:
        part = F.slice(pairs, place(i) + 1, place(j) - place(i) + 1)
        return F.struct(
            template["licence"].alias("licence"),
            place(i).alias("first"),
            place(j).alias("last"),
            F.size(F.array_intersect(part, template["known"])).alias("shared"),
            (F.size(F.array_distinct(part)) + F.size(template["known"])).alias("sizes"),
        )

    starts = F.filter(
        F.sequence(F.lit(0), F.size(places) - 1),
        lambda i: (F.coalesce(place(i - 1), F.lit(-2)) < place(i) - 1)
        & F.coalesce(place(i + least - 1) - place(i) < most, F.lit(False)),
    )
    return F.flatten(F.transform(starts, lambda i: F.transform(ends(i), lambda j: stretch(i, j))))


def _apart(found: Column) -> Column:
    """The stretches, best first, without those that overlap a better one."""

    def add(kept: Column, new: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["first"] <= new["last"] + 1) & (new["first"] <= k["last"] + 1))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_licences(
    df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """The passages worded like a licence: ``doc_id``, ``licence``, ``dice`` and ``passage``.

    A passage is any stretch of words, whatever stands around it and however it is broken
    into lines. The Dice coefficient compares the distinct word pairs of passage and
    template. Where passages overlap, the one furthest above ``min_dice`` for its length
    counts (the last licence by name among equals), so a long notice goes before a sentence
    within it. Null and empty texts have none; a passage that occurs several times in a text
    has one row.
    """
    known = [(name, _template_pairs(text)) for name, texts in sorted(templates.items()) for text in texts]
    known = [(name, pairs) for name, pairs in known if pairs]
    source = documents(df, id_col, text_col)
    if not known:
        return source.where("false").selectExpr("doc_id", "text as licence", "0D as dice", "text as passage")
    every = F.array(*map(F.lit, sorted({p for _, pairs in known for p in pairs})))
    wordings = F.array(*(_template(name, pairs, min_dice) for name, pairs in known))
    plain = F.lower(F.trim(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")))

    def shared(template: Column) -> Column:
        return F.array_intersect("shared", template["known"])

    def placed(template: Column) -> Column:
        own = F.transform("pairs", lambda p, i: F.when(F.array_contains(template["known"], p), i))
        return template.withField("places", F.filter(own, lambda i: i.isNotNull()))

    def rated(s: Column) -> Column:
        return F.struct(
            (2 * s["shared"] - min_dice * s["sizes"]).alias("excess"),
            s["licence"].alias("licence"),
            (2 * s["shared"] / s["sizes"]).alias("dice"),
            s["first"].alias("first"),
            s["last"].alias("last"),
        )

    likely = (
        source.select("*", _once(word_pairs(F.split(plain, " "))).alias("pairs"))
        .select("*", _once(F.array_intersect("pairs", every)).alias("shared"))
        .where(F.size("shared") > 0)
        .select("*", _once(F.filter(wordings, lambda t: F.size(shared(t)) >= t["least"])).alias("likely"))
        .where(F.size("likely") > 0)
        .select("doc_id", "text", "pairs", _once(F.transform("likely", placed)).alias("likely"))
    )
    stretches = F.flatten(F.transform("likely", lambda t: _stretches(t, F.col("pairs"))))
    found = (
        likely.select("doc_id", "text", _once(F.transform(stretches, rated)).alias("found"))
        .select("doc_id", "text", _once(F.filter("found", lambda s: s["dice"] >= min_dice)).alias("found"))
        .where(F.size("found") > 0)
        .select("doc_id", "text", _once(F.sort_array("found", asc=False)).alias("found"))
        .select("doc_id", "text", _once(_apart(F.col("found"))).alias("found"))
        .select("doc_id", "found", _once(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).alias("words"))
    )

    def quoted(s: Column) -> Column:
        passage = F.array_join(F.slice("words", s["first"] + 1, s["last"] - s["first"] + 2), "")
        return F.struct(s["licence"], s["dice"], F.regexp_replace(passage, r"\s[^\p{L}\p{N}]*$", "").alias("passage"))

    return found.select("doc_id", F.explode(F.array_distinct(F.transform("found", quoted))).alias("best")).select(
        "doc_id", "best.licence", "best.dice", "best.passage"
    )
