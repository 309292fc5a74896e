from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from caretrail.llm.licenses import NOTICES, SHORT_NOTICES, NoticeFinder, license_notices, license_texts


def words(text: str) -> list[str]:
    return re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", " ", text.lower()).split(" ")


def held(text: str) -> dict:
    """The containment of every notice, from the shingles of the whole text."""
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [[x for x in words(t) if x]] for i in range(len(w) - 4)}
    found: dict = {}
    for name, notice in NOTICES:
        share = len(shingles(notice) & shingles(text)) / len(shingles(notice))
        if share >= 0.8:
            found[name] = max(share, found.get(name, 0))
    return found


def test_finds_notices_wherever_they_stand(spark):
    rng = random.Random(1)
    filler = lambda: " ".join(rng.choice(["the", "a", "license", "software", "of", "é"]) for _ in range(rng.randint(0, 60)))
    rows = [(900, None), (901, ""), (902, "MIT License")]
    for i in range(300):
        notice = rng.choice(NOTICES)[1].split()
        if rng.random() < 0.5:
            notice[rng.choice([0, -1])] = "changed"
        rows.append((i, f"{filler()}\n{(rng.choice([' ', chr(10) + '# '])).join(notice)} {filler()}".upper() if i % 3 else filler()))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, license string").repartition(3)
    result: dict = {}
    for r in license_notices(docs).collect():
        result.setdefault(r.doc_id, {})[r.license] = r.containment
    assert result == {d: found for d, t in rows if (found := held(t.replace("É", "é") if t else ""))}
    assert len(result) > 100 and license_notices(docs.where("false")).collect() == []


@pytest.fixture(scope="module")
def finder():
    return NoticeFinder(list(NOTICES + SHORT_NOTICES + license_texts()))


# Made-up notices around the names of real licenses.
@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("This tool is licensed under the MIT License, see LICENSE.", {"MIT"}),
        ("Licensed under the Apache License 2.0", {"Apache-2.0"}),
        ("The code is released under the terms of the MIT licence", {"MIT"}),
        ("// SPDX-License-Identifier: ISC", {"ISC"}),
        ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", {"AGPL"}),
        ("Frob is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by us", {"AGPL"}),
        ("Frob is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by us", {"LGPL"}),
        ("Frob is distributed under the GPLv3.", {"GPL"}),
        ("Photo: A. Nyone, CC BY-SA 3.0", {"CC-BY-SA-3.0"}),
        ("under a Creative Commons Attribution 4.0 International License", {"CC-BY-4.0"}),
        ("made available under the Eclipse Public License 2.0", {"EPL-2.0"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("You need a driving license under the terms of the contract.", set()),
    ],
)
def test_usual_wordings(finder, text, licenses):
    assert {name for _, name in finder.find(pa.array([None, "", text, "the end"]))} == licenses


def test_whole_texts_are_found_by_most_of_their_words(finder):
    for name, text, *_ in license_texts():
        lines = text.splitlines()
        part = "\n".join(lines[: len(lines) * 9 // 10]) if len(lines) > 30 else text
        assert name in {found for _, found in finder.find(pa.array([part]))}


def test_a_text_close_to_another_license_is_not_taken_for_it(finder):
    texts = {name: text for name, text, *_ in license_texts() if "GNU GENERAL PUBLIC LICENSE\n                       Version 3" in text or name == "CC-BY-4.0"}
    affero = texts["GPL"].replace("29 June", "19 November").replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    alike = texts["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-ShareAlike 4.0").replace("Attribution\n4.0", "Attribution-ShareAlike 4.0")
    found = finder.find(pa.array([affero, alike]))
    assert {name for at, name in found if at == 0} == {"AGPL"} and {name for at, name in found if at == 1} == {"CC-BY-SA-4.0"}


def share_in_windows(text: str, notice: str) -> float:
    """The largest share of the notice's shingles in a window of twice as many, windows overlapping by half."""
    own, known = [x for x in words(text.replace("licence", "license")) if x], [x for x in words(notice.replace("licence", "license")) if x]
    width = min(5, len(known))
    wanted = {tuple(known[i : i + width]) for i in range(len(known) - width + 1)}
    found: dict = {}
    for i in range(len(own) - width + 1):
        if tuple(own[i : i + width]) in wanted:
            for window in (i // len(wanted), i // len(wanted) + 1):
                found.setdefault(window, set()).add(tuple(own[i : i + width]))
    return max(map(len, found.values()), default=0) / len(wanted)


def test_bands_retrieve_altered_whole_texts():
    """Whole licenses with words changed at random, between other words, against every notice compared in full."""
    rng = random.Random(4)
    notices = [(name, text) for name, text, *_ in license_texts()] + list(NOTICES[:14])
    finder = NoticeFinder(notices)
    texts = []
    for _, text in notices * 2:
        changed = [w if rng.random() > 0.03 else "changed" for w in text.split()]
        texts.append(" ".join(rng.choices("the a license software of".split(), k=rng.randint(0, 400)) + changed + ["end"] * rng.randint(0, 50)))
    expected: dict = {}
    for i, text in enumerate(texts):
        for name, notice in notices:
            share = share_in_windows(text, notice)
            if share >= 0.8:
                expected[i, name] = max(share, expected.get((i, name), 0))
    found = finder.find(pa.array(texts))
    assert len(expected) > 50 and found.items() <= expected.items()
    assert len(found) >= 0.99 * len(expected)
