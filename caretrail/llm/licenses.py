"""License notices in documents: MinHash bands over windows of words retrieve known notices.

Texts and notices are compared as sets of word shingles, case, punctuation and the spelling "licence"
aside. Overlapping windows about as long as a notice slide over each text. A notice is looked at where
the least hash of a window equals its own under one of several hash functions. Each function is a band of
one row, as a window may hold twice as many shingles as the notice; there are as many bands as it takes
to miss a notice that is held at most once in a thousand times. Of the notices retrieved, a text holds
one of ``n`` shingles if at least ``LEAST_CONTAINMENT`` of them stand in one of its windows of ``2 n``,
which overlap by half.

Notices are of three kinds: opening sentences and standard headers, the usual short forms that name a
license, and whole license texts, kept in the folder ``license_texts`` as ``<license>.txt`` or
``<license>_<version>.txt``.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.words import PUNCTUATION, hash_words, in_pieces, mixed

#: Words of a shingle. A shorter notice is one shingle of all its words.
WIDTH = 5
LEAST_CONTAINMENT = 0.8
#: The chance that no band retrieves a notice of which just ``LEAST_CONTAINMENT`` is held.
MOST_MISSED = 0.001

_LEADS = ("licensed under", "released under", "distributed under", "available under", "published under", "provided under", "covered by", "governed by", "subject to", "terms of")
#: Names that only say something about a license after words such as "licensed under".
_NAMES = {
    "MIT": ("the MIT License", "an MIT license", "a MIT license", "MIT license", "the MIT/X11 license", "an MIT-style license", "the Expat license"),
    "Apache-2.0": ("the Apache License", "an Apache license", "the Apache 2.0 license", "the Apache 2 license", "the Apache-2.0 license", "Apache License", "Apache 2.0", "the Apache Software License"),
    "BSD": ("the BSD license", "a BSD license", "BSD license", "a BSD-style license", "the 2-clause BSD", "the 3-clause BSD", "a 2-clause BSD", "a 3-clause BSD", "the BSD 2-clause", "the BSD 3-clause", "the new BSD license", "the modified BSD license", "the revised BSD license", "the simplified BSD license"),
    "GPL": ("the GNU General Public License", "version 2 of the GNU General Public License", "version 3 of the GNU General Public License", "the GNU GPL", "GNU GPL", "the GPL", "the GPLv2", "the GPLv3", "GPLv2", "GPLv3"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU Library General Public License", "version 2.1 of the GNU Lesser General Public License", "version 3 of the GNU Lesser General Public License", "the GNU LGPL", "GNU LGPL", "the LGPL", "the LGPLv2", "the LGPLv3", "LGPLv2", "LGPLv3"),
    "AGPL": ("the GNU Affero General Public License", "version 3 of the GNU Affero General Public License", "the GNU AGPL", "GNU AGPL", "the AGPL", "the AGPLv3", "AGPLv3"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License version 2.0", "the Mozilla Public License v. 2.0", "the MPL 2.0", "MPL 2.0"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License version 2.0", "the Eclipse Public License v. 2.0", "the EPL 2.0"),
    "EPL-1.0": ("the Eclipse Public License 1.0", "the Eclipse Public License version 1.0", "the Eclipse Public License v1.0", "the EPL 1.0"),
    "ISC": ("the ISC license", "an ISC license", "ISC license"),
    "Unlicense": ("the Unlicense",),
    "BSL-1.0": ("the Boost Software License",),
    "Zlib": ("the zlib license", "a zlib license", "the zlib/libpng license"),
    "OFL-1.1": ("the SIL Open Font License", "the Open Font License"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "CC0-1.0": ("CC0", "the CC0", "a CC0", "Creative Commons Zero"),
    "WTFPL": ("the WTFPL",),
}
_IDENTIFIERS = {
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"), "GPL": ("GPL-2.0", "GPL-3.0"), "LGPL": ("LGPL-2.0", "LGPL-2.1", "LGPL-3.0"), "AGPL": ("AGPL-3.0",), "GFDL": ("GFDL-1.2", "GFDL-1.3"),
} | {name: (name,) for name in ("MIT", "Apache-2.0", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "ISC", "Unlicense", "BSL-1.0", "Zlib", "OFL-1.1", "CC0-1.0", "WTFPL", "PSF-2.0", "Artistic-1.0")}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _short_forms() -> Iterator[tuple[str, str]]:
    for name, written in _NAMES.items():
        yield from ((name, f"{lead} {w}") for w in written for lead in _LEADS)
    for name, written in _IDENTIFIERS.items():
        yield from ((name, f"SPDX-License-Identifier: {w}") for w in written)
    for short, long in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            for form in (f"CC {short} {version}", f"Creative Commons {long} {version}", f"Creative Commons {long} License {version}", f"creativecommons.org/licenses/{short}/{version}"):
                yield f"CC-{short}-{version}", form


_SHORT_FORMS = tuple(_short_forms())

#: Opening sentences, standard headers and short forms of at least ``WIDTH`` words.
NOTICES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by"),
    ("AGPL", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
)

#: Words that a whole text must have besides, where another license repeats most of it.
_MARKS = {
    "GPL_3": "Version 3, 29 June 2007",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International",
    "ISC": "provided that the above copyright notice and this permission notice appear in all copies",
}

_LICENCE, _LICENSE = hash_words(pa.array(["licence license"]))[0]
_WEIGHTS = mixed(np.arange(501, 501 + WIDTH, dtype=np.uint64)) | np.uint64(1)
_BAND_FACTORS = mixed(np.arange(601, 665, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)
_TABLE = 1 << 16
#: Notices of up to this many shingles have windows of just their length.
_SHORT = 8


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, first = hash_words(texts, PUNCTUATION)
    words[words == _LICENCE] = _LICENSE
    return words, first


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    full = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for i in range(width):
        full += words[i : i + len(full)] * _WEIGHTS[i]
    return mixed(full)


def _least_of_runs(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every ``count`` neighbours."""
    size = 1
    while size < count:
        step = min(size, count - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _blocks(length: int) -> tuple[int, int]:
    """``(block, blocks)``: windows of so many blocks, one from each block on, of which one covers any run of ``length``.

    Blocks grow by a half or a third, so that notices of similar length share windows.
    """
    if length <= _SHORT:
        return 1, length
    block = 2
    while 4 * block + 1 < length:
        block = block * 3 // 2 if block & (block - 1) == 0 else block * 4 // 3
    return block, 5


class _Windows:
    """The bands of all notices that are looked for in windows of one length."""

    def __init__(self, block: int, blocks: int):
        self.block, self.blocks = block, blocks
        self.notices: list[tuple[int, np.ndarray]] = []
        self.bands = 1

    def add(self, number: int, shingles: np.ndarray) -> None:
        self.notices.append((number, shingles))
        held = int(np.ceil(LEAST_CONTAINMENT * len(shingles)))
        alike = held / (len(shingles) + self.block * self.blocks - held)
        if alike < 1:
            self.bands = max(self.bands, int(np.ceil(np.log(MOST_MISSED) / np.log(1 - alike))))

    def prepare(self) -> None:
        """Sort the least hashes of the notices, for each band, with a small table that turns most windows away."""
        self.numbers = np.array([number for number, _ in self.notices])
        self.known = []
        for factor in _BAND_FACTORS[: self.bands]:
            least = np.array([(s * factor).min() for _, s in self.notices])
            order, table = np.argsort(least, kind="stable"), np.zeros(_TABLE, bool)
            table[least % np.uint64(_TABLE)] = True
            self.known.append((least[order], self.numbers[order], table))

    def met(self, band: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window, notice)`` wherever the least hash of a window is that of a notice."""
        known, numbers, table = self.known[band]
        at = np.flatnonzero(table[least % np.uint64(_TABLE)])
        start, end = np.searchsorted(known, least[at], "left"), np.searchsorted(known, least[at], "right")
        which, inside = _ranges(start, end)
        return at[which], numbers[inside]


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(i, value)`` for each value from ``start[i]`` up to ``end[i]``, the end left out."""
    sizes = end - start
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes - start, sizes)


class NoticeFinder:
    """Finds ``notices`` of (license, text) or (license, text, mark): a mark is a text that must be held as a whole."""

    def __init__(self, notices: list[tuple[str, ...]]):
        self.names: list[str | None] = []
        self.marks: list[int] = []
        self.sets: list[np.ndarray] = []
        self.widths: list[int] = []
        windows: dict[int, dict[tuple[int, int], _Windows]] = {}
        for name, *texts in notices:
            for i, text in enumerate(texts):
                words = _words(pa.array([text]))[0]
                if not len(words):
                    raise ValueError(f"a license notice needs words: {text!r}")
                width = min(WIDTH, len(words))
                shingles = _shingles(words, width)
                shape = _blocks(len(shingles))
                windows.setdefault(width, {}).setdefault(shape, _Windows(*shape)).add(len(self.sets), np.unique(shingles))
                self.sets.append(np.unique(shingles))
                self.widths.append(width)
                self.names.append(None if i else name)
                self.marks.append(len(self.sets) if len(texts) > i + 1 else -1)
        self.windows = {width: sorted(shapes.values(), key=lambda w: w.block) for width, shapes in windows.items()}
        for shapes in self.windows.values():
            for shape in shapes:
                shape.prepare()

    def retrieve(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
        """``(text, notice)`` wherever a window that reaches into a text shares a band with a notice."""
        pairs = [np.zeros(0, np.int64)]
        for width, shapes in self.windows.items():
            shingles = _shingles(words, width)
            for band in range(max(s.bands for s in shapes) if len(shingles) else 0):
                least = {1: shingles * _BAND_FACTORS[band]}
                for shape in shapes:
                    if band < shape.bands:
                        blocks = np.append(self._least_of_blocks(least, shape.block), np.full(shape.blocks - 1, _NONE))
                        at, notice = shape.met(band, _least_of_runs(blocks, shape.blocks))
                        start = at * shape.block
                        end = np.minimum(start + shape.block * shape.blocks, len(shingles)) - 1
                        which, text = _ranges(np.searchsorted(first, start, "right") - 1, np.searchsorted(first, end, "right"))
                        pairs.append(np.unique(text * len(self.sets) + notice[which]))
        return [divmod(pair, len(self.sets)) for pair in np.unique(np.concatenate(pairs)).tolist()]

    def _least_of_blocks(self, least: dict[int, np.ndarray], block: int) -> np.ndarray:
        """The least hash of each block, from those of its halves or thirds; ``least`` keeps all that are known."""
        if block not in least:
            parts = 3 if block == 3 else 2
            smaller = self._least_of_blocks(least, block // parts)
            smaller = np.append(smaller, np.full(-len(smaller) % parts, _NONE))
            least[block] = np.minimum.reduce([smaller[i::parts] for i in range(parts)])
        return least[block]

    def find(self, texts: pa.Array) -> dict[tuple[int, str], float]:
        """The greatest containment for each text (by index) and license found in it."""
        words, first = _words(texts)
        held: dict[tuple[int, int], float] = {}
        last, shingles = -1, {}
        for i, number in self.retrieve(words, first):
            if i != last:
                last, shingles = i, {}
            width, notice = self.widths[number], self.sets[number]
            if width not in shingles:
                shingles[width] = _shingles(words[first[i] : first[i + 1]], width)
            place = np.minimum(np.searchsorted(notice, shingles[width]), len(notice) - 1)
            at = np.flatnonzero(notice[place] == shingles[width])
            share = self._closest(place[at], at, len(notice)) if len(at) else 0.0
            if share >= LEAST_CONTAINMENT:
                held[i, number] = share
        found: dict[tuple[int, str], float] = {}
        for (i, number), share in held.items():
            name, mark = self.names[number], self.marks[number]
            if name is not None and (mark < 0 or held.get((i, mark)) == 1):
                found[i, name] = max(share, found.get((i, name), 0.0))
        return found

    def _closest(self, place: np.ndarray, at: np.ndarray, size: int) -> float:
        """The largest share of a notice of ``size`` shingles in one window, from those found and where they stand."""
        window = at // size
        inside = np.unique(np.r_[window, window + 1] * size + np.r_[place, place])
        return float(np.unique(inside // size, return_counts=True)[1].max()) / size


def _sized(notices: tuple, least: int, most: int) -> tuple:
    return tuple(n for n in notices if least <= len(_words(pa.array([n[1]]))[0]) <= most)


NOTICES += _sized(_SHORT_FORMS, WIDTH, 1 << 30)
#: Short forms of fewer words, which must occur as they are.
SHORT_NOTICES = _sized(_SHORT_FORMS, 1, WIDTH - 1)


def license_texts() -> tuple[tuple[str, ...], ...]:
    """The whole texts of licenses, with the marks that some need."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return tuple((f.stem.split("_")[0], f.read_text("utf-8"), *([_MARKS[f.stem]] if f.stem in _MARKS else [])) for f in files)


def license_notices(docs: DataFrame, notices: tuple[tuple[str, ...], ...] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, license, containment)`` for every license whose notice a document holds.

    ``notices`` are all known ones unless given.
    Null and empty texts hold none; rows that repeat a document are reported each. Whole texts pass
    through tasks as they are stored, without a shuffle. Other columns are left out.
    """
    finder = NoticeFinder(list(notices or NOTICES + SHORT_NOTICES + license_texts()))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = finder.find(batch.column("text"))
            ids = batch.column("id").take(pa.array([at for at, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([n for _, n in found], pa.string()), pa.array(found.values(), pa.float64())], ["id", "license", "containment"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(scanned, f"id {kind}, license string, containment double").withColumnRenamed("id", id_column)
