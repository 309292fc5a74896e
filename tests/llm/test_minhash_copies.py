from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from caretrail.llm import minhash_copies
from caretrail.llm.minhash_copies import half_keys, near_copies
from tests.llm.test_near_duplicates import edited_texts, shingles


def brute_force(rows: list[tuple]) -> dict:
    sets = {i: shingles(t, 3) for i, t in rows}
    group = {i: {i} for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {i: (len(sets[i]), min(group[i]), i == min(group[i])) for i in sets}


@pytest.mark.parametrize("block", [500_000, 600])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    """With small blocks, a family of copies is dealt over many of them."""
    monkeypatch.setattr(minhash_copies, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(minhash_copies, "CENTRAL_SETS", 2)
    rng = random.Random(4)
    original = [f"w{rng.randrange(500)}" for _ in range(120)]
    family = []
    for i in range(80):
        words = list(original)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = f"x{rng.randrange(9)}"
        family.append((20_000 - i, " ".join(words)))
    rows = edited_texts(3, 300) + family
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, set_key string, component int").repartition(5)
    result = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert result == brute_force(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None), (5, "z"), (None, "q r"), (None, "q r")], "doc_id long, text string")
    rows = sorted(map(tuple, near_copies(docs).collect()), key=str)
    expected = [(3, 6, 3, True), (3, 6, 3, True), (None, 6, 3, False), (None, 0, None, True), (5, 1, 5, True), (None, 1, None, True), (None, 1, None, True)]
    assert rows == sorted(expected, key=str)
    assert near_copies(docs.where("false")).collect() == []


def test_tables_bring_similar_sets_together():
    rng = np.random.default_rng(1)
    pairs, missed = 3000, 0
    shared = rng.integers(1 << 63, size=(pairs, 85), dtype=np.uint64)
    own = rng.integers(1 << 63, size=(pairs, 15), dtype=np.uint64)
    for a, b in zip(shared, own, strict=True):  # the threshold: 85 of 100 in common
        keys = half_keys(np.r_[a, b[:7], a, b[7:]], np.array([0, 92]))
        same = keys[0] == keys[1]
        missed += not (same[:12].any() and same[12:].any())
    assert missed <= 2
