from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from caretrail.llm.near_duplicates import linked_sets, near_duplicates
from caretrail.llm.words import hash_words


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def brute_force(rows: list[tuple]) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: {i} for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {i: (len(sets[i]), min(group[i])) for i in sets}


def edited_texts(seed: int, count: int) -> list[tuple]:
    """Made-up texts: families of copies with a few words changed, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(25)]
    rows, family = [], []
    for i in range(count):
        if not family or rng.random() < 0.3:
            family = [word() for _ in range(rng.choice([2, 4, 5, 6, 30, 80, 200]))]
            if rng.random() < 0.3:
                family[3:3] = passage
        words = list(family)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        text = "".join(w + rng.choice([" ", " ", "\n", "\t\x0b "]) for w in words)
        rows.append((i * 7 % (10 * count), text.upper() if rng.random() < 0.1 and text.isascii() else text))
    return rows + [(100_001, None), (100_002, ""), (100_003, " \n\t"), (100_004, "one"), (100_005, "ONE ")]


@pytest.mark.parametrize("block", [4096, 3])
def test_components_equal_those_of_all_pairs(spark, block):
    rows = edited_texts(1, 400)
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, n_shingles string, component_id int").repartition(5)
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, block=block).collect()}
    assert result == brute_force(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None), (5, "z")], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(3, 4, 3), (3, 4, 3), (None, 4, 3), (None, 0, None), (5, 1, 5)], key=str)
    assert near_duplicates(docs.where("false")).collect() == []


def test_trie_lookup_equals_comparing_all_sets():
    rng = random.Random(5)
    for _ in range(60):
        base = [rng.sample(range(60), rng.randint(3, 30)) for _ in range(4)]
        sets = [np.array(sorted(set(x for x in rng.choice(base) if rng.random() > 0.05)) or [1]) for _ in range(25)]
        rows = [(i, s) for i, s in enumerate(sets)]
        group = {i: i for i, _ in rows}
        for (a, s), (b, t) in itertools.combinations(rows, 2):
            common = len(np.intersect1d(s, t))
            if 100 * common >= 80 * (len(s) + len(t) - common):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
        assert linked_sets(sets, [len(s) for s in sets], 80) == [group[i] for i, _ in rows]


def test_long_texts_are_hashed_in_pieces_alike(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5000)) + " " + "x" * 3000
    whole, _ = hash_words(pa.array([text, None, text]))
    import caretrail.llm.words as words

    monkeypatch.setattr(words, "CHUNK_BYTES", 256)
    pieces, first = hash_words(pa.array([text, None, text]))
    assert (whole == pieces).all() and first.tolist() == [0, 5001, 5001, 10002]
