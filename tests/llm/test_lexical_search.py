from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from caretrail.llm import lexical_search
from caretrail.llm.lexical_search import search


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item."""
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    count, total = len(held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    found = []
    for item, text in dict.fromkeys(items):
        scores = []
        for i, c in held:
            length = 25 + 75 * c.total() * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def made_up_texts(seed: int, count: int, most: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdé5") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    return [rng.choice([" ", ", ", "_", "\n"]).join(words[min(int(rng.expovariate(0.03)), 149)] for _ in range(rng.randint(0, most))) for _ in range(count)]


@pytest.mark.parametrize(("postings", "characters"), [(2_000_000, 4_000_000), (700, 900)])
def test_search_equals_scoring_every_document(spark, monkeypatch, postings, characters):
    monkeypatch.setattr(lexical_search, "INDEX_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "PASS_CHARACTERS", characters)
    texts = made_up_texts(1, 500, 60)
    texts += texts[:40] * 3 + [None, "", " .,! ", "UNIQUE Été", "unique Été unique"]
    docs = list(enumerate(texts)) + [(None, texts[3]), (7, texts[7])]
    random.Random(1).shuffle(docs)
    items = list(enumerate(made_up_texts(2, 25, 30))) + [(90, None), (91, "..."), (92, "Unique, unique!"), (92, "Unique, unique!"), (93, "absent"), (None, texts[5])]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    result = search(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, result), key=str) == sorted(brute_force(docs, items, 10), key=str)


def test_no_documents_or_no_items_give_no_rows(spark):
    docs = spark.createDataFrame([("a", "one two")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "two")], "item_id int, text string")
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [(1, 1, "a")]
    assert search(docs.where("false"), items).collect() == []
    assert search(docs, items.where("false")).collect() == []


def test_a_search_stops_before_it_has_seen_every_document():
    import numpy as np

    documents = 20_000
    counts = np.r_[np.arange(30, 0, -1), np.ones(documents - 30, np.int64)]
    index = lexical_search.ImpactIndex(np.arange(documents + 1), np.zeros(documents, np.int32), counts, np.full(documents, 100), 1)
    seen = []
    index.listed = type("Listed", (), {"__getitem__": lambda _, s, held=index.listed: (seen.append(s.stop), held[s])[1]})()
    found, _ = index.search(np.array([0]), np.array([5]), 10)
    assert found.tolist() == list(range(10)) and max(seen) < 50
