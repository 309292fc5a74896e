from __future__ import annotations

import random

from caretrail.llm import contamination
from caretrail.llm.contamination import best_match, contaminated


def distance_within(item: str, text: str) -> int:
    """The least edit distance of ``item`` to a part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 60))) + (item[: rng.randint(0, 90)] if rng.random() < 0.5 else "")
        masks: dict[str, int] = {}
        for i, c in enumerate(item):
            masks[c] = masks.get(c, 0) | 1 << i
        assert best_match(item, masks, text)[0] == distance_within(item, text)


def test_finds_items_within_their_edits(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PASS_CHARACTERS", 400)
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    items = [(i, text(rng.choice([30, 120, 200]))) for i in range(8)] + [(50, None), (51, "")]
    rows = [(100, None), (101, ""), (102, " \n")]
    for d in range(80):
        item = items[rng.randrange(8)][1]
        for _ in range(rng.choice([0, 2, 5, 9, 14])):
            at = rng.randrange(len(item))
            item = item[:at] + rng.choice(["", "x", "yz"]) + item[at + 1 :]
        rows.append((d, text(rng.randint(0, 50)) + item.replace(" ", "\n ").upper() + text(rng.randint(0, 50))))
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, item_id int").repartition(3)
    result = {(r.doc_id, r.item_id): r.edits for r in contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    plain = contamination.normalised
    for d, t in rows:
        for i, item in items:
            if plain(item) and (edits := distance_within(plain(item), plain(t))) <= len(plain(item)) * 6 // 100:
                expected[d, i] = edits
    assert result == expected and len(expected) > 20


def test_no_documents_and_no_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contaminated(docs.where("false"), items).collect() == []
    assert contaminated(docs, items.where("false")).collect() == []


def test_items_that_share_an_id_count_with_the_fewest_edits(spark, monkeypatch):
    exact = "a sentence of some length, found as it is"
    items = spark.createDataFrame([(1, exact), (1, exact.replace("some", "sone")), (1, exact), (1, "never found anywhere")], "item_id long, text string")
    docs = spark.createDataFrame([(7, f"before {exact} after")], "doc_id long, text string")
    for characters in (2_000_000, 10):
        monkeypatch.setattr(contamination, "PASS_CHARACTERS", characters)
        assert [tuple(r) for r in contaminated(docs, items).collect()] == [(7, 1, 0)]
