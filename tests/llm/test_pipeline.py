from __future__ import annotations

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, source string, copies int, copy string, row string"


def text(seed: int, words: int = 40) -> str:
    """Made-up words, no two texts alike."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(d, t, s, 7, "own", "own") for d, t, s in rows], SCHEMA).repartition(3)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    same, other, unnamed = text(1), text(2), text(3)
    rows = [(5, same, "a"), (5, same, "a"), (5, text(4), "a"), (None, same, "a"), (None, other, "a"), (9, other + " end", "a")]
    rows += [(None, unnamed, "a"), (None, unnamed, "a"), (None, None, "a"), (None, text(5), "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "source", "copies", "copy", "row"]
    expected = [(5, same), (5, text(4)), (9, other + " end"), (None, unnamed), (None, None), (None, text(5))]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)


def test_contaminated_documents_with_null_and_repeated_ids(spark, tmp_path):
    item = text(6, 12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"x {item} y", "a"), (None, "clean", "a"), (3, f"{item} z", "a"), (3, "clean too", "a")]
    kept = corpus_pipeline.drop_contaminated(spark, frame(spark, rows), str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, "clean"), (3, "clean too")])


def test_mixing_with_null_and_repeated_ids(spark):
    rows = [(None if i % 2 else 7, text(100 + i), "ab"[i % 3 == 0]) for i in range(90)]
    docs = frame(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    taken = Counter(r.text for r in mixed)
    assert max(taken.values()) == 2 and {r.doc_id for r in mixed} == {None, 7}
    assert {(r.copies, r.copy, r.row) for r in mixed} == {(7, "own", "own")}
    assert abs(len(mixed) - 1.5 * len(rows)) <= 4
    again = corpus_pipeline.mix_sources(spark, docs.repartition(5), "").collect()
    assert Counter(r.text for r in again) == taken
