from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from caretrail.llm.quality import BUCKETS, least_ratio, log_ratios, mark_trusted, mean_log_ratio, parting_ratio, quality
from caretrail.llm.queries import documents_quality
from caretrail.operators.membership import KEY_BITS
from tests.conftest import data_dir


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a a", "a a a", "a a a a", "x y z " * 4000, "\na\n\na\n", "\x1c \xa0"]
    texts += ["".join(rng.choice(["a", "b", "é#", "<c>", "dd"]) + rng.choice([" ", "\n", "\t ", "\r\n"]) for _ in range(rng.randint(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "a", "x")], "id long, text string, lang string")
    rows = quality(docs, [0.0] * BUCKETS).orderBy("id").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        found = counts(texts[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == found
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0]) and r.kept == (not r.base_failed)
    assert quality(docs.where("false"), [0.0] * BUCKETS).collect() == []


def test_ratio_tells_good_texts_from_others(spark):
    rows = [(i, ("good calm words " if i % 2 else "bad loud noise ") * 30) for i in range(40)]
    docs = spark.createDataFrame(rows, "id long, text string")
    ratios = log_ratios(docs, docs.where("id % 4 = 1").select("id"))
    scores = {r.id: r.log_ratio for r in quality(docs, ratios).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > 0 > max(scores[i] for i in range(0, 40, 2))
    assert set(log_ratios(docs, docs.where("false").select("id"))) == {0.0}
    labels = docs.selectExpr("id", "id % 2 = 1 as good").union(docs.selectExpr("null", "true"))
    least = least_ratio(docs, labels, ratios)
    assert max(scores[i] for i in range(0, 40, 2)) < least < min(scores[i] for i in range(1, 40, 2))
    assert least_ratio(docs, labels.where("good"), ratios) == least_ratio(docs, labels.where("false"), ratios) == 0


def test_log_ratios_equal_those_of_plain_counts(spark):
    """Without hashing, each word and pair of few has a bucket of its own, so plain counters give the same means."""
    rows = [(0, "a b a"), (1, "a c"), (2, None), (3, "b b b c"), (4, ""), (4, "a b a")]
    docs = spark.createDataFrame(rows, "id long, text string")
    items = lambda text: [*(w := (text or "").split()), *zip(w, w[1:], strict=False)]
    raw, target = Counter(x for _, t in rows for x in items(t)), Counter(x for i, t in rows if i in (0, 3) for x in items(t))

    def ratio(item) -> float:
        share = (raw[item] + 1) / (sum(raw.values()) + BUCKETS)
        return math.log((target[item] + 1000 * share) / (sum(target.values()) + 1000) / share)

    ratios = log_ratios(docs, docs.where("id in (0, 3)").select("id"))
    for r in docs.select("text", mean_log_ratio(F.col("text"), ratios).alias("ratio")).collect():
        found = [ratio(x) for x in items(r.text)]
        assert abs(r.ratio - sum(found) / max(1, len(found))) < 1e-12


def test_only_texts_that_may_be_trusted_are_shuffled(spark, monkeypatch):
    """Whatever the number of bits, all trusted texts are found; most others never leave their partition."""
    docs = spark.range(3_000).selectExpr("if(id = 7, null, id div 2) as id", "concat('w', id) as text")
    trusted = docs.where("id % 5 = 0 or id is null").select("id")
    for bits in (1, 1_000, KEY_BITS):
        monkeypatch.setattr("caretrail.operators.membership.KEY_BITS", bits)
        marked = mark_trusted(docs, trusted)
        rows = marked.collect()
        assert Counter(r.text for r in rows) == Counter(f"w{i}" for i in range(3_000))
        assert all(r.trusted == (True if r.id is not None and r.id % 5 == 0 else None) for r in rows)
    kept = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in kept}
    try:
        for k, v in kept.items():
            spark.conf.set(k, v)
        plan = mark_trusted(docs, trusted)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1, plan
    # The bitmap is met before the texts are shuffled.
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_all_labelled_texts_count(spark):
    """However many texts are labelled, each one adds to the model and to the threshold."""
    docs = spark.range(30_000).selectExpr("id", "concat('w', id % 7, ' x') as text")
    ratios = log_ratios(docs, docs.select("id"))
    target, raw = 90_000, 90_000 + BUCKETS
    share = (30_000 + 1) / raw  # of the word that all texts hold
    assert any(abs(x - math.log((30_000 + 1000 * share) / (target + 1000) / share)) < 1e-12 for x in ratios)
    scored = spark.range(30_000).selectExpr("id", "false as base_failed", "if(id = 0, -1.0d, id / 30000) as log_ratio")
    # Only one text is bad, and only one good text stands below the others.
    for bad in range(0, 30_000, 7_500):
        labels = scored.selectExpr("id", f"id <> {bad} as good")
        least = parting_ratio(scored, labels)
        assert (least < 0.001) if bad == 0 else least != 0


def test_good_documents_are_kept(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    rows = documents_quality(spark, data_dir("sf0.1")).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.02
