from __future__ import annotations

import math
import random

import pytest

from caretrail.llm.mixing import balanced_rates, mixed_copies, source_targets


def water_filled(sizes: dict, share: float = 1.5) -> dict:
    """Targets by handing out what is left by weight until nothing is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        open_ = [s for s in names if s not in fixed]
        left = share * sum(sizes.values()) - sum(fixed.values())
        given = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = [s for s in open_ if given[s] > 2 * sizes[s]]
        if not above:
            return fixed | given
        fixed |= {s: 2 * sizes[s] for s in above}


def test_targets_share_out_what_is_cut_off(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {s: rng.choice([1, 10, 100, 1000, 5000]) for s in [None, "B", "a", "b", "é", "z", ""][: rng.randint(1, 7)]}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: pytest.approx(r.target) for r in rows} == water_filled(sizes)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a"] * 6 + ["b", "c", "d", None])) for i in range(3000)]
    rows += [(5000 + i, "same size here", "a") for i in range(1500)] + [(9000, None, "b"), (9001, "", "b"), (None, "x y", "c"), (7, "x y", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", spark_lit())
    result = mixed_copies(docs, salts=8).collect()
    assert len(result) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in result:
        assert 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
    assert targets == {s: pytest.approx(t) for s, t in water_filled(sizes).items()}
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.03)
    again = mixed_copies(docs.repartition(7), salts=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def spark_lit():
    from pyspark.sql import functions as F

    return F.lit("a column of the same name")


def test_no_rows(spark):
    assert mixed_copies(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_sources_without_words(spark):
    rows = [(1, "a b c", "a"), (2, "", "b"), (3, None, "b"), (4, " \n", "c"), (5, "d e", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result = {r.doc_id: r for r in mixed_copies(docs).collect()}
    assert {i: (r.source_size, r.target) for i, r in result.items() if r.source in "bc"} == {i: (0, 0.0) for i in (2, 3, 4)}
    assert [result[i].copies for i in (2, 3, 4)] == [1, 1, 1]
    assert [r.copies for r in mixed_copies(docs.where("size(split(text, '[a-z]')) = 1 or text is null")).collect()] == [1, 1, 1]


def test_rates_equal_those_found_by_halving(spark):
    """One multiplier for each source, found on its own by halving, gives the same exponential tilt."""
    rng = random.Random(8)
    counts = [(s, size, rng.randint(1, 40)) for s in ("a", "b", "c") for size in sorted(rng.sample(range(1, 900), 25))]
    totals = {s: sum(size * n for x, size, n in counts if x == s) for s in "abc"}
    targets = [("a", totals["a"], 0.3 * totals["a"]), ("b", totals["b"], 1.7 * totals["b"]), ("c", totals["c"], 2.0 * totals["c"])]
    found = balanced_rates(spark.createDataFrame(counts, "source string, size long, n long"), spark.createDataFrame(targets, "source string, source_size long, target double"))
    rates = {(r.source, r["size"]): r.rate for r in found.collect()}
    for source, _, target in targets:
        low, high = -1.0, 1.0
        rate = lambda size, m: min(2.0, math.exp(m * size))
        for _ in range(100):
            middle = (low + high) / 2
            enough = sum(n * size * rate(size, middle) for s, size, n in counts if s == source) > target * (1 - 1e-12)
            low, high = (low, middle) if enough else (middle, high)
        for s, size, _ in counts:
            if s == source:
                assert rates[s, size] == pytest.approx(rate(size, high), rel=1e-3)
