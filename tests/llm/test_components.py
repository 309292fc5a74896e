from __future__ import annotations

from pyspark.sql import functions as F

from caretrail.llm.components import components


def test_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 900), (900, 8), (5, 5), (60, 50), (60, 50)]
    rows = components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    expected = {i: 100 for i in range(100, 141)} | {7: 7, 8: 7, 900: 7, 50: 50, 60: 50}
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_edges_that_change_when_computed_again(spark):
    """Groups name another member as their first each time, as tasks that depend on the order of rows may."""
    groups = spark.range(200).select(F.col("id"), F.floor(F.rand() * 10).alias("pick"))
    edges = groups.select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("i"), "id", "pick").selectExpr("id * 10 + i as a", "id * 10 + pick as b")
    rows = components(edges).collect()
    assert len(rows) == 2000 and all(r.component == r.node // 10 * 10 for r in rows)


def test_a_long_chain_in_scrambled_order(spark, capsys):
    """Every pass must shorten the chain, and size estimates must not multiply from one pass to the next."""
    found = components(spark.range(60).selectExpr("xxhash64(id) as a", "xxhash64(id + 1) as b"))
    rows = found.collect()
    assert len(rows) == 61 and {r.component for r in rows} == {min(r.node for r in rows)}
    found.explain(mode="cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "E+" not in plan
