"""Merging deliveries into stored tables: what wins, reruns, and a stop part way."""

from __future__ import annotations

import uuid

import pytest

from caretrail.operators.merging import merge_versions
from caretrail.plans import updates
from caretrail.schemas import RESOURCE_TABLES
from caretrail.session import read_table, shared_dir
from caretrail.sources import snapshots

DDL = "id string, meta struct<versionId: string, lastUpdated: string>, text string"


def rows(spark, *made: tuple):
    return spark.createDataFrame([(i, (version, updated), text) for i, version, updated, text in made], DDL)


def test_only_strictly_later_rows_replace_stored_ones(spark):
    stored = rows(spark, ("a", "1", None, "old"), ("b", "2", "2024-01-01", "old"), ("c", "x", "2024-01-01T01:00:00+01:00", "old"), ("d", "9", None, "old"))
    delivered = rows(
        spark, ("a", "1", None, "new"), ("b", "2", "2024-01-02", "new"), ("c", None, "2024-01-01", "new"), ("e", "1", None, "first"), ("e", "2", None, "second"), ("e", "2", None, "second"),
    )
    extra = delivered.selectExpr("text", "meta", "id", "1 as extra")
    found = {r.row.id: (r.row.text, r.row.extra, r.change) for r in merge_versions(stored, extra).collect()}
    assert found == {"a": ("old", None, "kept"), "b": ("new", 1, "updated"), "c": ("old", None, "kept"), "d": ("old", None, "kept"), "e": ("second", 1, "inserted")}


def test_only_delivered_rows_are_shuffled(spark):
    """However large the delivery, stored rows that it doesn't name stay in their partition."""
    stored = spark.range(0, 3_000, 1, 3).selectExpr("if(id = 0, null, string(id)) as id", "struct('1' as versionId, string(null) as lastUpdated) as meta", "spark_partition_id() as part")
    delivered = spark.range(2_000, 4_000).selectExpr("if(id = 3999, null, string(id)) as id", "struct(string(id % 2 + 1) as versionId, string(null) as lastUpdated) as meta", "-1 as part")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        merged = merge_versions(stored, delivered)
        found = merged.selectExpr("row.id", "row.part", "change", "spark_partition_id() as now").collect()
        assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    changes = {r.id: (r.change, r.part == -1) for r in found}
    assert len(found) == len(changes) == 3_999
    for i in range(1, 3_999):
        assert changes[str(i)] == (("kept", False) if i < 2_000 or i < 3_000 and i % 2 == 0 else ("updated", True) if i < 3_000 else ("inserted", True))
    assert changes[None] == ("updated", True)
    places = {(r.part, r.now) for r in found if r.id and int(r.id) < 2_000}
    assert len(places) == 2  # the rows of each partition are still together


def test_stored_tables_switch_together_or_not_at_all(spark):
    store = f"{shared_dir(spark)}/stores/{uuid.uuid4().hex}"
    assert snapshots.stored_tables(spark, store) == {}
    snapshots.replace_tables(spark, store, {"x": rows(spark, ("a", "1", None, "one")), "y": rows(spark)})
    broken = rows(spark, ("b", "1", None, "two")).selectExpr("id", "meta", "assert_true(id = 'a') is null as text")
    with pytest.raises(Exception, match="is not true"):
        snapshots.replace_tables(spark, store, {"x": rows(spark, ("c", "1", None, "three")), "y": broken})
    tables = snapshots.stored_tables(spark, store)
    assert [r.id for r in tables["x"].collect()] == ["a"] and tables["y"].isEmpty()
    snapshots.replace_tables(spark, store, {"x": tables["x"].union(tables["x"])})
    assert snapshots.stored_tables(spark, store)["x"].count() == 2


def test_a_delivery_merged_again_changes_nothing(spark, odd):
    tables = {name: read_table(spark, odd, name) for name in RESOURCE_TABLES.values()}
    parts = [{name: df.where(f"abs(hash(id, meta.versionId)) % 3 {test} 0") for name, df in tables.items()} for test in (">", "=")]
    store = f"{shared_dir(spark)}/stores/{uuid.uuid4().hex}"
    updates.store_current(spark, store, parts[0])
    first = {r.resource_type: r for r in updates.merge_delivery(spark, store, parts[1]).collect()}
    merged = {name: sorted(df.toJSON().collect()) for name, df in snapshots.stored_tables(spark, store).items()}
    second = updates.merge_delivery(spark, store, parts[1]).collect()
    assert {name: sorted(df.toJSON().collect()) for name, df in snapshots.stored_tables(spark, store).items()} == merged
    for r in second:
        name = RESOURCE_TABLES[r.resource_type]
        assert (r.inserted, r.updated, r.stored, r.total) == (0, 0, len(merged[name]), len(merged[name]))
        assert first[r.resource_type].total == r.total == tables[name].select("id").distinct().count()
        assert first[r.resource_type].inserted > 0
        assert snapshots.stored_tables(spark, store)[name].columns == tables[name].columns
