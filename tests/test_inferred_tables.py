"""Tables inferred from an export: against declared tables, reference SQL and made-up resources."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from caretrail.plans import export
from caretrail.schemas import RESOURCE_TABLES
from caretrail.session import read_table
from caretrail.sources import inferred
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_columns_match_the_sql_and_tables_the_declared_ones(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(export.catalog_export_tables(spark, folder, f"inferred_{tables}"), folder, export.CATALOG_EXPORT_TABLES_SQL) > 0
    declared = export.load_export(read_table(spark, folder, "export_lines"), str(tmp_path))
    for resource_type, name in RESOURCE_TABLES.items():
        found = spark.newSession().table(f"inferred_{tables}.{resource_type.lower()}").where(f"resourceType = '{resource_type}'")
        expected = spark.read.parquet(declared[name])
        for column in set(found.columns) & set(expected.columns):
            kind = expected.schema[column].dataType.simpleString()
            values = [df.selectExpr(f"to_json(named_struct('v', cast(variant_get(to_variant_object(named_struct('v', {column})), '$.v') as {kind}))) as v") for df in (found, expected)]
            assert sorted(r.v for r in values[0].collect()) == sorted(r.v for r in values[1].collect()), (resource_type, column)


def test_conflicts_odd_names_and_a_rerun(spark, tmp_path):
    # Made-up resources with members of different kinds and names that tables cannot tell apart.
    made = [
        {"resourceType": "Thing", "id": 1, "Size": 2, "part": {"a": 1, "b": [{"c": 1.5}]}, "none": None, "empty": {}, "list": []},
        {"resourceType": "thing", "ID": "x", "size": 2.5, "SIZE": None, "part": {"a": "t", "b": [{"c": 2, "d": True}]}, "odd name`": 1},
        {"resourceType": "Thing", "id": None, "twin": {"x": 1, "X": 2}}, {"resourceType": "Two Words"}, {"resourceType": 5}, {"id": "y"}, {"resourceType": "Other"},
    ]
    values = [json.dumps(m) for m in made] + ["", "{'a': 1}"]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, line_number bigint, value string")
    expected = {
        ("thing", "resourcetype", "string", 3, 3), ("thing", "id", "mixed", 2, 3), ("thing", "size", "number", 2, 3), ("thing", "part", "object", 2, 3),
        ("thing", "empty", "object", 1, 3), ("thing", "list", "array", 1, 3), ("thing", "odd name`", "number", 1, 3), ("thing", "twin", "object", 1, 3),
        ("other", "resourcetype", "string", 1, 1),
    }
    for _ in range(2):
        assert {tuple(r) for r in export.catalog_export(lines, "made_up", str(tmp_path / "made_up.db")).collect()} == expected
    things = spark.newSession().table("made_up.thing")
    assert dict(things.dtypes)["part"] == "struct<a:variant,b:array<struct<c:double,d:boolean>>>"
    assert sorted(r[0] for r in things.selectExpr("sum(size) over () + part.b[0].c").collect() if r[0]) == [6.0, 6.5]
    assert [tuple(r) for r in spark.table("made_up.unreadable_lines").orderBy("line_number").collect()] == [("f", 7, "blank"), ("f", 8, "invalid")]
    assert export.catalog_export(lines.where("false"), "made_up_empty", str(tmp_path / "empty.db")).collect() == []


def test_members_are_read_once_for_each_resource(spark):
    # Made-up resources: names that differ in case, nulls, no members, no object and no value at all.
    made = ['{"B": null, "b": 1, "a": "x", "A": 2, "\u00c9": 3, "\u00e9": 4}', "{}", "[1]", "null", None]
    resources = spark.createDataFrame([(i, v) for i, v in enumerate(made)], "n int, text string").select("n", F.try_parse_json("text").alias("resource"))
    found = resources.select("n", inferred.members(F.col("resource")).alias("members"))
    rows = {r.n: r.m for r in found.selectExpr("n", "transform(members, m -> concat_ws(' ', m.key, m.name, to_json(m.value))) as m").collect()}
    assert {n: m and sorted(m) for n, m in rows.items()} == {0: ["a A 2", "b b 1", "\u00c9 \u00c9 3", "\u00e9 \u00e9 4"], 1: [], 2: None, 3: None, 4: None}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("map_entries") == 1
