"""Schema profiling of exported resources against a brute-force pass with Python's json module."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caretrail.plans import export as export_plans
from caretrail.sources import export
from tests.conftest import data_dir

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def python_resources(tables: str) -> list[dict]:
    """Every line that is one JSON object, parsed by Python (the brute-force reading)."""
    out = []
    for line in pq.read_table(f"{tables}/export_lines.parquet").column("value").to_pylist():
        text = line[1:] if line.startswith("\ufeff") else line
        if not text.strip():
            continue
        try:
            value = json.loads(text)
        except ValueError:
            continue
        if isinstance(value, dict):
            out.append(value)
    return out


def test_discover_schema_matches_python(spark):
    tables = data_dir("sf0.01")
    expected = Counter()
    for resource in python_resources(tables):
        rtype = resource.get("resourceType")
        rtype = rtype if isinstance(rtype, str) or rtype is None else json.dumps(rtype)
        for key, value in resource.items():
            expected[(rtype, key, KINDS.get(type(value), "number"))] += 1
    got = {(r["resource_type"], r["field"], r["data_type"]): r["n"]
           for r in export_plans.discover_schema(spark, tables).collect()}
    assert got == dict(expected)


def _without_nulls(value):
    if isinstance(value, dict):
        return {k: _without_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_without_nulls(v) for v in value]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return value


def test_merged_schema_keeps_every_value(spark):
    tables = data_dir("sf0.01")
    resources = export.export_resources(spark.read.parquet(f"{tables}/export_lines.parquet"))
    schemas = {r["resource_type"]: r["schema"] for r in export_plans.merged_resource_schema(spark, tables).collect()}
    assert set(schemas) >= {"Patient", "Encounter", "Condition", "MedicationRequest", "Immunization", "Observation"}
    for rtype, schema in schemas.items():
        chosen = resources.where(F.col("resource_type").eqNullSafe(F.lit(rtype)))
        cast = chosen.select(
            F.to_json(F.col("resource")).alias("original"),
            F.to_json(F.try_variant_get(F.col("resource"), "$", schema)).alias("typed"),
        ).collect()
        for row in cast:
            assert _without_nulls(json.loads(row["typed"])) == _without_nulls(json.loads(row["original"]))


def test_ndjson_line_numbers_across_splits(spark, tmp_path):
    # Made-up export lines: some blank, some long, in files large enough to be split.
    folder = tmp_path / "export"
    folder.mkdir()
    expected = {}
    for f in range(3):
        lines = []
        for i in range(400):
            if i % 37 == 5:
                lines.append("")
            else:
                lines.append(json.dumps({"resourceType": "Observation", "id": f"o{f}-{i}", "pad": "x" * (i % 50)}))
        path = folder / f"Observation-{f}.ndjson"
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        for number, text in enumerate(lines, start=1):
            expected[(path.name, number)] = text
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = export.read_ndjson_dir(spark, str(folder))
        assert df.rdd.getNumPartitions() > 3
        got = {(r["path"].rsplit("/", 1)[-1], r["line_number"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected
