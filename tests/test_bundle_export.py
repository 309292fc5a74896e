"""Bundles written as a bulk export: references, counts per type, and loaded tables dumped again."""

from __future__ import annotations

import json

import pytest

from caretrail.plans import export, flat
from caretrail.schemas import KEPT_TYPES, RESOURCE_TABLES
from caretrail.session import job_dir
from caretrail.sources import bundle_export
from caretrail.sources.export import read_ndjson_dir
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_its_sql_and_loads_as_the_bundles_do(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(flat.bundles_to_bulk_export(spark, folder), folder, flat.BUNDLES_TO_BULK_EXPORT_SQL) > 0
    lines = read_ndjson_dir(spark, f"{job_dir(spark, 'bundles_to_bulk_export', folder)}/export")
    paths = export.load_export(lines, str(tmp_path / "tables"))
    loaded = [spark.read.parquet(paths[RESOURCE_TABLES[t]]).count() for t in KEPT_TYPES]
    by_table = dict(flat.bundle_load(spark, folder).collect())
    assert loaded == [by_table[flat.FLAT_TABLES[t]] for t in KEPT_TYPES]


def test_references_at_any_depth(spark, tmp_path):
    # Made-up bundles whose texts look like references, and urls that repeat or need escapes.
    patient = {"fullUrl": 'urn:"1\\', "resource": {"resourceType": "Patient", "id": "p\u00e9", "link": [{"other": {"reference": "urn:2"}}]}}
    note = {"resourceType": "Note", "subject": {"reference": 'urn:"1\\'}, "text": ',"reference":"urn:2"', 'x,"reference': "urn:2", "reference": 7, "deep": [[{"reference": "URN:2"}, {"reference": ""}]]}
    entries = [patient, {"fullUrl": "urn:2", "resource": note}, {"fullUrl": "urn:2", "resource": {"resourceType": "A", "id": "1"}}, {"fullUrl": "urn:2", "resource": {"resourceType": "B", "id": "2"}}, {"resource": {"id": "none"}}, 5]
    made = [("a", json.dumps({"entry": entries}, indent=1)), ("b", json.dumps({"entry": [{"resource": {"resourceType": "C", "patient": {"reference": "urn:2"}}}]})), ("c", "{'entry': []}"), ("d", "{}")]
    files = spark.createDataFrame([(path, None, len(text), text) for path, text in made], "path string, modification_time timestamp, length bigint, content string")
    for _ in range(2):
        lines, quarantine = bundle_export.export_bundles(files, str(tmp_path))
        assert [tuple(r) for r in lines.orderBy("path", "entry_index").collect()] == [
            ("a", 0, "Patient", "p\u00e9", None, 1, 0), ("a", 1, "Note", None, "Patient/p\u00e9", 1, 2), ("a", 2, "A", "1", None, 0, 0), ("a", 3, "B", "2", None, 0, 0), ("b", 0, "C", None, "urn:2", 0, 1),
        ]
        assert [r.path for r in quarantine.collect()] == ["c"]
    written = {r.resource_type: json.loads(r.value) for r in spark.read.text(str(tmp_path / "export")).collect()}
    assert written["Patient"]["link"] == [{"other": {"reference": "A/1"}}]
    assert written["Note"] == note | {"subject": {"reference": "Patient/p\u00e9"}}


def test_loaded_tables_dump_the_lines_they_were_loaded_from(spark, tmp_path):
    made = {"resourceType": "Patient", "id": "a", "extension": [{"url": "u"}]}
    lines = spark.createDataFrame([("f", 1, json.dumps(made))], "path string, line_number bigint, value string")
    paths = export.load_export(lines, str(tmp_path / "tables"))
    export.dump_resources({name: spark.read.parquet(paths[name]) for name in RESOURCE_TABLES.values()}, str(tmp_path / "dump"))
    assert [json.loads(r.value) for r in spark.read.text(str(tmp_path / "dump")).collect()] == [made]


def test_a_dump_counts_what_it_writes(spark, tmp_path):
    # Made-up rows: a repeated one, one without values, and five tables without rows.
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    tables = {name: rows if name == "fhir_patient" else rows.where("false") for name in RESOURCE_TABLES.values()}
    none = dict.fromkeys(RESOURCE_TABLES, 0)
    assert export.dump_resources(tables, str(tmp_path / "dump")) == none | {"Patient": 3}
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "dump")).collect()) == ['{"id":"a"}', '{"id":"a"}', "{}"]
    assert export.dump_resources({name: rows.where("false") for name in tables}, str(tmp_path / "none")) == none


def test_the_round_trip_reads_its_tables_once(spark, sf001):
    plan = export.export_roundtrip(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" in plan and "FileScan parquet" not in plan
