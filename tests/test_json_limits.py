"""Valid files and lines are loaded whatever their size and however often an object names a key."""

from __future__ import annotations

import datetime as dt
import os

from caretrail.plans import flat
from caretrail.sources import bundles, export, files


def test_large_bundle_repeated_keys_and_broken_files(spark, tmp_path):
    resource = '{"resource": {"resourceType": "Patient", "id": "p%d", "note": "%s"}}'
    large = '{"entry": [' + ",".join(resource % (i, "x" * (1 << 20)) for i in range(12)) + "]}"
    rows = [
        ("large", large),
        ("repeated", '{"entry": [{"resource": {"id": "a", "resourceType": "Patient", "id": "b"}}], "type": 1, "type": 2}'),
        ("cut", large[:500]), ("trailing", '{"entry": []} x'), ("no entries", '{"entry": {"a": 1}}'), ("other", '{"entry": ["text", null, 5, {}]}'),
    ]
    table = spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length long, content string").repartition(6)
    found: dict = {}
    for r in bundles.read_bundles(table, str(tmp_path / "read"))[0].collect():
        found.setdefault(r.path, {})[r.entry_index] = r.resource_id
    assert found == {"large": {i: f"p{i}" for i in range(12)}, "repeated": {0: "b"}, "other": dict.fromkeys(range(4))}
    assert sorted(r.path for r in bundles.bundle_quarantine(table).collect()) == ["cut", "trailing"]


def test_lines_with_repeated_keys(spark):
    lines = spark.createDataFrame([("f", 1, '{"id":"p","id":"q"}'), ("f", 2, '{"id":'), ("f", 3, " ")], "path string, line_number long, value string")
    assert [r.resource_id for r in export.export_resources(lines).collect()] == ["q"]
    assert {r.line_number: r.reason for r in export.export_quarantine(lines).collect()} == {2: "invalid", 3: "blank"}


def test_csv_keeps_microseconds(spark, tmp_path):
    time = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    files.write_report_csv(spark.createDataFrame([(time,)], "t timestamp"), str(tmp_path / "r"))
    assert files.load_seed_csv(spark, str(tmp_path / "r"), "t timestamp").collect()[0].t == time


def test_invalid_files_are_listed_beside_the_entries_and_load_nothing(spark, tmp_path):
    """Bundle files deliberately corrupted for this test."""
    good = '{"entry": [{"resource": {"resourceType": "Patient", "id": "é"}}, {"resource": {"resourceType": "Claim", "id": "c"}}]}'
    contents = {
        "good": good.encode(), "empty object": b"{}", "quotes": good.replace('"', "'").encode(), "tab": good.replace("é", "a\tb").encode(),
        "latin": good.encode("latin-1"), "cut": good.encode()[:-9], "comment": b"// x\n" + good.encode(), "nan": good.replace('"c"', "NaN").encode(),
    }
    folder = tmp_path / "files"
    folder.mkdir()
    for name, content in contents.items():
        (folder / f"{name}.json").write_bytes(content)
    listing = bundles.read_bundle_dir(spark, str(folder))
    name = lambda r: os.path.basename(r.path).replace("%20", " ").removesuffix(".json")
    bad = sorted(set(contents) - {"good", "empty object"})

    entries, quarantine = bundles.read_bundles(listing, str(tmp_path / "read"))
    assert sorted((name(r), r.entry_index, r.resource_type, r.resource_id) for r in entries.collect()) == [("good", 0, "Patient", "é"), ("good", 1, "Claim", "c")]
    assert sorted((name(r), r.length) for r in quarantine.collect()) == [(b, len(contents[b])) for b in bad]

    paths = flat.load_bundles(listing, str(tmp_path / "load"))
    assert [r.id for r in spark.read.parquet(paths["patients"]).collect()] == ["é"]
    assert sorted(map(name, spark.read.parquet(paths["quarantine"]).collect())) == bad
    assert sorted(p.name for p in (tmp_path / "load").iterdir()) == sorted(paths)  # nothing staged remains


def test_unreadable_lines_are_listed_beside_the_resources(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", 1, '{"id":"a","resourceType":"X"}'), ("f", 2, "{'id':'b'}"), ("f", 3, ""), ("f", 4, "[1]")], "path string, line_number long, value string"
    )
    resources, quarantine = export.read_bulk_export(lines, str(tmp_path / "read"))
    assert [tuple(r) for r in resources.collect()] == [("f", 1, "X", "a")]
    assert sorted((r.line_number, r.reason) for r in quarantine.collect()) == [(2, "invalid"), (3, "blank"), (4, "invalid")]
    assert export.read_bulk_export(lines.where("line_number = 1"), str(tmp_path / "read"))[1].collect() == []
