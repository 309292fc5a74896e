"""End-to-end runs over raw folders, checked against the same work done from the tables.

The folders are written by the tests from the bundle_files and export_lines tables: each file
row becomes a file, each export path a file with its lines in order.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from caretrail.plans import export, flat, runs
from caretrail.sources import files
from tests.conftest import data_dir


def write_bundle_folder(tables: str, folder) -> None:
    for row in pq.read_table(os.path.join(tables, "bundle_files.parquet")).to_pylist():
        path = folder / row["path"].replace("/", "_")
        path.write_text(row["content"], encoding="utf-8")


def write_export_folder(tables: str, folder) -> None:
    by_path = defaultdict(dict)
    for row in pq.read_table(os.path.join(tables, "export_lines.parquet")).to_pylist():
        by_path[row["path"]][row["line_number"]] = row["value"]
    for path, lines in by_path.items():
        target = folder / path.replace("/", "_")
        target.write_text("\n".join(lines[n] for n in range(1, max(lines) + 1)) + "\n", encoding="utf-8")


def test_run_bundle_folder(spark, tmp_path):
    tables = data_dir("sf0.01")
    bundles_dir = tmp_path / "bundles"
    bundles_dir.mkdir()
    write_bundle_folder(tables, bundles_dir)
    out = str(tmp_path / "out")
    outcomes = sorted(runs.run_bundle_folder(spark, str(bundles_dir), out).collect())
    assert outcomes == sorted(flat.flat_models_build_test(spark, tables).collect())
    diagnoses = files.load_seed_csv(spark, os.path.join(out, "reports", "top_diagnoses"),
                                    "condition string, occurrences bigint")
    assert sorted(diagnoses.collect()) == sorted(flat.flat_top_diagnoses(spark, tables).collect())


def test_run_export_folder(spark, tmp_path):
    tables = data_dir("sf0.01")
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    write_export_folder(tables, export_dir)
    counts = sorted(runs.run_export_folder(spark, str(export_dir), str(tmp_path / "out")).collect())
    assert counts == sorted(export.export_to_reports_csv(spark, tables).collect())
