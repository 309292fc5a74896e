"""Publishing: CSV reports read back to exactly their rows; catalog registration is idempotent."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from caretrail.plans import nested
from caretrail.session import job_dir, read_table
from caretrail.schemas import RESOURCE_TABLES
from caretrail.sources import catalog, files
from tests.conftest import data_dir


def _rows(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(df.select(*cols).collect(), key=str)


def test_every_exported_report_reads_back_to_its_rows(spark):
    tables = data_dir("odd")
    counts = dict(nested.nested_reports_export(spark, tables).collect())
    folder = job_dir(spark, "nested_reports_export", tables)
    frames = {name: read_table(spark, tables, name) for name in RESOURCE_TABLES.values()}
    for name, report in nested.report_set(frames).items():
        back = files.load_seed_csv(spark, os.path.join(folder, name), report.schema)
        assert _rows(back) == _rows(report), name
        assert counts[name] == report.count()
        for part in glob.glob(os.path.join(folder, name, "part-*.csv")):
            with open(part, encoding="utf-8") as handle:
                assert handle.readline().rstrip("\n") == ",".join(report.columns), part


def test_registration_is_idempotent_and_keeps_the_database(spark, tmp_path):
    tables = data_dir("sf0.01")
    paths = {"patient": os.path.join(tables, "fhir_patient.parquet"),
             "encounter": os.path.join(tables, "fhir_encounter.parquet")}
    location = str(tmp_path / "clinical_test.db")
    first = dict(catalog.register_sources(spark, "clinical_test", paths, location).collect())
    spark.sql("CREATE TABLE IF NOT EXISTS clinical_test.kept_table (x INT) USING parquet")
    second = dict(catalog.register_sources(spark, "clinical_test", paths, location).collect())
    expected = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert first == second == expected
    assert spark.catalog.tableExists("clinical_test.kept_table")
    assert spark.table("clinical_test.patient").count() == spark.read.parquet(paths["patient"]).count()
