"""End-to-end runs over raw folders, as a data team schedules them.

* ``run_bundle_folder``: a folder of bundle ``.json`` files is loaded into the six flat
  tables, the ten flat reports are published as views and written as CSV, and the declared
  checks run over them.
* ``run_export_folder``: a folder of bulk-export ``.ndjson`` files is loaded into the six
  nested tables, and the ten nested reports are written as CSV.

Outputs go under ``folder`` (tables, reports) and each run replaces the previous one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import quality
from caretrail.plans.export import load_export
from caretrail.plans.flat import DECLARED_CHECKS, flat_models, load_bundles, publish_views
from caretrail.plans.nested import REPORT_DATE, export_report_set, report_set
from caretrail.schemas import FLAT_TABLES, RESOURCE_TABLES
from caretrail.session import spread
from caretrail.sources import bundles, export, files

# Flat reports whose size does not grow with the data, written as a single file each.
BOUNDED_MODELS = {
    "top_diagnoses", "top_vaccines", "med_requests_by_drug", "patient_comorbidity_by_age",
    "encounter_volume_by_day", "average_los_per_encounter", "average_blood_pressure",
    "demographics_by_gender_age",
}


def run_bundles(bundle_files: DataFrame, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Load bundle files, publish and write the ten flat reports, and return the check outcomes."""
    spark = bundle_files.sparkSession
    paths = load_bundles(bundle_files, os.path.join(folder, "tables"))
    tables = {name: spark.read.parquet(paths[name]) for name in FLAT_TABLES.values()}
    views = publish_views(flat_models(tables, as_of))
    files.write_reports_csv(views, os.path.join(folder, "reports"), BOUNDED_MODELS)
    return quality.run_checks(views, DECLARED_CHECKS)


def run_bundle_folder(spark: SparkSession, bundles_dir: str, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """``run_bundles`` over the ``.json`` bundle files under ``bundles_dir``."""
    return run_bundles(spread(bundles.read_bundle_dir(spark, bundles_dir)), folder, as_of)


def run_export_folder(spark: SparkSession, export_dir: str, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Load the ``.ndjson`` files under ``export_dir`` and write the ten nested reports; rows per report."""
    paths = load_export(export.read_ndjson_dir(spark, export_dir), os.path.join(folder, "tables"))
    tables = {name: spark.read.parquet(paths[name]) for name in RESOURCE_TABLES.values()}
    return export_report_set(spark, report_set(tables, as_of), os.path.join(folder, "reports"))
