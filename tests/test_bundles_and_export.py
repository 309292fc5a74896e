"""Bundle and export jobs against DuckDB SQL that parses the same raw JSON independently."""

from __future__ import annotations

import pytest

from caretrail.plans import export, flat, nested
from tests.compare import assert_same
from tests.conftest import data_dir

# Job, its reference SQL, and whether row order is part of the result.
CASES = [
    (flat.read_bundles, flat.READ_BUNDLES_SQL, False),
    (flat.bundle_quarantine, flat.BUNDLE_QUARANTINE_SQL, False),
    (flat.route_resources, flat.ROUTE_RESOURCES_SQL, False),
    (flat.flatten_patients, flat.FLATTEN_PATIENTS_SQL, False),
    (flat.flatten_conditions, flat.FLATTEN_CONDITIONS_SQL, False),
    (flat.flatten_encounters, flat.FLATTEN_ENCOUNTERS_SQL, False),
    (flat.flatten_medications, flat.FLATTEN_MEDICATIONS_SQL, False),
    (flat.flatten_immunizations, flat.FLATTEN_IMMUNIZATIONS_SQL, False),
    (flat.flatten_observations, flat.FLATTEN_OBSERVATIONS_SQL, False),
    (flat.bundle_load, flat.BUNDLE_LOAD_SQL, False),
    (flat.flat_top_diagnoses, flat.FLAT_TOP_DIAGNOSES_SQL, True),
    (flat.flat_top_vaccines, flat.FLAT_TOP_VACCINES_SQL, True),
    (flat.flat_med_requests, flat.FLAT_MED_REQUESTS_SQL, True),
    (flat.flat_repeat_visits, flat.FLAT_REPEAT_VISITS_SQL, False),
    (flat.flat_high_utilizers, flat.FLAT_HIGH_UTILIZERS_SQL, False),
    (flat.flat_weekday_volume, flat.FLAT_WEEKDAY_VOLUME_SQL, True),
    (flat.flat_length_of_stay, flat.FLAT_LENGTH_OF_STAY_SQL, True),
    (flat.flat_blood_pressure, flat.FLAT_BLOOD_PRESSURE_SQL, True),
    (flat.flat_demographics, flat.FLAT_DEMOGRAPHICS_SQL, True),
    (flat.flat_comorbidity, flat.FLAT_COMORBIDITY_SQL, True),
    (flat.flat_observation_units, flat.FLAT_OBSERVATION_UNITS_SQL, True),
    (flat.flat_models_build_test, flat.FLAT_MODELS_BUILD_TEST_SQL, False),
    (export.read_bulk_export, export.READ_BULK_EXPORT_SQL, False),
    (export.export_quarantine, export.EXPORT_QUARANTINE_SQL, False),
    (export.export_load, export.EXPORT_LOAD_SQL, False),
    (export.discover_schema, export.DISCOVER_SCHEMA_SQL, False),
    (export.export_flat_comorbidity, export.EXPORT_FLAT_COMORBIDITY_SQL, True),
    (export.export_roundtrip, export.EXPORT_ROUNDTRIP_SQL, False),
    (export.export_to_reports_csv, export.EXPORT_TO_REPORTS_CSV_SQL, False),
    (nested.nested_reports_export, export.NESTED_REPORTS_EXPORT_SQL, False),
    (nested.register_sources, export.REGISTER_SOURCES_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, table_set):
    tables = data_dir(table_set)
    assert_same(job(spark, tables), tables, sql, ordered)
