"""The nested reports and their analyses against independent DuckDB SQL, on two table sets."""

from __future__ import annotations

import pytest

from caretrail.plans import nested
from tests.compare import assert_same

# Job, its reference SQL, and whether row order is part of the result.
CASES = [
    (nested.nested_top_diagnoses, nested.TOP_DIAGNOSES_SQL, True),
    (nested.nested_top_vaccines, nested.TOP_VACCINES_SQL, True),
    (nested.nested_med_requests, nested.MED_REQUESTS_SQL, True),
    (nested.nested_high_utilizers, nested.HIGH_UTILIZERS_SQL, True),
    (nested.nested_repeat_visits, nested.REPEAT_VISITS_SQL, False),
    (nested.nested_repeat_visits_offset, nested.REPEAT_VISITS_OFFSET_SQL, False),
    (nested.nested_weekday_volume, nested.WEEKDAY_VOLUME_SQL, True),
    (nested.nested_weekday_volume_utc, nested.WEEKDAY_VOLUME_UTC_SQL, True),
    (nested.nested_length_of_stay, nested.LENGTH_OF_STAY_SQL, True),
    (nested.nested_blood_pressure, nested.BLOOD_PRESSURE_SQL, True),
    (nested.nested_systolic_blood_pressure, nested.SYSTOLIC_BLOOD_PRESSURE_SQL, True),
    (nested.nested_demographics, nested.DEMOGRAPHICS_SQL, True),
    (nested.nested_comorbidity, nested.COMORBIDITY_SQL, True),
    (nested.comorbidity_matrix, nested.COMORBIDITY_MATRIX_SQL, True),
    (nested.demographics_matrix, nested.DEMOGRAPHICS_MATRIX_SQL, True),
    (nested.top_utilizers, nested.TOP_UTILIZERS_SQL, True),
    (nested.visit_histogram, nested.VISIT_HISTOGRAM_SQL, True),
    (nested.mean_repeat_visits, nested.MEAN_REPEAT_VISITS_SQL, True),
    (nested.peak_blood_pressure, nested.PEAK_BLOOD_PRESSURE_SQL, True),
    (nested.patient_activity_summary, nested.PATIENT_ACTIVITY_SUMMARY_SQL, False),
    (nested.check_not_null, nested.CHECK_NOT_NULL_SQL, False),
    (nested.check_unique, nested.CHECK_UNIQUE_SQL, False),
    (nested.check_accepted_values, nested.CHECK_ACCEPTED_VALUES_SQL, False),
    (nested.nested_current_resources, nested.CURRENT_RESOURCES_SQL, False),
    (nested.nested_current_demographics, nested.CURRENT_DEMOGRAPHICS_SQL, True),
    (nested.nested_observation_units, nested.OBSERVATION_UNITS_SQL, True),
]


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, table_set):
    from tests.conftest import data_dir

    tables = data_dir(table_set)
    assert_same(job(spark, tables), tables, sql, ordered)
