"""Physical plans: no cross products, no Python on the hot path, and scans that read only what is used."""

from __future__ import annotations

import re

import pytest

from caretrail.plans import export, flat, nested
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]

JOBS = [
    nested.nested_top_diagnoses, nested.nested_top_vaccines, nested.nested_med_requests, nested.nested_high_utilizers,
    nested.nested_repeat_visits, nested.nested_repeat_visits_offset, nested.nested_weekday_volume,
    nested.nested_weekday_volume_utc, nested.nested_length_of_stay, nested.nested_blood_pressure,
    nested.nested_systolic_blood_pressure, nested.nested_demographics, nested.nested_comorbidity,
    nested.comorbidity_matrix, nested.demographics_matrix, nested.top_utilizers, nested.patient_activity_summary,
    nested.approx_length_of_stay_quantiles, nested.approx_patients_per_diagnosis,
    flat.flat_top_diagnoses, flat.flat_length_of_stay, flat.flat_comorbidity, flat.read_bundles,
    flat.route_resources, export.read_bulk_export, export.discover_schema, export.export_flat_comorbidity,
]

# The columns each scan may read, for reports whose inputs are known exactly.
READ_SCHEMAS = {
    nested.nested_top_diagnoses: ["struct<code:struct<text:string>>"],
    nested.nested_high_utilizers: ["struct<subject:struct<reference:string>>"],
    nested.nested_length_of_stay: ["struct<class:struct<code:string>,period:struct<start:string,end:string>>"],
    nested.nested_blood_pressure: [
        "struct<code:struct<text:string>,effectiveDateTime:string,"
        "component:array<struct<valueQuantity:struct<value:double>>>>"
    ],
    nested.nested_systolic_blood_pressure: [
        "struct<code:struct<text:string>,effectiveDateTime:string,"
        "component:array<struct<code:struct<text:string>,valueQuantity:struct<value:double>>>>"
    ],
    nested.nested_demographics: ["struct<gender:string,birthDate:string>"],
    flat.flat_top_diagnoses: ["struct<content:string>"],
}


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products_or_python(spark, capsys, job):
    text = plan_text(job(spark, data_dir("sf0.01")), capsys)
    for node in FORBIDDEN:
        assert node not in text, node


@pytest.mark.parametrize("job", list(READ_SCHEMAS), ids=[j.__name__ for j in READ_SCHEMAS])
def test_scans_read_only_used_columns(spark, capsys, job):
    text = plan_text(job(spark, data_dir("sf0.01")), capsys)
    assert re.findall(r"ReadSchema: (\S+)", text) == READ_SCHEMAS[job]


def test_parse_runs_after_redistribution(spark, capsys):
    text = plan_text(flat.flat_top_diagnoses(spark, data_dir("sf0.01")), capsys)
    scan_to_exchange = text.split("(1) Scan parquet")[0]
    # The first operator above the scan is the round-robin exchange, not a filter holding the parse.
    assert re.search(r"Exchange \(\d+\)\n\s+\+- Scan parquet", scan_to_exchange)
