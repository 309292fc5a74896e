"""Invariants that must hold whatever the data: totals that add up, and layout that does not matter."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caretrail.operators import analyses, reports
from caretrail.session import read_table
from tests.conftest import data_dir


def parseable(text) -> bool:
    if text is None or len(text) < 10 or text[4] != "-":
        return False
    try:
        dt.datetime.fromisoformat(text)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_totals_add_up(spark, table_set):
    tables = data_dir(table_set)
    encounter = read_table(spark, tables, "fhir_encounter")
    patient = read_table(spark, tables, "fhir_patient")
    starts = [r[0] for r in encounter.select("period.start").collect()]
    weekday_total = reports.nested_weekday_volume(encounter).agg(F.sum("encounters")).first()[0]
    assert weekday_total == sum(parseable(s) for s in starts)
    assert reports.nested_demographics(patient, "2025-06-01").agg(F.sum("patient_count")).first()[0] == patient.count()
    repeat = reports.nested_repeat_visits(encounter)
    histogram = analyses.visit_histogram(spark, repeat)
    assert histogram.agg(F.sum("patient_count")).first()[0] == repeat.count()


@pytest.mark.parametrize("report", [
    reports.nested_repeat_visits, reports.nested_length_of_stay, reports.nested_weekday_volume,
    reports.nested_top_diagnoses,
], ids=lambda f: f.__name__)
def test_input_layout_changes_nothing(spark, report):
    tables = data_dir("sf0.01")
    name = "fhir_condition" if report is reports.nested_top_diagnoses else "fhir_encounter"
    table = read_table(spark, tables, name)
    shuffled = table.repartition(7, F.rand(seed=3))

    def rows(df):
        cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(df.select(*cols).collect(), key=str)

    assert rows(report(table)) == rows(report(shuffled))
