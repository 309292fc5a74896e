"""Reports that follow patients over time, against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caretrail.operators import cooccurrence, prevalence, quality, readings, stays
from caretrail.plans import cohorts
from caretrail.schemas import nested_schema
from tests.compare import assert_same

JOBS = ["readmission_rate", "inpatient_census", "diagnosis_pairs", "diagnosis_prevalence", "latest_readings", "check_patient_references"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_its_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(getattr(cohorts, name)(spark, folder), folder, getattr(cohorts, f"{name}_sql".upper())) > 0


def encounters(spark, rows: list[tuple]):
    """Inpatient encounters from (id, version, patient, start, end)."""
    made = [
        {"id": i, "meta": {"versionId": v, "lastUpdated": None}, "class": {"code": "IMP"}, "subject": {"reference": p}, "period": {"start": s, "end": e}}
        for i, v, p, s, e in rows
    ]
    return spark.createDataFrame(made, nested_schema("Encounter"))


def test_readmission_within_30_days_to_the_second(spark):
    rows = [
        ("a", "1", "p", "2024-01-01", "2024-01-31T00:00:00Z"),
        ("b", "1", "p", "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z"),  # exactly 720 hours later
        ("c", "1", "p", "2024-04-01T00:00:01Z", "2024-04-02T00:00:00Z"),  # a second too late
        ("d", "1", "p", "2024-04-01T12:00:00Z", "2024-04-01T13:00:00Z"),  # within c, and over before it
        ("e", "1", "q", "2024-04-02T01:00:00+01:00", "2024-04-03"),  # another patient
        ("e", "1", "q", "2024-04-02T01:00:00+01:00", "2024-04-03"),
        ("f", "1", "q", "2024-04-04", "2024-04-05"), ("f", "2", "q", "2024-09-04", "2024-09-03"),  # taken back by a later version
        ("g", "1", None, "2024-04-04", "2024-04-05"),
    ]
    found = stays.readmission_rate(stays.inpatient_stays(encounters(spark, rows))).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 1), 1, 1, 1.0), (dt.date(2024, 3, 1), 1, 0, 0.0), (dt.date(2024, 4, 1), 3, 0, 0.0)]


def test_census_counts_a_patient_once_a_day_and_fills_gaps(spark):
    rows = [
        ("a", "1", "p", "2023-12-30T23:30:00-01:00", "2024-01-02T10:00:00Z"), ("b", "1", "p", "2024-01-02T12:00:00Z", "2024-01-02T13:00:00Z"),
        ("c", "1", "q", "2024-01-01", "2024-01-01"), ("d", "1", "q", "2024-01-04", "2024-03-10"),
    ]
    found = stays.inpatient_census(stays.inpatient_stays(encounters(spark, rows))).orderBy("day").collect()
    assert [tuple(r) for r in found[:5]] == [(dt.date(2023, 12, 31), 1), (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 3), 0), (dt.date(2024, 1, 4), 1)]
    assert len(found) == 71 and all(r.patients == 1 for r in found[4:])
    assert stays.inpatient_census(stays.inpatient_stays(encounters(spark, []))).collect() == []


def test_one_patient_with_a_third_of_all_stays(spark):
    """Daily stays of one patient, each followed by the next, among as many patients with one stay."""
    day = lambda n: str(dt.date(2020, 1, 1) + dt.timedelta(n))
    rows = [(f"h{i}", "1", "hot", day(2 * i), day(2 * i + 1)) for i in range(300)] + [(f"o{i}", "1", f"p{i}", day(i), day(i + 2)) for i in range(600)]
    found = stays.inpatient_stays(encounters(spark, rows))
    totals = stays.readmission_rate(found).agg(F.sum("discharges"), F.sum("readmitted")).first()
    assert tuple(totals) == (900, 299)
    assert stays.inpatient_census(found).agg(F.sum("patients")).first()[0] == 600 + 1800


def test_pairs_of_a_patient_with_many_diagnoses(spark):
    rows = [("hot", f"d{i:02}") for i in range(40)] * 2 + [("q", "d00"), ("q", "d01"), ("q", "D01"), ("q", None), (None, "d02")]
    conditions = spark.createDataFrame([({"reference": p}, {"text": t}) for p, t in rows], "subject struct<reference: string>, code struct<text: string>")
    found = {(r.condition_a, r.condition_b): tuple(r)[2:] for r in cooccurrence.diagnosis_pairs(conditions, piece=7).collect()}
    assert len(found) == 40 * 39 // 2 + 2
    assert found["d00", "d01"] == (2, 2, 2) and found["D01", "d00"] == (1, 1, 2) and found["d02", "d39"] == (1, 1, 1)


def test_latest_reading_of_ties(spark):
    quantity = lambda value, unit: {"value": value, "unit": unit}
    made = [
        {"id": str(i), "subject": {"reference": "p"}, "effectiveDateTime": when, "code": {"text": "x"}, "valueQuantity": value, "component": parts}
        for i, (when, value, parts) in enumerate([
            ("2024-01-01T10:00:00+02:00", quantity(1.0, "b"), None), ("2024-01-01T08:00:00Z", quantity(2.0, "b"), []), ("2024-01-01T08:00:00Z", quantity(2.0, "a"), None),
            ("2024-01-01T08:00:00Z", quantity(2.0, None), [{"code": {"text": "y"}, "valueQuantity": quantity(float("nan"), "u")}]), ("soon", quantity(9.0, "a"), None),
        ])
    ]
    found = readings.latest_readings(spark.createDataFrame(made, nested_schema("Observation"))).orderBy("measurement").collect()
    assert tuple(found[0])[3:] == (2.0, "a") and found[1].measurement == "y" and found[1].value != found[1].value


def test_references_that_lead_nowhere(spark):
    patients = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    rows = spark.createDataFrame([("1", "Patient/a"), ("2", "Patient/A"), ("2", "Patient/A"), ("3", ""), ("4", None), ("5", "a")], "id string, ref string")
    found = sorted(map(tuple, quality.check_references(rows, "ref", patients).collect()), key=str)
    assert found == [("2", "Patient/A", "unknown"), ("2", "Patient/A", "unknown"), ("3", "", "unknown"), ("4", None, "missing"), ("5", "a", "unknown")]


def test_prevalence_merges_spans_and_fills_gaps(spark):
    rows = [
        ("a", "1", "p", "x", "2024-01-15", "2024-02-01T00:30:00+01:00"),  # ends in January by UTC
        ("b", "1", "p", "x", "2024-01-20", "2024-01-21"), ("b", "1", "p", "x", "2024-01-20", "2024-01-21"),
        ("c", "1", "p", "x", "2024-04-02", "2024-05-01"), ("d", "1", "p", "x", "2024-04-03", "2024-04-09"),
        ("e", "1", "q", "x", "2024-04-01", "2024-03-01"),  # ends before it starts, so never
        ("f", "1", "q", "y", "2024-06-30", "later"), ("g", "1", "q", None, "2020-01-01", None), ("h", "1", "q", "x", "soon", None),
        ("i", "1", "r", "x", "2024-02-01", None), ("i", "2", None, "x", "2024-02-01", None),  # taken back by a later version
    ]
    made = [{"id": i, "meta": {"versionId": v}, "subject": {"reference": p}, "code": {"text": c}, "onsetDateTime": s, "abatementDateTime": e} for i, v, p, c, s, e in rows]
    conditions = spark.createDataFrame(made, nested_schema("Condition"))
    found = prevalence.diagnosis_prevalence(prevalence.dated_conditions(conditions)).orderBy("condition", "month").collect()
    month = lambda n: dt.date(2024, n, 1)
    assert [tuple(r) for r in found] == [
        ("x", month(1), 1, 1), ("x", month(2), 0, 0), ("x", month(3), 0, 0), ("x", month(4), 1, 2), ("x", month(5), 0, 2), ("x", month(6), 0, 1), ("y", month(6), 1, 1),
    ]
    assert prevalence.diagnosis_prevalence(prevalence.dated_conditions(conditions.where("false"))).collect() == []
