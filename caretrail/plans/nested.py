"""Jobs over the nested resource tables of a bulk export.

Every job takes a session and the folder holding the tables (``fhir_patient.parquet`` and so
on) and returns a DataFrame; jobs that write files put them under the session's shared folder
(see ``caretrail.session.job_dir``). Age-based reports are pinned to ``REPORT_DATE`` so that a
rerun on another day gives the same answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators import activity, analyses, quality, reports, sketches, versions
from caretrail.plans import duckdb_text
from caretrail.schemas import RESOURCE_TABLES
from caretrail.session import job_dir, read_table
from caretrail.sources import catalog, files

# Run date of the age-based reports.
REPORT_DATE = "2025-06-01"


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in RESOURCE_TABLES.values()}


def report_set(tables: dict[str, DataFrame], as_of: str = REPORT_DATE) -> dict[str, DataFrame]:
    """The ten nested reports keyed by the folder name each is published under."""
    return {
        "Average_LOS_per_Encounter": reports.nested_length_of_stay(tables["fhir_encounter"]),
        "Avg_BloodPressure_Over_Time": reports.nested_blood_pressure(tables["fhir_observation"]),
        "Patient_Comorbidity_by_Age": reports.nested_comorbidity(tables["fhir_condition"], tables["fhir_patient"], as_of),
        "Demographics_by_Gender_Age": reports.nested_demographics(tables["fhir_patient"], as_of),
        "Encounter_Volume_by_Day": reports.nested_weekday_volume(tables["fhir_encounter"]),
        "High_Utilizer_Cohort": reports.nested_high_utilizers(tables["fhir_observation"]),
        "MedRequests_by_Drug": reports.nested_med_requests(tables["fhir_medication_request"]),
        "Repeat_Visits": reports.nested_repeat_visits(tables["fhir_encounter"]),
        "Top10_Diagnoses": reports.nested_top_diagnoses(tables["fhir_condition"]),
        "Top10_Vaccines": reports.nested_top_vaccines(tables["fhir_immunization"]),
    }


# Reports whose size does not grow with the data, written as a single file each.
BOUNDED_REPORTS = {
    "Average_LOS_per_Encounter", "Avg_BloodPressure_Over_Time", "Patient_Comorbidity_by_Age",
    "Demographics_by_Gender_Age", "Encounter_Volume_by_Day", "MedRequests_by_Drug",
    "Top10_Diagnoses", "Top10_Vaccines",
}


def export_report_set(spark: SparkSession, report_frames: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as CSV under ``folder`` and return (report, row_count) read back from the files."""
    paths = files.write_reports_csv(report_frames, folder, BOUNDED_REPORTS)
    counts = None
    for name, df in report_frames.items():
        back = files.load_seed_csv(spark, paths[name], df.schema)
        count = back.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        counts = count if counts is None else counts.unionByName(count)
    return counts


# --- the ten reports ----------------------------------------------------------------------


def nested_top_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent diagnosis texts, NULL excluded."""
    return reports.nested_top_diagnoses(read_table(spark, tables_dir, "fhir_condition"))


def nested_top_vaccines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most administered vaccine texts; the NULL text competes."""
    return reports.nested_top_vaccines(read_table(spark, tables_dir, "fhir_immunization"))


def nested_med_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most requested inline drug texts; requests by reference form a competing NULL group."""
    return reports.nested_med_requests(read_table(spark, tables_dir, "fhir_medication_request"))


def nested_high_utilizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References with more than 50 observations, most first."""
    return reports.nested_high_utilizers(read_table(spark, tables_dir, "fhir_observation"))


def nested_repeat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References with more than one start, with first and last start instants."""
    return reports.nested_repeat_visits(read_table(spark, tables_dir, "fhir_encounter"))


def nested_repeat_visits_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat visitors with first and last start as the original text, offset kept."""
    return reports.nested_repeat_visits_offset(read_table(spark, tables_dir, "fhir_encounter"))


def nested_weekday_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per weekday of the wall-clock start date."""
    return reports.nested_weekday_volume(read_table(spark, tables_dir, "fhir_encounter"))


def nested_weekday_volume_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per weekday of the UTC start date."""
    return reports.nested_weekday_volume_utc(read_table(spark, tables_dir, "fhir_encounter"))


def nested_length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole hours elapsed per encounter class."""
    return reports.nested_length_of_stay(read_table(spark, tables_dir, "fhir_encounter"))


def nested_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of all blood-pressure component values."""
    return reports.nested_blood_pressure(read_table(spark, tables_dir, "fhir_observation"))


def nested_systolic_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of systolic component values."""
    return reports.nested_systolic_blood_pressure(read_table(spark, tables_dir, "fhir_observation"))


def nested_observation_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units seen per export observation code, with counts and ranks, to find readings in a stray unit."""
    return quality.unit_profile(read_table(spark, tables_dir, "fhir_observation"), "code.text", "valueQuantity.unit")


def nested_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per gender and completed-years age bracket."""
    return reports.nested_demographics(read_table(spark, tables_dir, "fhir_patient"), REPORT_DATE)


def nested_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients and mean distinct diagnoses per age group and diagnosis bracket."""
    return reports.nested_comorbidity(
        read_table(spark, tables_dir, "fhir_condition"), read_table(spark, tables_dir, "fhir_patient"), REPORT_DATE
    )


# --- current versions -------------------------------------------------------------------------


def nested_current_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each resource, and how many other rows have its id.

    The reduced tables are published as temporary views ``current_fhir_patient`` and so on, which
    take the place of the full tables in any report.
    """
    found = None
    for resource_type, name in RESOURCE_TABLES.items():
        table = read_table(spark, tables_dir, name)
        versions.current_rows(table).createOrReplaceTempView(f"current_{name}")
        latest = versions.latest_versions(table).select(
            F.lit(resource_type).alias("resource_type"), "id", "version", "last_updated", "superseded"
        )
        found = latest if found is None else found.unionByName(latest)
    return found


def nested_current_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per gender and age bracket, each patient once by its latest version."""
    patient = read_table(spark, tables_dir, "fhir_patient").select("id", "meta", "gender", "birthDate")
    return reports.nested_demographics(versions.current_rows(patient, ["gender", "birthDate"]), REPORT_DATE)


# --- analyses of the reports ----------------------------------------------------------------


def comorbidity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comorbidity means pivoted to one row per age group, empty cells 0."""
    return analyses.comorbidity_matrix(nested_comorbidity(spark, tables_dir))


def demographics_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient counts pivoted to one row per age bracket and one column per gender."""
    return analyses.demographics_matrix(nested_demographics(spark, tables_dir))


def top_utilizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest observation users of the high-utilizer cohort."""
    return analyses.top_utilizers(nested_high_utilizers(spark, tables_dir))


def visit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat visitors per visit count, every count from 2 to the largest."""
    return analyses.visit_histogram(spark, nested_repeat_visits(spark, tables_dir))


def mean_repeat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visits among repeat visitors."""
    return analyses.mean_repeat_visits(nested_repeat_visits(spark, tables_dir))


def peak_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month of the highest mean blood pressure."""
    return analyses.peak_blood_pressure(nested_blood_pressure(spark, tables_dir))


def patient_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, rows of each clinical type referring to it."""
    facts = {
        "encounters": read_table(spark, tables_dir, "fhir_encounter"),
        "conditions": read_table(spark, tables_dir, "fhir_condition"),
        "medication_requests": read_table(spark, tables_dir, "fhir_medication_request"),
        "immunizations": read_table(spark, tables_dir, "fhir_immunization"),
        "observations": read_table(spark, tables_dir, "fhir_observation"),
    }
    return activity.patient_activity_summary(read_table(spark, tables_dir, "fhir_patient"), facts)


# --- approximate reports ----------------------------------------------------------------------


def approx_top_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten most frequent diagnoses, from bounded-memory summaries."""
    return sketches.approx_top_diagnoses(read_table(spark, tables_dir, "fhir_condition"))


def approx_length_of_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile stay per class."""
    return sketches.approx_length_of_stay_quantiles(read_table(spark, tables_dir, "fhir_encounter"))


def approx_patients_per_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per diagnosis text."""
    return sketches.approx_patients_per_diagnosis(read_table(spark, tables_dir, "fhir_condition"))


# --- checks -----------------------------------------------------------------------------------

ACCEPTED_CLASSES = ["AMB", "EMER", "IMP"]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters without a period start."""
    return quality.check_not_null(read_table(spark, tables_dir, "fhir_encounter"), "period.start", keep=["id"])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids held by more than one row."""
    return quality.check_unique(read_table(spark, tables_dir, "fhir_patient"), "id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter class codes outside AMB, EMER and IMP."""
    return quality.check_accepted_values(read_table(spark, tables_dir, "fhir_encounter"), "class.code", ACCEPTED_CLASSES)


# --- publishing -------------------------------------------------------------------------------


def nested_reports_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ten nested reports as CSV folders; (report, row_count) read back from them."""
    folder = job_dir(spark, "nested_reports_export", tables_dir)
    return export_report_set(spark, report_set(_tables(spark, tables_dir)), folder)


# Unqualified names the six nested tables are registered under.
SOURCE_NAMES = {
    "fhir_patient": "patient",
    "fhir_encounter": "encounter",
    "fhir_condition": "condition",
    "fhir_medication_request": "medicationrequest",
    "fhir_immunization": "immunization",
    "fhir_observation": "observation",
}
DATABASE = "clinical"


def register_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the six nested tables as ``clinical.<name>``; rows read through each name."""
    tables = {name: os.path.join(tables_dir, f"{table}.parquet") for table, name in SOURCE_NAMES.items()}
    location = os.path.join(job_dir(spark, "register_sources", tables_dir), f"{DATABASE}.db")
    return catalog.register_sources(spark, DATABASE, tables, location)


# --- reference SQL (DuckDB, over the tables registered as views) ------------------------------
# An independent statement of each report, compared with the Spark jobs by the tests.

_D = duckdb_text
_EN = "–"

TOP_DIAGNOSES_SQL = """
SELECT code.text AS condition, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM fhir_condition WHERE code.text IS NOT NULL
GROUP BY 1 ORDER BY occurrences DESC, condition ASC NULLS LAST LIMIT 10
"""

TOP_VACCINES_SQL = """
SELECT vaccineCode.text AS vaccine_type, CAST(COUNT(*) AS BIGINT) AS total_administered
FROM fhir_immunization
GROUP BY 1 ORDER BY total_administered DESC, vaccine_type ASC NULLS LAST LIMIT 10
"""

MED_REQUESTS_SQL = """
SELECT medicationCodeableConcept.text AS drug, CAST(COUNT(*) AS BIGINT) AS request_count
FROM fhir_medication_request
GROUP BY 1 ORDER BY request_count DESC, drug ASC NULLS LAST LIMIT 10
"""

HIGH_UTILIZERS_SQL = """
SELECT subject.reference AS patient_id, CAST(COUNT(*) AS BIGINT) AS obs_count
FROM fhir_observation WHERE subject.reference IS NOT NULL
GROUP BY 1 HAVING COUNT(*) > 50 ORDER BY obs_count DESC, patient_id
"""

REPEAT_VISITS_SQL = f"""
WITH s AS (SELECT subject.reference AS patient_id, {_D.instant('period.start')} AS t FROM fhir_encounter)
SELECT patient_id, CAST(COUNT(*) AS BIGINT) AS num_visits, MIN(t) AS first_visit, MAX(t) AS last_visit
FROM s WHERE t IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

REPEAT_VISITS_OFFSET_SQL = f"""
WITH s AS (
  SELECT subject.reference AS patient_id, period.start AS text, {_D.instant('period.start')} AS t FROM fhir_encounter
), g AS (
  SELECT patient_id, COUNT(*) AS n, MIN(t) AS lo, MAX(t) AS hi FROM s WHERE t IS NOT NULL
  GROUP BY 1 HAVING COUNT(*) > 1
)
SELECT g.patient_id, CAST(g.n AS BIGINT) AS num_visits,
  (SELECT MIN(s.text) FROM s WHERE s.patient_id IS NOT DISTINCT FROM g.patient_id AND s.t = g.lo) AS first_visit,
  (SELECT MIN(s.text) FROM s WHERE s.patient_id IS NOT DISTINCT FROM g.patient_id AND s.t = g.hi) AS last_visit
FROM g
"""

WEEKDAY_VOLUME_SQL = f"""
WITH s AS (SELECT {_D.wall('period.start')} AS w FROM fhir_encounter)
SELECT dayname(w) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS encounters
FROM s WHERE w IS NOT NULL GROUP BY dayname(w), dayofweek(w) ORDER BY dayofweek(w)
"""

WEEKDAY_VOLUME_UTC_SQL = f"""
WITH s AS (SELECT {_D.instant('period.start')} AS w FROM fhir_encounter)
SELECT dayname(w) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS encounters
FROM s WHERE w IS NOT NULL GROUP BY dayname(w), dayofweek(w) ORDER BY dayofweek(w)
"""

LENGTH_OF_STAY_SQL = f"""
WITH s AS (
  SELECT "class".code AS encounter_type, {_D.instant('period.start')} AS a, {_D.instant('period."end"')} AS b
  FROM fhir_encounter
), h AS (
  SELECT encounter_type, (epoch_us(b) - epoch_us(a)) // 3600000000 AS hours FROM s
  WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT encounter_type, CAST(COUNT(*) AS BIGINT) AS encounter_count,
  {_D.rounded_mean('SUM(hours)', 'COUNT(*)')} AS avg_los_hours
FROM h GROUP BY 1 ORDER BY avg_los_hours DESC, encounter_type NULLS LAST
"""

_PANELS = f"""
  SELECT CAST(date_trunc('month', {_D.wall('effectiveDateTime')}) AS DATE) AS month, component
  FROM fhir_observation WHERE code.text = 'Blood Pressure'
"""

BLOOD_PRESSURE_SQL = f"""
WITH p AS ({_PANELS}), v AS (SELECT month, unnest(component, recursive := false) AS c FROM p)
SELECT month, AVG(c.valueQuantity.value) AS avg_bp FROM v WHERE c.valueQuantity.value IS NOT NULL
GROUP BY 1 ORDER BY month NULLS LAST
"""

SYSTOLIC_BLOOD_PRESSURE_SQL = f"""
WITH p AS ({_PANELS}), v AS (SELECT month, unnest(component, recursive := false) AS c FROM p)
SELECT month, AVG(c.valueQuantity.value) AS avg_bp FROM v
WHERE c.valueQuantity.value IS NOT NULL AND c.code.text = 'Systolic Blood Pressure'
GROUP BY 1 ORDER BY month NULLS LAST
"""

DEMOGRAPHICS_SQL = f"""
WITH p AS (SELECT gender, date_sub('year', {_D.birth('birthDate')}, {_D.REPORT_DATE}) AS age FROM fhir_patient)
SELECT gender, {_D.age_bracket('age', _EN)} AS age_bracket, CAST(COUNT(*) AS BIGINT) AS patient_count
FROM p GROUP BY 1, 2 ORDER BY age_bracket, gender NULLS LAST
"""

_VERSION = "CASE WHEN regexp_full_match(meta.versionId, '[0-9]{1,18}') THEN TRY_CAST(meta.versionId AS BIGINT) END"

CURRENT_RESOURCES_SQL = f"""
WITH v AS ({" UNION ALL ".join(
    f"SELECT '{kind}' AS resource_type, id, {_VERSION} AS version, {_D.instant('meta.lastUpdated')} AS last_updated FROM {table}"
    for kind, table in RESOURCE_TABLES.items()
)}), r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY resource_type, id) - 1 AS superseded, ROW_NUMBER() OVER (
    PARTITION BY resource_type, id ORDER BY version DESC NULLS LAST, last_updated DESC NULLS LAST) AS place FROM v
)
SELECT resource_type, id, version, last_updated, superseded FROM r WHERE place = 1
"""

CURRENT_DEMOGRAPHICS_SQL = DEMOGRAPHICS_SQL.replace("fhir_patient", f"""(
  SELECT * FROM fhir_patient QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY {_VERSION} DESC NULLS LAST,
    {_D.instant('meta.lastUpdated')} DESC NULLS LAST, gender NULLS LAST, birthDate NULLS LAST) = 1
)""")

COMORBIDITY_SQL = f"""
WITH c AS (
  SELECT replace(subject.reference, 'Patient/', '') AS patient_id, COUNT(DISTINCT code.text) AS n
  FROM fhir_condition WHERE subject.reference IS NOT NULL GROUP BY 1
), p AS (
  SELECT id, date_sub('year', {_D.birth('birthDate')}, {_D.REPORT_DATE}) AS age FROM fhir_patient
), j AS (SELECT c.n, p.age FROM c JOIN p ON c.patient_id = p.id WHERE p.age IS NOT NULL)
SELECT {_D.age_bracket('age', _EN)} AS age_group, {_D.condition_bracket('n', _EN)} AS condition_bracket,
  CAST(COUNT(*) AS BIGINT) AS patient_count, {_D.rounded_mean('SUM(n)', 'COUNT(*)')} AS avg_num_conditions
FROM j GROUP BY 1, 2 ORDER BY 1, 2
"""

COMORBIDITY_MATRIX_SQL = f"""
WITH r AS ({COMORBIDITY_SQL})
SELECT age_group,
  COALESCE(MAX(CASE WHEN condition_bracket = '0{_EN}2' THEN avg_num_conditions END), 0.0) AS b_0_2,
  COALESCE(MAX(CASE WHEN condition_bracket = '3{_EN}5' THEN avg_num_conditions END), 0.0) AS b_3_5,
  COALESCE(MAX(CASE WHEN condition_bracket = '6{_EN}8' THEN avg_num_conditions END), 0.0) AS b_6_8,
  COALESCE(MAX(CASE WHEN condition_bracket = '9+' THEN avg_num_conditions END), 0.0) AS b_9_plus
FROM r GROUP BY 1 ORDER BY 1
"""

DEMOGRAPHICS_MATRIX_SQL = f"""
WITH r AS ({DEMOGRAPHICS_SQL})
SELECT age_bracket,
  MAX(CASE WHEN gender = 'female' THEN patient_count END) AS female,
  MAX(CASE WHEN gender = 'male' THEN patient_count END) AS male,
  MAX(CASE WHEN gender = 'other' THEN patient_count END) AS other,
  MAX(CASE WHEN gender = 'unknown' THEN patient_count END) AS unknown,
  MAX(CASE WHEN gender IS NULL THEN patient_count END) AS no_gender
FROM r GROUP BY 1 ORDER BY 1
"""

TOP_UTILIZERS_SQL = f"""
WITH h AS ({HIGH_UTILIZERS_SQL})
SELECT patient_id, obs_count FROM h ORDER BY obs_count DESC, patient_id LIMIT 10
"""

VISIT_HISTOGRAM_SQL = f"""
WITH r AS ({REPEAT_VISITS_SQL}),
b AS (SELECT range AS num_visits FROM range(2, (SELECT COALESCE(MAX(num_visits), 1) FROM r) + 1))
SELECT CAST(b.num_visits AS BIGINT) AS num_visits, CAST(COUNT(r.num_visits) AS BIGINT) AS patient_count
FROM b LEFT JOIN r ON r.num_visits = b.num_visits GROUP BY 1 ORDER BY 1
"""

MEAN_REPEAT_VISITS_SQL = f"""
WITH r AS ({REPEAT_VISITS_SQL}) SELECT CAST(AVG(num_visits) AS DOUBLE) AS mean_visits FROM r
"""

# Units per observation code: counts per (code, unit), the code's total, and the unit's rank.
OBSERVATION_UNITS_SQL = """
SELECT code_text, unit, readings, code_readings, unit_rank FROM (
  SELECT code.text AS code_text, "valueQuantity".unit AS unit, CAST(COUNT(*) AS BIGINT) AS readings,
    CAST(SUM(COUNT(*)) OVER (PARTITION BY code.text) AS BIGINT) AS code_readings,
    CAST(ROW_NUMBER() OVER (PARTITION BY code.text ORDER BY COUNT(*) DESC, "valueQuantity".unit ASC NULLS LAST)
      AS INTEGER) AS unit_rank
  FROM fhir_observation GROUP BY code.text, "valueQuantity".unit)
ORDER BY code_text ASC NULLS LAST, unit_rank
"""

PEAK_BLOOD_PRESSURE_SQL = f"""
WITH r AS ({BLOOD_PRESSURE_SQL}) SELECT month, avg_bp FROM r ORDER BY avg_bp DESC, month ASC NULLS LAST LIMIT 1
"""

PATIENT_ACTIVITY_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT id FROM fhir_patient WHERE id IS NOT NULL),
e AS (SELECT subject.reference AS r, COUNT(*) AS n FROM fhir_encounter GROUP BY 1),
c AS (SELECT subject.reference AS r, COUNT(*) AS n FROM fhir_condition GROUP BY 1),
m AS (SELECT subject.reference AS r, COUNT(*) AS n FROM fhir_medication_request GROUP BY 1),
i AS (SELECT patient.reference AS r, COUNT(*) AS n FROM fhir_immunization GROUP BY 1),
o AS (SELECT subject.reference AS r, COUNT(*) AS n FROM fhir_observation GROUP BY 1)
SELECT ids.id AS patient_id,
  CAST(COALESCE(e.n, 0) AS BIGINT) AS encounters, CAST(COALESCE(c.n, 0) AS BIGINT) AS conditions,
  CAST(COALESCE(m.n, 0) AS BIGINT) AS medication_requests, CAST(COALESCE(i.n, 0) AS BIGINT) AS immunizations,
  CAST(COALESCE(o.n, 0) AS BIGINT) AS observations
FROM ids
LEFT JOIN e ON e.r = 'Patient/' || ids.id LEFT JOIN c ON c.r = 'Patient/' || ids.id
LEFT JOIN m ON m.r = 'Patient/' || ids.id LEFT JOIN i ON i.r = 'Patient/' || ids.id
LEFT JOIN o ON o.r = 'Patient/' || ids.id
"""

CHECK_NOT_NULL_SQL = "SELECT id FROM fhir_encounter WHERE period.start IS NULL"

CHECK_UNIQUE_SQL = """
SELECT id AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM fhir_patient
WHERE id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT "class".code AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM fhir_encounter
WHERE "class".code IS NOT NULL AND "class".code NOT IN ('AMB', 'EMER', 'IMP') GROUP BY 1
"""

