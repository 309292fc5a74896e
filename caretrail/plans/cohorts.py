"""Jobs that follow patients over time and across tables: readmissions, census, diagnoses, readings, references.

Every job takes a session and the folder holding the nested tables of a bulk export and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators import cooccurrence, prevalence, quality, readings, stays
from caretrail.plans import duckdb_text
from caretrail.schemas import RESOURCE_TABLES
from caretrail.session import read_table


def readmission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of inpatient discharges followed by another admission within 30 days."""
    return stays.readmission_rate(stays.inpatient_stays(read_table(spark, tables_dir, "fhir_encounter")))


def inpatient_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients in hospital on each day."""
    return stays.inpatient_census(stays.inpatient_stays(read_table(spark, tables_dir, "fhir_encounter")))


def diagnosis_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many patients have both of two diagnoses, for every pair that occurs."""
    return cooccurrence.diagnosis_pairs(read_table(spark, tables_dir, "fhir_condition"))


def diagnosis_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients newly diagnosed and patients living with each diagnosis, month by month."""
    return prevalence.diagnosis_prevalence(prevalence.dated_conditions(read_table(spark, tables_dir, "fhir_condition")))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent value of every kind of measurement for each patient."""
    return readings.latest_readings(read_table(spark, tables_dir, "fhir_observation"))


#: Where each kind of clinical row names its patient.
PATIENT_REFERENCES = {
    "Encounter": "subject.reference",
    "Condition": "subject.reference",
    "MedicationRequest": "subject.reference",
    "Observation": "subject.reference",
    "Immunization": "patient.reference",
}


def check_patient_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical rows whose patient reference is missing or leads to no known patient."""
    patients = read_table(spark, tables_dir, "fhir_patient")
    found = None
    for resource_type, reference in PATIENT_REFERENCES.items():
        lost = quality.check_references(read_table(spark, tables_dir, RESOURCE_TABLES[resource_type]), reference, patients)
        lost = lost.select(F.lit(resource_type).alias("resource_type"), "id", "reference", "reason")
        found = lost if found is None else found.unionByName(lost)
    return found


# --- reference SQL (DuckDB, over the tables registered as views) ------------------------------

_D = duckdb_text
_VERSION = "CASE WHEN regexp_full_match(meta.versionId, '[0-9]{1,18}') THEN CAST(meta.versionId AS BIGINT) END"


def _latest(table: str) -> str:
    """The rows of ``table`` that no other row of their id supersedes."""
    return f"""(SELECT * FROM {table} QUALIFY RANK() OVER (
      PARTITION BY id ORDER BY {_VERSION} DESC NULLS LAST, {_D.instant('meta.lastUpdated')} DESC NULLS LAST) = 1)"""


_STAYS = f"""
stays AS (
  SELECT DISTINCT subject.reference AS patient, {_D.instant('period."start"')} AS s, {_D.instant('period."end"')} AS e
  FROM {_latest('fhir_encounter')} WHERE class.code = 'IMP' AND subject.reference IS NOT NULL
    AND {_D.instant('period."start"')} <= {_D.instant('period."end"')}
)"""

READMISSION_RATE_SQL = f"""
WITH {_STAYS}, followed AS (
  SELECT e, EXISTS (SELECT 1 FROM stays b WHERE b.patient = a.patient AND b.s > a.e AND b.s <= a.e + INTERVAL 720 HOUR) AS again FROM stays a
)
SELECT CAST(date_trunc('month', e) AS DATE) AS month, COUNT(*) AS discharges, CAST(SUM(CAST(again AS INT)) AS BIGINT) AS readmitted,
  CAST(SUM(CAST(again AS INT)) AS DOUBLE) / COUNT(*) AS readmission_rate
FROM followed GROUP BY 1
"""

INPATIENT_CENSUS_SQL = f"""
WITH {_STAYS}, days AS (
  SELECT CAST(unnest(range(CAST(MIN(s) AS DATE), CAST(MAX(e) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT day, COUNT(DISTINCT patient) AS patients FROM days LEFT JOIN stays ON day BETWEEN CAST(s AS DATE) AND CAST(e AS DATE) GROUP BY 1
"""

DIAGNOSIS_PAIRS_SQL = """
WITH held AS (
  SELECT DISTINCT subject.reference AS patient, code.text AS text FROM fhir_condition WHERE subject.reference IS NOT NULL AND code.text IS NOT NULL
), totals AS (SELECT text, COUNT(*) AS n FROM held GROUP BY 1), pairs AS (
  SELECT a.text AS condition_a, b.text AS condition_b, COUNT(*) AS patients FROM held a JOIN held b ON a.patient = b.patient AND a.text < b.text GROUP BY 1, 2
)
SELECT condition_a, condition_b, patients, x.n AS patients_a, y.n AS patients_b
FROM pairs JOIN totals x ON x.text = condition_a JOIN totals y ON y.text = condition_b
"""

_DATED_CONDITIONS = f"""
dated AS (
  SELECT subject.reference AS patient, code.text AS condition, {_D.instant('"onsetDateTime"')} AS s, {_D.instant('"abatementDateTime"')} AS e
  FROM {_latest('fhir_condition')} WHERE subject.reference IS NOT NULL AND code.text IS NOT NULL AND {_D.instant('"onsetDateTime"')} IS NOT NULL
)"""

DIAGNOSIS_PREVALENCE_SQL = f"""
WITH {_DATED_CONDITIONS}, spans AS (
  SELECT patient, condition, date_trunc('month', s) AS s, CASE WHEN e >= s THEN date_trunc('month', e) END AS e FROM dated
), firsts AS (SELECT patient, condition, MIN(s) AS s FROM spans GROUP BY 1, 2), months AS (
  SELECT condition, unnest(range(CAST(MIN(s) AS TIMESTAMP), CAST((SELECT MAX(s) FROM spans) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS month FROM spans GROUP BY 1
), active AS (
  SELECT m.condition, m.month, COUNT(DISTINCT patient) AS n FROM months m JOIN spans x ON x.condition = m.condition AND m.month >= x.s AND (x.e IS NULL OR m.month <= x.e) GROUP BY 1, 2
), started AS (SELECT condition, s AS month, COUNT(*) AS n FROM firsts GROUP BY 1, 2)
SELECT m.condition, CAST(m.month AS DATE) AS month, COALESCE(b.n, 0) AS new_patients, COALESCE(a.n, 0) AS active_patients
FROM months m LEFT JOIN active a ON a.condition = m.condition AND a.month = m.month LEFT JOIN started b ON b.condition = m.condition AND b.month = m.month
"""

LATEST_READINGS_SQL = f"""
WITH o AS (SELECT subject.reference AS patient_id, {_D.instant('effectiveDateTime')} AS measured_at, * FROM {_latest('fhir_observation')}), r AS (
  SELECT patient_id, measured_at, code.text AS measurement, valueQuantity.value AS value, valueQuantity.unit AS unit FROM o
  UNION ALL
  SELECT patient_id, measured_at, c.code.text, c.valueQuantity.value, c.valueQuantity.unit FROM (SELECT patient_id, measured_at, unnest(component) AS c FROM o)
)
SELECT patient_id, measurement, measured_at, value, unit FROM r
WHERE patient_id IS NOT NULL AND measured_at IS NOT NULL AND measurement IS NOT NULL AND value IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY patient_id, measurement ORDER BY measured_at DESC, value DESC, unit ASC NULLS LAST) = 1
"""

CHECK_PATIENT_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS resource_type, id, {reference} AS reference, CASE WHEN {reference} IS NULL THEN 'missing' ELSE 'unknown' END AS reason
    FROM {RESOURCE_TABLES[kind]} WHERE {reference} IS NULL OR NOT EXISTS (SELECT 1 FROM fhir_patient p WHERE 'Patient/' || p.id = {reference})"""
    for kind, reference in PATIENT_REFERENCES.items()
)
