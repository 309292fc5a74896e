"""Jobs over raw bundle files: reading, routing, flattening, the flat reports and their checks.

The input is the ``bundle_files`` table (one row per file with its text). A full load parses
every file once and stages the flat rows of all types, so six outputs never mean six parses.
Single reports instead flatten lazily inside their own plan: they read one resource type and need no staging.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.json import when_present
from caretrail.operators import flatten as flat_ops
from caretrail.operators import quality, reports
from caretrail.plans import duckdb_text
from caretrail.plans.nested import REPORT_DATE
from caretrail.schemas import FLAT_TABLES, KEPT_TYPES
from caretrail.session import checkpointed, job_dir, read_table, run_concurrently, spread, staged
from caretrail.sources import bundle_export, bundles, catalog, files, routing
from caretrail.sources.files import QUARANTINE


def _bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "bundle_files"))


def flat_table(bundle_files: DataFrame, resource_type: str) -> DataFrame:
    """The flat table of one resource type, computed from bundle files within the plan."""
    return flat_ops.flatten(resource_type, bundles.resources_of_type(bundle_files, resource_type))


def output_path(folder: str, name: str, batch_id: int | None = None) -> str:
    """Where output ``name`` goes: ``folder/name``, or its ``batch_id=N`` partition for a micro-batch."""
    path = os.path.join(folder, name)
    return path if batch_id is None else os.path.join(path, f"batch_id={batch_id}")


def flat_rows(bundle_files: DataFrame, resource_types: list[str]) -> DataFrame:
    """Flat rows of several types from one reading of the files.

    ``route`` names the resource type, or the quarantine for an invalid file, which also has ``path`` and
    ``length``. The flat columns of a row stand in a struct named for its table; the other structs are NULL.
    """
    docs = bundles.parsed_bundles(bundle_files)
    texts = docs.select(
        "path", "length", (~F.col("valid")).alias("invalid"),
        F.explode_outer(F.when(F.col("valid"), F.col("entries"))).alias("text"),
    )
    entries = texts.select("path", "length", "invalid", bundles.parsed_entry(F.col("text")).alias("entry"))
    resources = entries.select("path", "length", "invalid", F.try_variant_get(F.col("entry"), "$.resource", "variant").alias("resource"))
    kind = F.try_variant_get(F.col("resource"), "$.resourceType", "string")
    route = F.when(F.col("invalid"), F.lit(QUARANTINE)).when(kind.isin(resource_types), kind)
    routed = resources.select("path", "length", "resource", route.alias("route"))
    # Other types are dropped by a generator: the optimizer would copy a filter, with the parse, below the projection.
    wanted = F.when(F.col("route").isNotNull(), F.struct("route", "resource"))
    routed = routed.select("path", "length", when_present(wanted).alias("r")).select("path", "length", "r.*")
    flat = [F.when(F.col("route") == t, F.struct(*flat_ops.flat_columns(t))).alias(FLAT_TABLES[t]) for t in resource_types]
    return routed.select("route", "path", "length", *flat)


def load_bundles(bundle_files: DataFrame, folder: str, batch_id: int | None = None) -> dict[str, str]:
    """Load bundle files into the six flat tables under ``folder``, replacing an earlier load.

    Returns the path of each flat table and of the quarantine of invalid files. Each file is
    parsed once: the flat rows of all types are staged together, clustered by type, so that every output reads
    only its own row groups; what was staged is removed in the end. With ``batch_id`` every output is the
    partition of that micro-batch, so replaying a batch replaces its own rows and nothing else.
    """
    with staged(flat_rows(bundle_files, KEPT_TYPES).sortWithinPartitions("route"), folder) as stage:
        outputs = {FLAT_TABLES[t]: stage.where(F.col("route") == t).select(f"{FLAT_TABLES[t]}.*") for t in KEPT_TYPES}
        outputs[QUARANTINE] = stage.where(F.col("route") == QUARANTINE).select("path", "length")
        paths = {name: output_path(folder, name, batch_id) for name in outputs}
        run_concurrently([partial(files.write_table, df, paths[name]) for name, df in outputs.items()])
    return paths


def table_counts(spark: SparkSession, paths: dict[str, str], names: list[str], name_column: str) -> DataFrame:
    """(name, row_count) of each written table, counted from the files."""
    counts = None
    for name in names:
        count = spark.read.parquet(paths[name]).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        count = count.select(F.lit(name).alias(name_column), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts


# --- reading and routing ---------------------------------------------------------------------


def read_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every valid bundle file, with its resource type and id; invalid files are listed beside them."""
    return bundles.read_bundles(_bundle_files(spark, tables_dir), job_dir(spark, "read_bundles", tables_dir))[0]


def bundles_to_bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bundle files as a bulk export with references by type and id; one row for each line written."""
    return bundle_export.export_bundles(_bundle_files(spark, tables_dir), job_dir(spark, "bundles_to_bulk_export", tables_dir))[0]


def bundle_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle files that are not valid JSON."""
    return bundles.bundle_quarantine(_bundle_files(spark, tables_dir))


def route_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources per type as written, and whether the type is loaded."""
    return routing.route_counts(bundles.bundle_resources(_bundle_files(spark, tables_dir)))


def bundle_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bundle files into the six flat tables; (table_name, row_count) of each."""
    paths = load_bundles(_bundle_files(spark, tables_dir), job_dir(spark, "bundle_load", tables_dir))
    return table_counts(spark, paths, list(FLAT_TABLES.values()), "table_name")


# --- flattening ------------------------------------------------------------------------------


def _write_flat(spark: SparkSession, tables_dir: str, resource_type: str, job: str) -> DataFrame:
    path = os.path.join(job_dir(spark, job, tables_dir), FLAT_TABLES[resource_type])
    files.write_table(flat_table(_bundle_files(spark, tables_dir), resource_type), path)
    return spark.read.parquet(path)


def flatten_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat patients from bundle files, written and read back."""
    return _write_flat(spark, tables_dir, "Patient", "flatten_patients")


def flatten_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat conditions from bundle files, written and read back."""
    return _write_flat(spark, tables_dir, "Condition", "flatten_conditions")


def flatten_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat encounters from bundle files, written and read back."""
    return _write_flat(spark, tables_dir, "Encounter", "flatten_encounters")


def flatten_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat medication requests from bundle files, written and read back."""
    return _write_flat(spark, tables_dir, "MedicationRequest", "flatten_medications")


def flatten_immunizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat immunizations from bundle files, written and read back."""
    return _write_flat(spark, tables_dir, "Immunization", "flatten_immunizations")


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat observations from bundle files, written and read back."""
    return _write_flat(spark, tables_dir, "Observation", "flatten_observations")


# --- the ten flat reports ----------------------------------------------------------------------


def _flat(spark: SparkSession, tables_dir: str, resource_type: str) -> DataFrame:
    return flat_table(_bundle_files(spark, tables_dir), resource_type)


def flat_top_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent diagnosis texts of the bundles, NULL excluded."""
    return reports.flat_top_diagnoses(_flat(spark, tables_dir, "Condition"))


def flat_top_vaccines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most administered vaccine texts of the bundles; the NULL text competes."""
    return reports.flat_top_vaccines(_flat(spark, tables_dir, "Immunization"))


def flat_med_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most requested drug texts of the bundles, NULL excluded."""
    return reports.flat_med_requests(_flat(spark, tables_dir, "MedicationRequest"))


def flat_repeat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle patients with more than one encounter start, with wall-clock first and last start."""
    return reports.flat_repeat_visits(_flat(spark, tables_dir, "Encounter"))


def flat_high_utilizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeat visitors, under the name the declared checks target."""
    return reports.flat_high_utilizers(_flat(spark, tables_dir, "Encounter"))


def flat_weekday_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle encounters per weekday of the wall-clock start."""
    return reports.flat_weekday_volume(_flat(spark, tables_dir, "Encounter"))


def flat_length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hour boundaries crossed per encounter type text."""
    return reports.flat_length_of_stay(_flat(spark, tables_dir, "Encounter"))


def flat_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of top-level blood-pressure values of the bundles."""
    return reports.flat_blood_pressure(_flat(spark, tables_dir, "Observation"))


def flat_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle patients per gender and calendar-year age bracket."""
    return reports.flat_demographics(_flat(spark, tables_dir, "Patient"), REPORT_DATE)


def flat_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle patients and mean distinct diagnoses per calendar-year age group and bracket."""
    rows = checkpointed(flat_rows(_bundle_files(spark, tables_dir), ["Condition", "Patient"]).select("conditions.patient_id", "conditions.code_text", "patients.id", "patients.birthDate", "route"))
    return reports.flat_comorbidity(rows.where("route = 'Condition'"), rows.where("route = 'Patient'"), REPORT_DATE)


def flat_observation_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units seen per bundle observation code, with counts and ranks, to find readings in a stray unit."""
    return quality.unit_profile(_flat(spark, tables_dir, "Observation"), "code_text", "unit")


# --- models, views and declared checks ---------------------------------------------------------


def flat_models(tables: dict[str, DataFrame], as_of: str = REPORT_DATE) -> dict[str, DataFrame]:
    """The ten flat reports keyed by the model name each is published under."""
    return {
        "top_diagnoses": reports.flat_top_diagnoses(tables["conditions"]),
        "high_utilizers": reports.flat_high_utilizers(tables["encounters"]),
        "top_vaccines": reports.flat_top_vaccines(tables["immunizations"]),
        "med_requests_by_drug": reports.flat_med_requests(tables["medications"]),
        "patient_comorbidity_by_age": reports.flat_comorbidity(tables["conditions"], tables["patients"], as_of),
        "repeat_visits": reports.flat_repeat_visits(tables["encounters"]),
        "encounter_volume_by_day": reports.flat_weekday_volume(tables["encounters"]),
        "average_los_per_encounter": reports.flat_length_of_stay(tables["encounters"]),
        "average_blood_pressure": reports.flat_blood_pressure(tables["observations"]),
        "demographics_by_gender_age": reports.flat_demographics(tables["patients"], as_of),
    }


# The declared checks on the flat models.
DECLARED_CHECKS = [
    quality.Check("top_diagnoses", "condition", "not_null"),
    quality.Check("top_diagnoses", "occurrences", "not_null"),
    quality.Check("high_utilizers", "patient_id", "not_null"),
    quality.Check("high_utilizers", "patient_id", "unique"),
    quality.Check("top_vaccines", "vaccine_type", "not_null"),
    quality.Check("top_vaccines", "total_administered", "not_null"),
    quality.Check("med_requests_by_drug", "drug", "not_null"),
    quality.Check("patient_comorbidity_by_age", "age_group", "accepted_values",
                  ("0-17", "18-35", "36-55", "56-75", "76+")),
]


def publish_views(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish each model as a temporary view of its name; returns the views as tables."""
    views = {}
    for name, df in models.items():
        df.createOrReplaceTempView(name)
        views[name] = df.sparkSession.table(name)
    return views


def flat_models_build_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bundles, publish the ten flat models as views and run the eight declared checks."""
    paths = load_bundles(_bundle_files(spark, tables_dir), job_dir(spark, "flat_models_build_test", tables_dir))
    tables = {name: spark.read.parquet(paths[name]) for name in FLAT_TABLES.values()}
    views = publish_views(flat_models(tables))
    return quality.run_checks(views, DECLARED_CHECKS)


WAREHOUSE = "clinical_warehouse"


def publish_flat_warehouse(spark: SparkSession, tables_dir: str, database: str = WAREHOUSE) -> DataFrame:
    """Load bundle files into six named tables of ``database`` and publish the ten reports there.

    Returns (name, kind, row_count) of all sixteen, read by name. Everything is written before the first name
    changes, so a load that fails leaves earlier tables and reports as they were. Other tables of the database
    stay untouched. Invalid files are listed in the folder ``quarantine`` beside the tables' files.
    """
    home = os.path.join(job_dir(spark, "publish_flat_warehouse", tables_dir), f"{database}.db")
    folder = catalog.new_folder(spark, database, home)
    paths = load_bundles(_bundle_files(spark, tables_dir), folder)
    paths = {name: paths[name] for name in FLAT_TABLES.values()}
    models = flat_models({name: spark.read.parquet(path) for name, path in paths.items()})
    reports_at = {name: os.path.join(folder, name) for name in models}
    run_concurrently([partial(files.write_table, df, reports_at[name]) for name, df in models.items()])
    catalog.point_names(spark, database, paths | reports_at)
    counts = None
    for name in paths | reports_at:
        count = spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count"))
        count = count.select(F.lit(name).alias("name"), F.lit("table" if name in paths else "report").alias("kind"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts


# --- reference SQL (DuckDB, over the tables registered as views) ------------------------------
# DuckDB's JSON functions parse the bundle text independently of Spark's variant reader.

_D = duckdb_text
_KEPT_LIST = ", ".join(f"'{t}'" for t in KEPT_TYPES)

_RESOURCES = """
docs AS (
  SELECT path, json_extract(content, '$.entry[*]') AS entries FROM bundle_files
  WHERE json_valid(content) AND json_type(content, '$.entry') = 'ARRAY'
), entries AS (
  SELECT path, unnest(range(len(entries))) AS entry_index, unnest(entries) AS e FROM docs
), resources AS (
  SELECT path, entry_index, json_extract(e, '$.resource') AS r,
    json_extract_string(e, '$.resource.resourceType') AS rt
  FROM entries WHERE json_type(e, '$.resource') = 'OBJECT'
)"""


def _ref(path: str) -> str:
    return f"replace(coalesce(json_extract_string(r, '{path}'), ''), 'urn:uuid:', '')"


_FLAT = {
    "patients": """SELECT json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.gender') AS gender,
      json_extract_string(r, '$.birthDate') AS "birthDate", json_extract_string(r, '$.address[0].city') AS city,
      json_extract_string(r, '$.address[0].state') AS state FROM resources WHERE rt = 'Patient'""",
    "conditions": f"""SELECT json_extract_string(r, '$.id') AS id, {_ref('$.subject.reference')} AS patient_id,
      json_extract_string(r, '$.code.text') AS code_text, json_extract_string(r, '$.onsetDateTime') AS onset_date
      FROM resources WHERE rt = 'Condition'""",
    "encounters": f"""SELECT json_extract_string(r, '$.id') AS id, {_ref('$.subject.reference')} AS patient_id,
      json_extract_string(r, '$.type[0].text') AS type, json_extract_string(r, '$.period.start') AS start,
      json_extract_string(r, '$.period.end') AS "end" FROM resources WHERE rt = 'Encounter'""",
    "medications": f"""SELECT json_extract_string(r, '$.id') AS id, {_ref('$.subject.reference')} AS patient_id,
      json_extract_string(r, '$.medicationCodeableConcept.text') AS medication,
      json_extract_string(r, '$.authoredOn') AS authored_on FROM resources WHERE rt = 'MedicationRequest'""",
    "immunizations": f"""SELECT json_extract_string(r, '$.id') AS id, {_ref('$.patient.reference')} AS patient_id,
      json_extract_string(r, '$.vaccineCode.text') AS vaccine_text, json_extract_string(r, '$.occurrenceDateTime') AS date
      FROM resources WHERE rt = 'Immunization'""",
    "observations": f"""SELECT json_extract_string(r, '$.id') AS id, {_ref('$.subject.reference')} AS patient_id,
      json_extract_string(r, '$.code.text') AS code_text,
      TRY_CAST(json_extract(r, '$.valueQuantity.value') AS DOUBLE) AS value,
      json_extract_string(r, '$.valueQuantity.unit') AS unit, json_extract_string(r, '$.effectiveDateTime') AS effective_date
      FROM resources WHERE rt = 'Observation'""",
}


def _with_flat(body: str) -> str:
    """``body`` over the resource CTEs and every flat table as a CTE of its name."""
    tables = ",\n".join(f"{name} AS ({sql})" for name, sql in _FLAT.items())
    return f"WITH {_RESOURCES},\n{tables}\n{body}"


READ_BUNDLES_SQL = f"""
WITH {_RESOURCES}
SELECT path, CAST(entry_index AS INTEGER) AS entry_index,
  CASE WHEN json_type(e, '$.resource') = 'OBJECT' THEN json_extract_string(e, '$.resource.resourceType') END AS resource_type,
  CASE WHEN json_type(e, '$.resource') = 'OBJECT' THEN json_extract_string(e, '$.resource.id') END AS resource_id
FROM entries
"""

BUNDLE_QUARANTINE_SQL = "SELECT path, length FROM bundle_files WHERE NOT json_valid(content)"

ROUTE_RESOURCES_SQL = f"""
WITH {_RESOURCES}
SELECT rt AS resource_type, coalesce(rt IN ({_KEPT_LIST}), false) AS kept, CAST(COUNT(*) AS BIGINT) AS resources
FROM resources GROUP BY rt
"""

FLATTEN_PATIENTS_SQL = _with_flat("SELECT * FROM patients")
FLATTEN_CONDITIONS_SQL = _with_flat("SELECT * FROM conditions")
FLATTEN_ENCOUNTERS_SQL = _with_flat("SELECT * FROM encounters")
FLATTEN_MEDICATIONS_SQL = _with_flat("SELECT * FROM medications")
FLATTEN_IMMUNIZATIONS_SQL = _with_flat("SELECT * FROM immunizations")
FLATTEN_OBSERVATIONS_SQL = _with_flat("SELECT * FROM observations")

BUNDLE_LOAD_SQL = _with_flat(
    "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM ("
    + " UNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in _FLAT)
    + ")"
)

_FLAT_REPORTS = {
    "top_diagnoses": """SELECT code_text AS condition, CAST(COUNT(*) AS BIGINT) AS occurrences FROM conditions
      WHERE code_text IS NOT NULL GROUP BY 1 ORDER BY occurrences DESC, condition ASC NULLS LAST LIMIT 10""",
    "top_vaccines": """SELECT vaccine_text AS vaccine_type, CAST(COUNT(*) AS BIGINT) AS total_administered
      FROM immunizations GROUP BY 1 ORDER BY total_administered DESC, vaccine_type ASC NULLS LAST LIMIT 10""",
    "med_requests_by_drug": """SELECT medication AS drug, CAST(COUNT(*) AS BIGINT) AS request_count FROM medications
      WHERE medication IS NOT NULL GROUP BY 1 ORDER BY request_count DESC, drug ASC NULLS LAST LIMIT 10""",
    "repeat_visits": f"""SELECT patient_id, CAST(COUNT(*) AS BIGINT) AS num_visits, MIN(w) AS first_visit,
      MAX(w) AS last_visit FROM (SELECT patient_id, {_D.wall('start')} AS w FROM encounters)
      WHERE w IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1""",
    "encounter_volume_by_day": f"""SELECT dayname(w) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS encounters
      FROM (SELECT {_D.wall('start')} AS w FROM encounters) WHERE w IS NOT NULL
      GROUP BY dayname(w), dayofweek(w) ORDER BY dayofweek(w)""",
    "average_los_per_encounter": f"""SELECT encounter_type, CAST(COUNT(*) AS BIGINT) AS encounter_count,
      {_D.rounded_mean('SUM(h)', 'COUNT(*)')} AS avg_los_hours
      FROM (SELECT type AS encounter_type, datediff('hour', {_D.wall('start')}, {_D.wall('"end"')}) AS h FROM encounters)
      WHERE h IS NOT NULL GROUP BY 1 ORDER BY avg_los_hours DESC, encounter_type NULLS LAST""",
    "average_blood_pressure": f"""SELECT CAST(date_trunc('month', {_D.wall('effective_date')}) AS DATE) AS month,
      AVG(value) AS avg_bp FROM observations WHERE code_text = 'Blood Pressure' AND value IS NOT NULL
      GROUP BY 1 ORDER BY month NULLS LAST""",
    "demographics_by_gender_age": f"""SELECT gender, {_D.age_bracket('age', '-')} AS age_bracket,
      CAST(COUNT(*) AS BIGINT) AS patient_count
      FROM (SELECT gender, year({_D.REPORT_DATE}) - year({_D.birth('"birthDate"')}) AS age FROM patients)
      GROUP BY 1, 2 ORDER BY age_bracket, gender NULLS LAST""",
    "patient_comorbidity_by_age": f"""SELECT {_D.age_bracket('age', '-')} AS age_group,
      {_D.condition_bracket('n', '-')} AS condition_bracket, CAST(COUNT(*) AS BIGINT) AS patient_count,
      {_D.rounded_mean('SUM(n)', 'COUNT(*)')} AS avg_num_conditions
      FROM (SELECT c.n, p.age FROM
        (SELECT patient_id, COUNT(DISTINCT code_text) AS n FROM conditions WHERE patient_id IS NOT NULL GROUP BY 1) c
        JOIN (SELECT id, year({_D.REPORT_DATE}) - year({_D.birth('"birthDate"')}) AS age FROM patients) p
        ON c.patient_id = p.id WHERE p.age IS NOT NULL)
      GROUP BY 1, 2 ORDER BY 1, 2""",
}

FLAT_TOP_DIAGNOSES_SQL = _with_flat(_FLAT_REPORTS["top_diagnoses"])
FLAT_TOP_VACCINES_SQL = _with_flat(_FLAT_REPORTS["top_vaccines"])
FLAT_MED_REQUESTS_SQL = _with_flat(_FLAT_REPORTS["med_requests_by_drug"])
FLAT_REPEAT_VISITS_SQL = _with_flat(_FLAT_REPORTS["repeat_visits"])
FLAT_HIGH_UTILIZERS_SQL = FLAT_REPEAT_VISITS_SQL
FLAT_WEEKDAY_VOLUME_SQL = _with_flat(_FLAT_REPORTS["encounter_volume_by_day"])
FLAT_LENGTH_OF_STAY_SQL = _with_flat(_FLAT_REPORTS["average_los_per_encounter"])
FLAT_BLOOD_PRESSURE_SQL = _with_flat(_FLAT_REPORTS["average_blood_pressure"])
FLAT_DEMOGRAPHICS_SQL = _with_flat(_FLAT_REPORTS["demographics_by_gender_age"])
FLAT_COMORBIDITY_SQL = _with_flat(_FLAT_REPORTS["patient_comorbidity_by_age"])

# Units per observation code: counts per (code, unit), the code's total, and the unit's rank.
FLAT_OBSERVATION_UNITS_SQL = _with_flat("""
SELECT code_text, unit, readings, code_readings, unit_rank FROM (
  SELECT code_text, unit, CAST(COUNT(*) AS BIGINT) AS readings,
    CAST(SUM(COUNT(*)) OVER (PARTITION BY code_text) AS BIGINT) AS code_readings,
    CAST(ROW_NUMBER() OVER (PARTITION BY code_text ORDER BY COUNT(*) DESC, unit ASC NULLS LAST) AS INTEGER)
      AS unit_rank
  FROM observations GROUP BY code_text, unit)
ORDER BY code_text ASC NULLS LAST, unit_rank""")


def _not_null(model: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS rule, "
            f"COUNT(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}")


FLAT_MODELS_BUILD_TEST_SQL = (
    f"WITH {_RESOURCES},\n"
    + ",\n".join(f"{name} AS ({sql})" for name, sql in _FLAT.items()) + ",\n"
    + ",\n".join(f"{name} AS ({sql})" for name, sql in _FLAT_REPORTS.items()) + ",\n"
    + "high_utilizers AS (SELECT * FROM repeat_visits),\noutcomes AS (\n"
    + "\nUNION ALL\n".join([
        _not_null("top_diagnoses", "condition"),
        _not_null("top_diagnoses", "occurrences"),
        _not_null("high_utilizers", "patient_id"),
        "SELECT 'high_utilizers', 'patient_id', 'unique', COUNT(*) FROM (SELECT patient_id FROM high_utilizers "
        "WHERE patient_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)",
        _not_null("top_vaccines", "vaccine_type"),
        _not_null("top_vaccines", "total_administered"),
        _not_null("med_requests_by_drug", "drug"),
        "SELECT 'patient_comorbidity_by_age', 'age_group', 'accepted_values', COUNT(DISTINCT age_group) "
        "FROM patient_comorbidity_by_age WHERE age_group NOT IN ('0-17', '18-35', '36-55', '56-75', '76+')",
    ])
    + ")\nSELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM outcomes"
)

PUBLISH_FLAT_WAREHOUSE_SQL = _with_flat(" UNION ALL ".join(
    [f"SELECT '{name}' AS name, 'table' AS kind, COUNT(*) AS row_count FROM {name}" for name in _FLAT]
    + [f"SELECT '{name}', 'report', COUNT(*) FROM ({sql})" for name, sql in {**_FLAT_REPORTS, "high_utilizers": _FLAT_REPORTS["repeat_visits"]}.items()]
))

BUNDLES_TO_BULK_EXPORT_SQL = f"""
WITH {_RESOURCES}, targets AS (
  SELECT path, json_extract_string(e, '$.fullUrl') AS ref,
    arg_min(json_extract_string(e, '$.resource.resourceType') || '/' || json_extract_string(e, '$.resource.id'), entry_index) AS target
  FROM entries WHERE json_type(e, '$.fullUrl') = 'VARCHAR' AND json_type(e, '$.resource.resourceType') = 'VARCHAR' AND json_type(e, '$.resource.id') = 'VARCHAR'
  GROUP BY 1, 2
), lines AS (
  SELECT path, entry_index, rt, json_extract_string(r, '$.id') AS id,
    coalesce(json_extract_string(r, '$.subject.reference'), json_extract_string(r, '$.patient.reference')) AS patient,
    regexp_extract_all(CAST(json(r) AS VARCHAR), '"reference":"([^"]*)"', 1) AS refs
  FROM resources WHERE json_type(r, '$.resourceType') = 'VARCHAR'
), changed AS (
  SELECT path, entry_index, COUNT(*) AS n FROM (SELECT path, entry_index, unnest(refs) AS ref FROM lines) JOIN targets USING (path, ref) WHERE ref <> target GROUP BY 1, 2
)
SELECT l.path, l.entry_index, rt AS resource_type, id AS resource_id, coalesce(t.target, patient) AS patient_reference,
  coalesce(c.n, 0) AS rewritten, len(refs) - coalesce(c.n, 0) AS unresolved
FROM lines l LEFT JOIN targets t ON t.path = l.path AND t.ref = l.patient LEFT JOIN changed c ON c.path = l.path AND c.entry_index = l.entry_index
"""
