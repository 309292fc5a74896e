"""Jobs over a bulk export: parsing lines, loading nested tables, profiling and round trips.

The input is the ``export_lines`` table (path, line_number, value). Loading parses each line
once into a staged table clustered by route (one of the six kept types, or the quarantine),
then writes each nested table from its own route. A nested table holds the declared fields
as typed columns and the whole resource as a ``variant`` column, so no field is lost.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.json import when_present
from caretrail.operators import flatten as flat_ops
from caretrail.operators import reports
from caretrail.plans.flat import output_path, table_counts
from caretrail.plans import duckdb_text
from caretrail.plans import nested as nested_sql
from caretrail.plans.nested import REPORT_DATE, export_report_set, report_set
from caretrail.schemas import KEPT_TYPES, RESOURCE_TABLES, nested_struct_ddl
from caretrail.session import job_dir, read_table, run_concurrently, spread, staged
from caretrail.sources import catalog, export, files, inferred, routing
from caretrail.sources.files import QUARANTINE


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "export_lines"))


def load_export(lines: DataFrame, folder: str, batch_id: int | None = None) -> dict[str, str]:
    """Load export lines into the six nested tables under ``folder``, replacing an earlier load.

    Returns the path of each nested table (keyed by its ``fhir_*`` name) and of the quarantine.
    With ``batch_id`` every output is the partition of that micro-batch.
    """
    parsed = export.parsed_lines(lines)
    route = F.when(F.col("reason").isNotNull(), F.lit(QUARANTINE)).when(
        F.col("resource_type").isin(KEPT_TYPES), F.col("resource_type")
    )
    # Lines of other types are dropped by a generator rather than a filter, so the optimizer
    # does not copy the parse into a filter below it: each line is parsed once.
    routed = F.when(route.isNotNull(), F.struct(route.alias("route"), "reason", "resource"))
    rows = parsed.select("path", "line_number", when_present(routed).alias("s")).select(
        "s.route", "path", "line_number", "s.reason", "s.resource"
    )
    with staged(rows.sortWithinPartitions("route"), folder) as stage:
        return _write_nested_tables(stage, folder, batch_id)


def _write_nested_tables(stage: DataFrame, folder: str, batch_id: int | None) -> dict[str, str]:
    outputs = {}
    for resource_type in KEPT_TYPES:
        resources = stage.where(F.col("route") == resource_type).select(
            F.col("route").alias("resource_type"), "resource"
        )
        outputs[RESOURCE_TABLES[resource_type]] = routing.typed_resources(
            resources, resource_type, nested_struct_ddl(resource_type), keep_resource=True
        )
    outputs[QUARANTINE] = stage.where(F.col("route") == QUARANTINE).select("path", "line_number", "reason")
    paths = {name: output_path(folder, name, batch_id) for name in outputs}
    run_concurrently([partial(files.write_table, df, paths[name]) for name, df in outputs.items()])
    return paths


def read_bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable export line with its resource type and id; the others are listed beside them."""
    return export.read_bulk_export(_lines(spark, tables_dir), job_dir(spark, "read_bulk_export", tables_dir))[0]


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that do not hold one JSON object, with the reason."""
    return export.export_quarantine(_lines(spark, tables_dir))


def export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load export lines into the six nested tables; (resource_type, row_count) of each."""
    paths = load_export(_lines(spark, tables_dir), job_dir(spark, "export_load", tables_dir))
    by_type = {t: paths[RESOURCE_TABLES[t]] for t in KEPT_TYPES}
    return table_counts(spark, by_type, KEPT_TYPES, "resource_type")


#: Name of the table of unreadable lines; resource types have no underscore, so it is never one of theirs.
UNREADABLE_LINES = "unreadable_lines"


def catalog_export(lines: DataFrame, database: str, home: str) -> DataFrame:
    """Turn export lines into typed tables of ``database``, one for each resource type found, columns inferred.

    Returns (table_name, column_name, kind, filled, row_count) for every column that holds a value. A type is a
    string of the letters A to Z, and types that differ only in case share a table; other resources get none. Lines
    that hold no JSON object go to the table ``unreadable_lines``. All tables are written before the first name changes;
    a rerun replaces them. ``home`` is where the database is made if it is absent.
    """
    spark = lines.sparkSession
    folder = catalog.new_folder(spark, database, home)
    rows = export.parsed_lines(lines).select("path", "line_number", "reason", inferred.table_name(F.col("resource_type")).alias("table"), "resource")
    with staged(rows.sortWithinPartitions("table"), folder) as stage:
        columns: dict[str, list[inferred.InferredColumn]] = {}
        for column in inferred.infer_columns(stage.where("table is not null")):
            columns.setdefault(column.table, []).append(column)
        tables = {name: inferred.inferred_table(stage.where(F.col("table") == name), held) for name, held in columns.items()}
        tables[UNREADABLE_LINES] = stage.where("reason is not null").select("path", "line_number", "reason")
        paths = {name: os.path.join(folder, name) for name in tables}
        run_concurrently([partial(files.write_table, df, paths[name]) for name, df in tables.items()])
    catalog.point_names(spark, database, paths)
    profile = [(c.table, c.key, c.kind, c.filled) for held in columns.values() for c in held]
    found = spark.createDataFrame(profile, "table_name string, column_name string, kind string, filled bigint")
    counts = spark.createDataFrame([], "table_name string, row_count bigint")
    for name in columns:
        counts = counts.unionByName(spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(name)))
    return found.join(counts, "table_name").select("table_name", "column_name", "kind", "filled", "row_count")


def catalog_export_tables(spark: SparkSession, tables_dir: str, database: str = "clinical_export") -> DataFrame:
    """Typed tables of all exported resource types in ``database``, with the columns found in them."""
    home = os.path.join(job_dir(spark, "catalog_export_tables", tables_dir), f"{database}.db")
    return catalog_export(_lines(spark, tables_dir), database, home)


def discover_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields of exported resources per type, with their JSON kinds and frequency."""
    return export.discover_schema(export.export_resources(_lines(spark, tables_dir)))


def merged_resource_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged nested schema per exported resource type."""
    return export.merged_resource_schema(export.export_resources(_lines(spark, tables_dir)))


def export_flat_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat comorbidity report over nested export tables, stripping the 'Patient/' prefix."""
    conditions = flat_ops.flatten_conditions(read_table(spark, tables_dir, "fhir_condition"), prefix="Patient/")
    patients = flat_ops.flatten_patients(read_table(spark, tables_dir, "fhir_patient"))
    return reports.flat_comorbidity(conditions, patients, REPORT_DATE)


def export_to_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines to nested tables to the ten nested reports as CSV; rows per report."""
    folder = job_dir(spark, "export_to_reports_csv", tables_dir)
    paths = load_export(_lines(spark, tables_dir), os.path.join(folder, "tables"))
    tables = {name: spark.read.parquet(paths[name]) for name in RESOURCE_TABLES.values()}
    return export_report_set(spark, report_set(tables, REPORT_DATE), os.path.join(folder, "reports"))


def dump_resources(tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write every row of the nested tables as one JSON object per line, a folder per type.

    NULL fields are left out; values survive, while key order and number formatting may change. Tables that keep
    whole resources in a variant column ``resource`` are dumped from it, so their lines are those that were loaded.
    Returns how many rows of each type were written, counted on the way.
    """
    dumped, counted = None, {}
    for resource_type, table in RESOURCE_TABLES.items():
        df = tables[table]
        whole = dict(df.dtypes).get("resource") == "variant"
        row = F.to_json("resource" if whole else F.struct(*[F.col(c) for c in df.columns]))
        counted[resource_type] = Observation(f"dump {table}")
        part = df.select(F.lit(resource_type).alias("resource_type"), row.alias("value")).observe(counted[resource_type], F.count("*").alias("written"))
        dumped = part if dumped is None else dumped.unionByName(part)
    dumped.write.mode("overwrite").partitionBy("resource_type").text(folder)
    return {resource_type: seen.get["written"] for resource_type, seen in counted.items()}


def export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump the nested tables as JSON lines, read them back as an export, count what returns."""
    tables = {name: read_table(spark, tables_dir, name) for name in RESOURCE_TABLES.values()}
    folder = os.path.join(job_dir(spark, "export_roundtrip", tables_dir), "export")
    written = spark.createDataFrame(list(dump_resources(tables, folder).items()), "resource_type string, rows_written bigint")
    lines = export.read_ndjson_dir(spark, folder, line_numbers=False)
    back = export.export_resources(lines).select("resource_type", "resource_id")
    # One pass over the files: rows per (type, id), shuffled on both so one large type is spread
    # over many tasks, then summed per type; a NULL id adds rows but no distinct id.
    per_id = back.groupBy("resource_type", "resource_id").agg(F.count(F.lit(1)).alias("n"))
    read = per_id.groupBy("resource_type").agg(
        F.sum("n").alias("rows_read"), F.count("resource_id").alias("distinct_ids")
    )
    return written.join(read, "resource_type", "left").select(
        "resource_type", "rows_written",
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
    )


# --- reference SQL (DuckDB, over the tables registered as views) ------------------------------

_LINES = """
lines AS (
  SELECT path, line_number,
    CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
  FROM export_lines
), parsed AS (
  SELECT path, line_number, v,
    CASE WHEN regexp_full_match(v, '\\s*') THEN 'blank'
         WHEN NOT (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END) THEN 'invalid' END AS reason
  FROM lines
), resources AS (
  SELECT path, line_number, v, json_extract_string(v, '$.resourceType') AS rt, json_extract_string(v, '$.id') AS id
  FROM parsed WHERE reason IS NULL
)"""

READ_BULK_EXPORT_SQL = f"""
WITH {_LINES}
SELECT path, line_number, rt AS resource_type, id AS resource_id FROM resources
"""

EXPORT_QUARANTINE_SQL = f"""
WITH {_LINES}
SELECT path, line_number, reason FROM parsed WHERE reason IS NOT NULL
"""

EXPORT_LOAD_SQL = f"""
WITH {_LINES}
SELECT t.resource_type, CAST(COUNT(r.rt) AS BIGINT) AS row_count
FROM (VALUES {", ".join(f"('{t}')" for t in KEPT_TYPES)}) AS t(resource_type)
LEFT JOIN resources r ON r.rt = t.resource_type GROUP BY 1
"""

DISCOVER_SCHEMA_SQL = f"""
WITH {_LINES}, fields AS (SELECT rt, v, unnest(json_keys(v)) AS k FROM resources)
SELECT rt AS resource_type, k AS field,
  CASE json_type(v, '$."' || replace(k, '"', '\\"') || '"')
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS data_type,
  CAST(COUNT(*) AS BIGINT) AS n
FROM fields GROUP BY 1, 2, 3
"""

CATALOG_EXPORT_TABLES_SQL = f"""
WITH {_LINES}, named AS (
  SELECT lower(rt) AS t, v, row_number() OVER () AS n FROM resources WHERE json_type(v, '$.resourceType') = 'VARCHAR' AND regexp_full_match(rt, '[A-Za-z]+')
), fields AS (SELECT t, n, v, unnest(json_keys(v)) AS k FROM named), kinds AS (
  SELECT t, n, translate(k, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS c,
    CASE json_type(v, '$."' || replace(k, '"', '\\"') || '"')
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
  FROM fields
)
SELECT t AS table_name, c AS column_name, CASE WHEN MIN(kind) = MAX(kind) THEN MIN(kind) ELSE 'mixed' END AS kind,
  COUNT(DISTINCT n) AS filled, (SELECT COUNT(*) FROM named WHERE named.t = kinds.t) AS row_count
FROM kinds WHERE kind <> 'null' GROUP BY t, c
"""

EXPORT_FLAT_COMORBIDITY_SQL = f"""
WITH c AS (
  SELECT replace(coalesce(subject.reference, ''), 'Patient/', '') AS patient_id, COUNT(DISTINCT code.text) AS n
  FROM fhir_condition GROUP BY 1
), p AS (SELECT id, year({duckdb_text.REPORT_DATE}) - year({duckdb_text.birth('birthDate')}) AS age FROM fhir_patient),
j AS (SELECT c.n, p.age FROM c JOIN p ON c.patient_id = p.id WHERE p.age IS NOT NULL)
SELECT {duckdb_text.age_bracket('age', '-')} AS age_group, {duckdb_text.condition_bracket('n', '-')} AS condition_bracket,
  CAST(COUNT(*) AS BIGINT) AS patient_count, {duckdb_text.rounded_mean('SUM(n)', 'COUNT(*)')} AS avg_num_conditions
FROM j GROUP BY 1, 2 ORDER BY 1, 2
"""

EXPORT_ROUNDTRIP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS resource_type, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(COUNT(*) AS BIGINT) AS rows_read, "
    f"CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_ids FROM {table}"
    for t, table in RESOURCE_TABLES.items()
)

# Nested tables typed from the export lines, holding the fields the ten reports read; as CTEs
# they stand in for the views of the same names.
_CONCEPT = '{"text": "VARCHAR"}'
_REF = '{"reference": "VARCHAR"}'
_TYPED_FROM_LINES = {
    "fhir_patient": "SELECT json_extract_string(v, '$.id') AS id, json_extract_string(v, '$.gender') AS gender, "
                    "json_extract_string(v, '$.birthDate') AS \"birthDate\" FROM resources WHERE rt = 'Patient'",
    "fhir_encounter": f"SELECT json_extract_string(v, '$.id') AS id, from_json(json_extract(v, '$.subject'), '{_REF}') AS subject, "
                      "from_json(json_extract(v, '$.class'), '{\"code\": \"VARCHAR\"}') AS \"class\", "
                      "from_json(json_extract(v, '$.period'), '{\"start\": \"VARCHAR\", \"end\": \"VARCHAR\"}') AS period "
                      "FROM resources WHERE rt = 'Encounter'",
    "fhir_condition": f"SELECT json_extract_string(v, '$.id') AS id, from_json(json_extract(v, '$.subject'), '{_REF}') AS subject, "
                      f"from_json(json_extract(v, '$.code'), '{_CONCEPT}') AS code FROM resources WHERE rt = 'Condition'",
    "fhir_medication_request": f"SELECT json_extract_string(v, '$.id') AS id, "
                               f"from_json(json_extract(v, '$.medicationCodeableConcept'), '{_CONCEPT}') AS \"medicationCodeableConcept\" "
                               "FROM resources WHERE rt = 'MedicationRequest'",
    "fhir_immunization": f"SELECT json_extract_string(v, '$.id') AS id, "
                         f"from_json(json_extract(v, '$.vaccineCode'), '{_CONCEPT}') AS \"vaccineCode\" "
                         "FROM resources WHERE rt = 'Immunization'",
    "fhir_observation": f"SELECT json_extract_string(v, '$.id') AS id, from_json(json_extract(v, '$.subject'), '{_REF}') AS subject, "
                        f"from_json(json_extract(v, '$.code'), '{_CONCEPT}') AS code, "
                        "json_extract_string(v, '$.effectiveDateTime') AS \"effectiveDateTime\", "
                        "from_json(json_extract(v, '$.component'), "
                        "'[{\"code\": {\"text\": \"VARCHAR\"}, \"valueQuantity\": {\"value\": \"DOUBLE\"}}]') AS component "
                        "FROM resources WHERE rt = 'Observation'",
}

# Folder name of each nested report, with its reference SQL.
_REPORT_SQL = {
    "Average_LOS_per_Encounter": nested_sql.LENGTH_OF_STAY_SQL,
    "Avg_BloodPressure_Over_Time": nested_sql.BLOOD_PRESSURE_SQL,
    "Patient_Comorbidity_by_Age": nested_sql.COMORBIDITY_SQL,
    "Demographics_by_Gender_Age": nested_sql.DEMOGRAPHICS_SQL,
    "Encounter_Volume_by_Day": nested_sql.WEEKDAY_VOLUME_SQL,
    "High_Utilizer_Cohort": nested_sql.HIGH_UTILIZERS_SQL,
    "MedRequests_by_Drug": nested_sql.MED_REQUESTS_SQL,
    "Repeat_Visits": nested_sql.REPEAT_VISITS_SQL,
    "Top10_Diagnoses": nested_sql.TOP_DIAGNOSES_SQL,
    "Top10_Vaccines": nested_sql.TOP_VACCINES_SQL,
}


def _report_counts(prefix: str) -> str:
    parts = [f"SELECT '{name}' AS report, CAST((SELECT COUNT(*) FROM ({sql}) q) AS BIGINT) AS row_count"
             for name, sql in _REPORT_SQL.items()]
    return prefix + "\n" + " UNION ALL ".join(parts)


NESTED_REPORTS_EXPORT_SQL = _report_counts("")

EXPORT_TO_REPORTS_CSV_SQL = _report_counts(
    f"WITH {_LINES},\n" + ",\n".join(f"{name} AS ({sql})" for name, sql in _TYPED_FROM_LINES.items())
)

REGISTER_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {table}"
    for table, name in nested_sql.SOURCE_NAMES.items()
)
