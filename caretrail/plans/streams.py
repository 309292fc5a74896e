"""Streaming jobs: each streams a table through to the end and returns the final state.

The jobs use an available-now trigger, so they process what has arrived and stop; started
again over the same input they resume from their checkpoint and change nothing. Files added since
are read then; when a file read before has been replaced or removed, the job starts afresh. The same
building blocks run continuously with ``available_now=False``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.schemas import FLAT_DDL, FLAT_TABLES, KEPT_TYPES, RESOURCE_TABLES, nested_schema
from caretrail.session import job_dir
from caretrail.streaming import aggregates, ingest


def _stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stream over the files of ``table`` in ``tables_dir``, with the table's own schema.

    A table stored as a folder of part files is streamed from that folder, where new parts
    arrive; a table stored as one file is streamed from ``tables_dir``, filtered to its name.
    """
    file_name = f"{table}.parquet"
    path = os.path.join(tables_dir, file_name)
    schema = spark.read.parquet(path).schema
    first = ingest.listed_files(spark, path).select("path").first()
    if first and first["path"].endswith("/" + file_name):
        return ingest.read_stream(spark, tables_dir, schema, file_glob=file_name)
    return ingest.read_stream(spark, path, schema)


# Layout version of the streams' state and outputs. A change to a stream's aggregation or
# output takes a new version, so a checkpoint written by the old layout is never resumed.
STATE_LAYOUT = "v5"


def _folders(spark: SparkSession, job: str, tables_dir: str, table: str) -> tuple[str, str]:
    """Output and checkpoint folders of a job; new ones when files of ``table`` were replaced or removed."""
    folder = os.path.join(job_dir(spark, job, tables_dir), STATE_LAYOUT)
    run = ingest.stream_generation(spark, os.path.join(folder, "files"), os.path.join(tables_dir, f"{table}.parquet"))
    folder = os.path.join(folder, f"run_{run}")
    return folder, os.path.join(folder, "_checkpoint")


def stream_bundle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bundle files into the six flat tables; (table_name, row_count) once caught up."""
    folder, checkpoint = _folders(spark, "stream_bundle_ingest", tables_dir, "bundle_files")
    stream = _stream(spark, tables_dir, "bundle_files")
    ingest.ingest_bundles(stream, folder, checkpoint).awaitTermination()
    names = {table: table for table in FLAT_TABLES.values()}
    return ingest.appended_counts(spark, folder, names, FLAT_DDL, "table_name")


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream export lines into the six nested tables; (resource_type, row_count) once caught up."""
    folder, checkpoint = _folders(spark, "stream_export_ingest", tables_dir, "export_lines")
    stream = _stream(spark, tables_dir, "export_lines")
    ingest.ingest_export(stream, folder, checkpoint).awaitTermination()
    names = {t: RESOURCE_TABLES[t] for t in KEPT_TYPES}
    schemas = {RESOURCE_TABLES[t]: nested_schema(t) for t in KEPT_TYPES}
    return ingest.appended_counts(spark, folder, names, schemas, "resource_type")


def stream_weekday_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per weekday, maintained as encounters stream in."""
    folder, checkpoint = _folders(spark, "stream_weekday_volume", tables_dir, "fhir_encounter")
    stream = _stream(spark, tables_dir, "fhir_encounter")
    counts = aggregates.weekday_counts(stream)
    aggregates.maintain_complete(counts, folder, checkpoint).awaitTermination()
    return aggregates.weekday_result(aggregates.complete_result(spark, folder, "dow int, encounters bigint"))


def stream_high_utilizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References with more than 50 observations, maintained as observations stream in."""
    folder, checkpoint = _folders(spark, "stream_high_utilizers", tables_dir, "fhir_observation")
    stream = _stream(spark, tables_dir, "fhir_observation")
    counts = aggregates.observation_counts(stream)
    aggregates.maintain_upserts(counts, folder, checkpoint, keep=F.col("obs_count") > 50).awaitTermination()
    latest = aggregates.latest_upserts(spark, folder, "patient_id", "patient_id string, obs_count bigint")
    return latest.orderBy(F.desc("obs_count"), F.asc("patient_id"))


def stream_monthly_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly blood-pressure mean, maintained as observations stream in, late ones included."""
    folder, checkpoint = _folders(spark, "stream_monthly_blood_pressure", tables_dir, "fhir_observation")
    stream = _stream(spark, tables_dir, "fhir_observation")
    means = aggregates.monthly_pressure_means(stream)
    aggregates.maintain_complete(means, folder, checkpoint).awaitTermination()
    result = aggregates.complete_result(spark, folder, "month date, avg_bp double")
    return result.orderBy(F.asc_nulls_last("month"))


def stream_repeat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat visitors with first and last start, maintained as encounters stream in."""
    folder, checkpoint = _folders(spark, "stream_repeat_visits", tables_dir, "fhir_encounter")
    stream = _stream(spark, tables_dir, "fhir_encounter")
    spans = aggregates.visit_spans(stream)
    aggregates.maintain_upserts(spans, folder, checkpoint, keep=F.col("num_visits") > 1).awaitTermination()
    return aggregates.latest_upserts(
        spark, folder, "patient_id",
        "patient_id string, num_visits bigint, first_visit timestamp, last_visit timestamp",
    )
