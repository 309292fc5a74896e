"""Continuous ingestion of bundle files and export lines with Structured Streaming.

Arriving rows are handled in micro-batches by the same loaders as the batch jobs. Each
micro-batch writes its own ``batch_id=N`` partition of every output table, replacing it if the
batch is replayed after a failure, so with the checkpoint the tables receive every input row
exactly once: a stop and restart neither loses nor repeats input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caretrail.plans.export import load_export
from caretrail.plans.flat import load_bundles
from caretrail.session import read_parquet_or_empty


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, optionally only those matching ``file_glob``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, modified, length)`` of the files of a table; their content is not read."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.select("path", F.col("modificationTime").alias("modified"), "length")


def stream_generation(spark: SparkSession, log: str, path: str) -> int:
    """The number of the stream run that the files of the table at ``path`` belong to.

    ``log`` keeps the files that each run was given. While these are all there unchanged, their run goes
    on, and files added are logged with it; otherwise its results no longer hold and a new run begins.
    """
    files = listed_files(spark, path)
    logged = read_parquet_or_empty(spark, log, "path string, modified timestamp, length bigint, generation int")
    generation = logged.agg(F.max("generation")).first()[0] or 0
    known = logged.where(F.col("generation") == generation).drop("generation")
    if not known.join(files, files.columns, "left_anti").isEmpty():
        generation, added = generation + 1, files
    else:
        added = files.join(known, files.columns, "left_anti")
    if not added.isEmpty():
        added.withColumn("generation", F.lit(generation)).write.mode("append").parquet(log)
    return generation


def _run_batches(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_bundles(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the flattened resources of arriving bundle files to the tables under ``folder``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_bundles(batch, folder, batch_id)

    return _run_batches(stream, handle, checkpoint, available_now)


def ingest_export(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the parsed resources of arriving export lines to the nested tables under ``folder``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_export(batch, folder, batch_id)

    return _run_batches(stream, handle, checkpoint, available_now)


def appended_table(spark: SparkSession, folder: str, name: str, schema: StructType | str) -> DataFrame:
    """All micro-batch partitions of an appended table, without the batch column."""
    return read_parquet_or_empty(spark, os.path.join(folder, name), schema).drop("batch_id")


def appended_counts(spark: SparkSession, folder: str, names: dict[str, str], schemas: dict[str, StructType | str],
                    name_column: str) -> DataFrame:
    """(name, row_count) of appended tables; ``names`` maps the reported name to the table folder."""
    counts = None
    for label, table in names.items():
        rows = appended_table(spark, folder, table, schemas[table])
        count = rows.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias(name_column), "row_count"
        )
        counts = count if counts is None else counts.unionByName(count)
    return counts
