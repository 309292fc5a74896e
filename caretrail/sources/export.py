"""Reading a FHIR bulk export: newline-delimited JSON, one resource per line.

Lines come as (path, line_number, value), either from a staged table or read from a folder of
``.ndjson`` files with exact line numbers. A line must hold exactly one JSON object; blank and
invalid lines are set aside with the reason. Parsing is narrow, one line per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretrail.functions.json import (
    accept_repeated_keys, is_blank, json_kind, object_fields, parse_exact, strip_byte_order_mark, when_present,
)
from caretrail.sources.files import KEPT, QUARANTINE, write_outcomes

RESOURCE_HEAD = "struct<resourceType: string, id: string>"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """(path, line_number, reason, resource_type, resource_id, resource) for every line.

    ``reason`` is NULL for a line holding one JSON object, 'blank' for an empty or white-space
    line and 'invalid' for anything else; the other fields are set only when it is NULL. A
    leading byte-order mark is ignored. The parse is its own column, computed once per line in
    a compiled projection; everything after it only reads that column.
    """
    accept_repeated_keys(lines.sparkSession)
    text = strip_byte_order_mark(F.col("value"))
    parsed = lines.select("path", "line_number", text.alias("text"), parse_exact(text).alias("parsed"))
    headed = parsed.select(
        "path", "line_number", "text", "parsed", object_fields(F.col("parsed"), RESOURCE_HEAD).alias("head")
    )
    reason = F.when(is_blank(F.col("text")), "blank").when(F.col("head").isNull(), "invalid")
    return headed.select(
        "path", "line_number", reason.alias("reason"),
        F.when(reason.isNull(), F.col("head.resourceType")).alias("resource_type"),
        F.when(reason.isNull(), F.col("head.id")).alias("resource_id"),
        F.when(reason.isNull(), F.col("parsed")).alias("resource"),
    )


def _rows_where_present(parsed: DataFrame, value) -> DataFrame:
    """Rows of ``parsed`` for which ``value`` is not NULL, without a filter the optimizer could copy."""
    return parsed.select("path", "line_number", when_present(value).alias("o"))


def export_quarantine(lines: DataFrame) -> DataFrame:
    """(path, line_number, reason) of lines that do not hold exactly one JSON object."""
    return _rows_where_present(parsed_lines(lines), F.col("reason")).select(
        "path", "line_number", F.col("o").alias("reason")
    )


def export_resources(lines: DataFrame) -> DataFrame:
    """(path, line_number, resource_type, resource_id, resource) of every readable line, repeats kept."""
    readable = F.when(F.col("reason").isNull(), F.struct("resource_type", "resource_id", "resource"))
    return _rows_where_present(parsed_lines(lines), readable).select("path", "line_number", "o.*")


def read_bulk_export(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(resources, quarantine)``, both written under ``folder`` in one reading of the lines.

    Resources are (path, line_number, resource_type, resource_id) of every readable line; the quarantine
    lists (path, line_number, reason) of the others.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit(KEPT)).otherwise(F.lit(QUARANTINE))
    rows = parsed_lines(lines).select(outcome.alias("outcome"), "path", "line_number", "reason", "resource_type", "resource_id")
    kept, set_aside = write_outcomes(rows, folder)
    return kept.select("path", "line_number", "resource_type", "resource_id"), set_aside.select("path", "line_number", "reason")


def read_ndjson_dir(spark: SparkSession, folder: str, line_numbers: bool = True) -> DataFrame:
    """(path, line_number, value) for every line of the text files under ``folder``.

    Files are split across tasks as usual. A line's number is its position within its split
    plus the lines of the file's earlier splits, found from a per-split count: one small row
    per split, never a sort of the lines themselves. Readers that only count can skip the
    numbering (``line_numbers=False`` leaves the column NULL) and its second pass over the files.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    if not line_numbers:
        return raw.select(
            F.col("_metadata.file_path").alias("path"), F.lit(None).cast("long").alias("line_number"), "value"
        )
    rows = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    splits = rows.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return rows.join(splits, ["path", "block"]).select(
        "path",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).cast("long").alias("line_number"),
        "value",
    )


def read_ndjson_stream(spark: SparkSession, folder: str, glob: str = "*.ndjson",
                       files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (path, line_number, value) for newline-delimited files arriving in ``folder``.

    Each arriving file is read whole and split into its lines with their positions, so line
    numbers are exact; a single file must fit in one task.
    """
    reader = spark.readStream.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.text(folder, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"(\r?\n|\r)$", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r?\n|\r"))
    return files.select(
        F.col("_metadata.file_path").alias("path"), F.posexplode(lines).alias("position", "value")
    ).select("path", (F.col("position") + 1).cast("long").alias("line_number"), "value")


def discover_schema(resources: DataFrame) -> DataFrame:
    """(resource_type, field, data_type, n): per type, each top-level member and its JSON kind.

    ``n`` counts the resources holding that member with a value of that kind.
    """
    members = F.try_variant_get(F.col("resource"), "$", "map<string, variant>")
    fields = resources.select("resource_type", F.explode(members).alias("field", "value"))
    return fields.groupBy("resource_type", "field", json_kind(F.col("value")).alias("data_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def merged_resource_schema(resources: DataFrame) -> DataFrame:
    """(resource_type, resources, schema): one merged schema per type, as a crawler registers it.

    ``schema_of_variant_agg`` merges the schemas of all resources of a type in one partial
    aggregation. Its objects are written as Spark structs, and a member only ever seen as JSON
    null becomes a string, so the schema is a type string a table can be declared or cast with.
    """
    merged = F.schema_of_variant_agg(F.col("resource"))
    declared = F.regexp_replace(F.regexp_replace(merged, "OBJECT<", "STRUCT<"), r"\bVOID\b", "STRING")
    return resources.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("resources"), declared.alias("schema")
    )
