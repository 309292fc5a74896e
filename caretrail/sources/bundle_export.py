"""Patient bundles as a bulk export: one line for each resource, with references by type and id.

Within a bundle, resources refer to each other by the ``fullUrl`` of an entry, which means nothing outside the file.
An export refers to ``<resourceType>/<id>`` instead. References are found in the text of a resource, at any depth.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.json import object_fields
from caretrail.session import run_concurrently, staged
from caretrail.sources.bundles import RESOURCE_HEAD, parsed_bundles, parsed_entry
from caretrail.sources.files import write_table

# A string member named "reference" in compact JSON. Within a string every quote follows a backslash, so only keys match.
_REFERENCE = r'(?<=[{,])"reference":"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def _string_text(entry: Column, path: str) -> Column:
    """What stands between the quotes of a JSON string, still escaped; NULL for other values."""
    written = F.to_json(F.try_variant_get(entry, path, "variant"))
    return F.when(written.startswith('"'), F.substr(written, F.lit(2), F.length(written) - 2))


def _entries(bundle_files: DataFrame) -> DataFrame:
    """Every entry with a typed resource, its text and how others may refer to it; invalid files have no ``entry_index``."""
    docs = parsed_bundles(bundle_files)
    texts = docs.select("path", "length", "valid", F.posexplode_outer(F.when(F.col("valid"), F.col("entries"))).alias("entry_index", "text"))
    parsed = texts.select("path", "length", "valid", "entry_index", parsed_entry(F.col("text")).alias("entry"))
    entry = F.col("entry")
    resource = F.try_variant_get(entry, "$.resource", "variant")
    head = object_fields(resource, RESOURCE_HEAD)
    kind, name = _string_text(entry, "$.resource.resourceType"), _string_text(entry, "$.resource.id")
    return parsed.select(
        "path", "length", "valid", "entry_index", head["resourceType"].alias("resource_type"), head["id"].alias("resource_id"),
        F.when(kind.isNotNull(), F.to_json(resource)).alias("line"), _string_text(entry, "$.fullUrl").alias("url"), F.concat(kind, F.lit("/"), name).alias("target"),
    )


def with_export_references(entries: DataFrame) -> DataFrame:
    """``entries(path, entry_index, line, url, target, ...)`` with their references rewritten, and how many were and were not.

    A reference that equals the ``url`` of an entry of the same file becomes that entry's ``target``, the first one's if
    several share it. The resources of a file are spread over tasks, and those that all refer to one patient too.
    """
    targets = entries.where("url is not null and target is not null").groupBy("path", F.col("url").alias("reference")).agg(F.min_by("target", "entry_index").alias("target"))
    references = F.regexp_extract_all("line", F.lit(_REFERENCE), 1)
    used = entries.select("path", "entry_index", F.explode(F.array_distinct(references)).alias("reference"))
    known = used.join(targets, ["path", "reference"]).where("target <> reference").groupBy("path", "entry_index").agg(
        F.map_from_entries(F.collect_list(F.struct("reference", "target"))).alias("known")
    )
    rows = entries.join(known, ["path", "entry_index"], "left").withColumn("references", references)
    written = lambda r: F.concat(F.lit('"reference":"'), F.coalesce(F.try_element_at(F.col("known"), r), r), F.lit('"'))
    line = F.array_join(F.zip_with(F.split("line", _REFERENCE, -1), F.transform("references", written), lambda text, r: F.concat(text, F.coalesce(r, F.lit("")))), "")
    rewritten = F.size(F.filter("references", lambda r: F.coalesce(F.map_contains_key(F.col("known"), r), F.lit(False)))).cast("bigint")
    return rows.withColumns({"line": line, "rewritten": rewritten, "unresolved": F.size("references") - rewritten}).drop("references", "known")


def export_bundles(bundle_files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write bundle files as a bulk export; returns ``(lines, quarantine)``, both read back.

    The export stands in ``folder/export``, with a folder of text files for each resource type, and replaces an earlier
    one. ``lines`` has (path, entry_index, resource_type, resource_id, patient_reference, rewritten, unresolved) for
    each line; the quarantine lists (path, length) of files that are not valid JSON. Nothing is de-duplicated.
    """
    spark = bundle_files.sparkSession
    lines_at, quarantine_at = os.path.join(folder, "lines"), os.path.join(folder, "quarantine")
    with staged(_entries(bundle_files), folder) as entries, staged(with_export_references(entries.where("line is not null")), folder) as lines:
        patient = F.coalesce(F.get_json_object("line", "$.subject.reference"), F.get_json_object("line", "$.patient.reference"))
        listed = lines.select("path", "entry_index", "resource_type", "resource_id", patient.alias("patient_reference"), "rewritten", "unresolved")
        run_concurrently([
            lambda: lines.select("resource_type", F.col("line").alias("value")).write.mode("overwrite").partitionBy("resource_type").text(os.path.join(folder, "export")),
            lambda: write_table(listed, lines_at),
            lambda: write_table(entries.where("not valid").select("path", "length"), quarantine_at),
        ])
    return spark.read.parquet(lines_at), spark.read.parquet(quarantine_at)
