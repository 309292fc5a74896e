"""Reading FHIR Bundle documents: one JSON document per file, one resource per entry.

The input is a file listing with the text of each file (``path``, ``length``, ``content``), as
Spark's ``binaryFile`` source or a staged table gives it. Each file is cut into the texts of its
entries, which are exploded with their position and parsed one by one into ``variant`` values, so
a file may be larger than a variant. Parsing and exploding are narrow, so no
shuffle happens until a report groups the resources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.json import accept_repeated_keys, is_exact, object_fields, parse_valid, when_present
from caretrail.sources.files import KEPT, QUARANTINE, write_outcomes

RESOURCE_HEAD = "struct<resourceType: string, id: string>"
# The columns Spark's binaryFile source gives each file.
BINARY_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"


def parsed_bundles(bundle_files: DataFrame) -> DataFrame:
    """(path, length, valid, entries): whether the file is valid JSON, and the text of each entry."""
    accept_repeated_keys(bundle_files.sparkSession)
    content = F.col("content")
    entries = F.from_json(content, "struct<entry: array<string>>")["entry"]
    return bundle_files.select("path", "length", is_exact(content).alias("valid"), entries.alias("entries"))


def parsed_entry(text: Column) -> Column:
    """The variant of an entry's text; NULL unless it is an object, as only objects hold resources."""
    return F.when(text.startswith("{"), parse_valid(text))


def bundle_quarantine(bundle_files: DataFrame) -> DataFrame:
    """(path, length) of files whose content is not exactly one valid JSON value.

    The invalid files are kept by a generator, not a filter, so the parse stays after any
    redistribution of the files instead of being pushed, as a filter would be, in front of it.
    """
    invalid = F.when(~F.col("valid"), F.struct("path", "length"))
    return parsed_bundles(bundle_files).select(when_present(invalid).alias("q")).select("q.path", "q.length")


def bundle_entries(bundle_files: DataFrame) -> DataFrame:
    """(path, entry_index, entry) for each element of ``entry`` of every valid file.

    An invalid file or one without an ``entry`` array has no entries to explode, so it gives no
    rows. No filter is needed, so the optimizer has none to push, with the parse, in front of a
    redistribution of the files; the parse is a column of its own, computed once per file.
    Nothing is de-duplicated.
    """
    docs = parsed_bundles(bundle_files)
    entries = F.when(F.col("valid"), F.col("entries"))
    exploded = docs.select("path", F.posexplode(entries).alias("entry_index", "text"))
    return exploded.select("path", "entry_index", parsed_entry(F.col("text")).alias("entry"))


def bundle_resources(bundle_files: DataFrame) -> DataFrame:
    """(path, entry_index, resource_type, resource) for entries holding a resource object."""
    entries = bundle_entries(bundle_files)
    resource = F.try_variant_get(F.col("entry"), "$.resource", "variant")
    with_head = entries.select("path", "entry_index", resource.alias("resource")).withColumn(
        "head", object_fields(F.col("resource"), RESOURCE_HEAD)
    )
    return with_head.where(F.col("head").isNotNull()).select(
        "path", "entry_index", F.col("head.resourceType").alias("resource_type"), "resource"
    )


def resources_of_type(bundle_files: DataFrame, resource_type: str) -> DataFrame:
    """(path, entry_index, resource) of the resources whose ``resourceType`` is exactly ``resource_type``.

    The type is read by path, a cheap lookup in the parsed value; only an object can carry it.
    """
    entries = bundle_entries(bundle_files)
    kind = F.try_variant_get(F.col("entry"), "$.resource.resourceType", "string")
    resource = F.try_variant_get(F.col("entry"), "$.resource", "variant")
    return entries.where(kind == resource_type).select("path", "entry_index", resource.alias("resource"))


def read_bundles(bundle_files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(entries, quarantine)``, both written under ``folder`` in one reading of the files.

    Entries are (path, entry_index, resource_type, resource_id), one per element of ``entry`` of every valid
    file; type and id are NULL when the entry holds no resource object or the resource lacks them.
    The quarantine lists (path, length) of the invalid files.
    """
    docs = parsed_bundles(bundle_files)
    texts = docs.select("path", "length", "valid", F.posexplode_outer(F.when(F.col("valid"), F.col("entries"))).alias("entry_index", "text"))
    entries = texts.select("path", "length", "valid", "entry_index", parsed_entry(F.col("text")).alias("entry"))
    head = object_fields(F.try_variant_get(F.col("entry"), "$.resource", "variant"), RESOURCE_HEAD)
    outcome = F.when(~F.col("valid"), F.lit(QUARANTINE)).when(F.col("entry_index").isNotNull(), F.lit(KEPT))
    rows = entries.select(
        outcome.alias("outcome"), "path", "length", "entry_index",
        head.getField("resourceType").alias("resource_type"), head.getField("id").alias("resource_id"),
    ).where("outcome is not null")
    kept, set_aside = write_outcomes(rows, folder)
    return kept.select("path", "entry_index", "resource_type", "resource_id"), set_aside.select("path", "length")


def _listing(files: DataFrame) -> DataFrame:
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length",
        F.col("content").cast("string").alias("content"),  # bytes that aren't UTF-8 stay, and make the file invalid
    )


def read_bundle_dir(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """A file listing (path, modification_time, length, content) of the bundle files in ``folder``.

    Each file is one row; a file must fit in one task, so large inputs are better staged once.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return _listing(reader.load(folder))


def read_bundle_stream(spark: SparkSession, folder: str, glob: str = "*.json",
                       files_per_trigger: int | None = None) -> DataFrame:
    """The same listing as a stream of bundle files arriving in ``folder``, for continuous ingestion."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_DDL).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _listing(reader.load(folder))
