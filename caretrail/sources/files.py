"""Writing tables and report files, and reading report files back.

Report CSVs are UTF-8 with one header row. Fields holding a comma, a quote or a line break are
quoted with doubled inner quotes, outer spaces are kept, and NULL is an empty unquoted field
while the empty string is ``""``: reading a file back with the report's schema returns exactly
the rows written.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from caretrail.session import read_parquet_or_empty, run_concurrently

#: Outcomes of reading raw input.
KEPT, QUARANTINE = "kept", "quarantine"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The default keeps milliseconds only.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what an earlier run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_outcomes(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once, parted by their ``outcome``; returns those kept and those set aside, read back."""
    write_table(rows, folder, ["outcome"])
    schema = StructType([f for f in rows.schema.fields if f.name != "outcome"])
    kept, set_aside = (read_parquet_or_empty(rows.sparkSession, os.path.join(folder, f"outcome={name}"), schema) for name in (KEPT, QUARANTINE))
    return kept, set_aside


def write_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as a CSV folder, replacing an earlier one.

    ``single_file`` coalesces to one file; use it only for reports of bounded size (top-k,
    weekdays, brackets), never for per-patient cohorts.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# What a quoted empty field ("") is read as before it is turned back into ''. The CSV reader
# would otherwise make it NULL, like an empty unquoted field.
QUOTED_EMPTY = "\u0000"


def load_seed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored report CSV read with its declared schema, skipping the header row.

    An empty unquoted field is NULL and a quoted empty field ``""`` is the empty string.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = (
        spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", QUOTED_EMPTY)
        .schema(declared).csv(path)
    )
    columns = [
        F.when(F.col(f.name) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in declared.fields
    ]
    return raw.select(*columns)


def write_reports_csv(reports: dict[str, DataFrame], folder: str, bounded: set[str] | None = None) -> dict[str, str]:
    """Write each report to ``folder/<name>``; returns the folder of each."""
    bounded = bounded or set()
    paths = {name: os.path.join(folder, name) for name in reports}
    run_concurrently([
        partial(write_report_csv, df, paths[name], name in bounded) for name, df in reports.items()
    ])
    return paths
