"""Registering resource tables in the session catalog under qualified names."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _create_database(spark: SparkSession, database: str, location: str | None) -> None:
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}{at}")


def new_folder(spark: SparkSession, database: str, location: str | None = None) -> str:
    """A new folder for files of ``database``, which is created if absent, at ``location`` if one is given."""
    _create_database(spark, database, location)
    return os.path.join(spark.catalog.getDatabase(database).locationUri, "versions", uuid.uuid4().hex)


def point_names(spark: SparkSession, database: str, tables: dict[str, str]) -> None:
    """Let each name in ``database`` mean the Parquet table at the given path, whatever it meant before.

    A name that already stands for a table of this kind with the same columns is moved in one step and is
    readable throughout; earlier files stay.
    """
    for name, path in tables.items():
        qualified = f"{_quoted(database)}.{_quoted(name)}"
        if spark.catalog.tableExists(qualified):
            known = spark.catalog.getTable(qualified).tableType
            if known == "EXTERNAL" and spark.table(qualified).schema == spark.read.parquet(path).schema:
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                spark.catalog.refreshTable(qualified)
                continue
            spark.sql(f"DROP {'VIEW' if known == 'VIEW' else 'TABLE'} {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")


def register_sources(spark: SparkSession, database: str, tables: dict[str, str],
                     database_location: str | None = None) -> DataFrame:
    """Create ``database`` if absent and register each Parquet location as ``database.name``.

    Tables are external: registering again replaces only the catalog entry and never copies or
    deletes data. Returns (table_name, row_count) read through the qualified names.
    """
    _create_database(spark, database, database_location)
    counts = None
    for name, path in tables.items():
        qualified = f"{_quoted(database)}.{_quoted(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        count = spark.table(qualified).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        count = count.select(F.lit(name).alias("table_name"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts
