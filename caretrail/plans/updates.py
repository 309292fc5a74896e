"""Keeping the nested tables up to date: a first load, then deliveries of what is new or has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caretrail.operators.merging import merge_versions
from caretrail.operators.versions import current_rows
from caretrail.schemas import RESOURCE_TABLES
from caretrail.sources.snapshots import replace_tables, stored_tables


def store_current(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> None:
    """Store the nested tables with one row for each id, its latest version, in place of all that ``store`` held."""
    replace_tables(spark, store, {name: current_rows(df) for name, df in tables.items()})


def merge_delivery(spark: SparkSession, store: str, delivery: dict[str, DataFrame]) -> DataFrame:
    """Merge ``delivery`` into the stored nested tables; all six change together.

    Returns ``(resource_type, stored, inserted, updated, total)``: the ids stored before, those added, those
    whose row was replaced, and the rows stored now. The counts are taken while the tables are written.
    """
    stored, merged, counted = stored_tables(spark, store), {}, {}
    for resource_type, name in RESOURCE_TABLES.items():
        changes = merge_versions(stored[name], delivery[name])
        counted[resource_type] = Observation(f"merge {name}")
        counts = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("kept", "updated", "inserted")]
        merged[name] = changes.observe(counted[resource_type], *counts).select("row.*")
    replace_tables(spark, store, merged)
    rows = []
    for resource_type, seen in counted.items():
        n = seen.get
        before = n["kept"] + n["updated"]
        rows.append((resource_type, before, n["inserted"], n["updated"], before + n["inserted"]))
    return spark.createDataFrame(rows, "resource_type string, stored bigint, inserted bigint, updated bigint, total bigint")
