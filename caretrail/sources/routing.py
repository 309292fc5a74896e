"""Routing parsed resources by exact ``resourceType`` and typing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.json import object_fields
from caretrail.schemas import KEPT_TYPES


def route_counts(resources: DataFrame) -> DataFrame:
    """(resource_type, kept, resources): resources per type as written, NULL type included.

    ``kept`` is true exactly for the six types the library loads (case-sensitive, untrimmed).
    """
    counts = resources.groupBy("resource_type").agg(F.count(F.lit(1)).alias("resources"))
    kept = F.coalesce(F.col("resource_type").isin(KEPT_TYPES), F.lit(False))
    return counts.select("resource_type", kept.alias("kept"), "resources")


def typed_resources(resources: DataFrame, resource_type: str, ddl: str, keep_resource: bool = False) -> DataFrame:
    """Resources of one exact type cast to the struct ``ddl``, one column per top-level field.

    Fields absent from a resource are NULL; a field of an unexpected kind is NULL on its own.
    With ``keep_resource`` the whole resource stays alongside as a ``variant`` column, so fields
    outside ``ddl`` are not lost.
    """
    chosen = resources.where(F.col("resource_type") == resource_type)
    kept = ["resource"] if keep_resource else []
    return chosen.select(object_fields(F.col("resource"), ddl).alias("r"), *kept).select("r.*", *kept)
