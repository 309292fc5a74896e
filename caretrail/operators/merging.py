"""Merging a delivery of new and changed resources into a table that holds each resource once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.operators.membership import part_by_keys
from caretrail.operators.versions import recency


def merge_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``(row, change)`` for each ``id`` of either side: its row, and 'inserted', 'updated' or 'kept'.

    ``stored`` holds one row for each id; ``delivered`` may hold several versions and copies, of which the latest
    counts. It replaces a stored row only if it is strictly later, so a delivery merged twice changes nothing
    the second time. Columns that one side lacks are NULL there. Delivered rows are shuffled once, and of the stored
    rows only those whose id may have been delivered.
    """
    left = stored.unionByName(delivered.limit(0), allowMissingColumns=True)
    right = stored.limit(0).unionByName(delivered, allowMissingColumns=True)
    ours, theirs = (side.select("id", F.struct("*").alias("row"), recency().alias("rank"), F.lit(old).alias("old")) for side, old in ((left, True), (right, False)))
    met, others = part_by_keys(ours, "id", delivered.select("id"))
    # Of rows equally late the stored one stays.
    latest = met.unionByName(theirs).groupBy("id").agg(F.max_by(F.struct("row", "old"), F.struct("rank", "old")).alias("latest"), F.bool_or("old").alias("known"))
    change = F.when(~F.col("known"), "inserted").when(F.col("latest.old"), "kept").otherwise("updated")
    return latest.select("latest.row", change.alias("change")).unionByName(others.select("row", F.lit("kept").alias("change")))
