"""Current versions: the latest row of each resource, for tables that keep superseded ones and copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions import times


def latest_versions(resources: DataFrame, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """One row per ``id``: ``current`` (the latest row, all columns), ``version``, ``last_updated`` and ``superseded``.

    The highest ``meta.versionId`` is the latest, then the last ``meta.lastUpdated``; a version that
    is no number of up to 18 digits, or an unreadable time, ranks lowest. Of rows still tied the one
    with the smallest ``tie_breaks`` columns stays, NULL last. ``superseded`` counts the id's other
    rows. Rows combine before the shuffle, so an id with very many versions is no burden on one task.
    """
    number = F.col("meta.versionId")
    versions = resources.select(
        "id", F.struct("*").alias("row"),
        F.when(number.rlike(r"^[0-9]{1,18}\z"), number.try_cast("bigint")).alias("version"),
        times.instant(F.col("meta.lastUpdated")).alias("last_updated"),
    )
    newest_first = [-F.col("version"), -F.unix_micros("last_updated"), *[F.col("row").getField(c) for c in tie_breaks]]
    rank = F.struct(*[key for value in newest_first for key in (value.isNull(), value)])
    latest = versions.groupBy("id").agg(
        F.min_by("row", rank).alias("current"),
        F.max(F.struct("version", "last_updated")).alias("newest"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
    )
    return latest.select("id", "current", "newest.version", "newest.last_updated", "superseded")


def current_rows(resources: DataFrame, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """``resources`` without superseded versions and copies, all columns unchanged."""
    return latest_versions(resources, tie_breaks).select("current.*")


def recency(meta: str = "meta") -> Column:
    """What orders the versions of a resource: the version number, then the time; unreadable ones rank lowest."""
    number = F.col(f"{meta}.versionId")
    version = F.when(number.rlike(r"^[0-9]{1,18}\z"), number.try_cast("bigint"))
    updated = F.unix_micros(times.instant(F.col(f"{meta}.lastUpdated")))
    return F.struct(F.coalesce(version, F.lit(-1)).alias("version"), F.coalesce(updated, F.lit(-(1 << 63))).alias("updated"))


def latest_rows(resources: DataFrame) -> DataFrame:
    """``resources`` without superseded versions; all rows tied for latest stay, copies included.

    An id with very many rows is no burden on one task: its latest version is found from partial results,
    and the join that keeps its rows can be split.
    """
    rows = resources.withColumn("recency", recency())
    newest = rows.groupBy(F.col("id").alias("newest_id")).agg(F.max("recency").alias("newest"))
    tied = F.col("id").eqNullSafe(F.col("newest_id")) & (F.col("recency") == F.col("newest"))
    return rows.join(newest, tied).select(*resources.columns)
