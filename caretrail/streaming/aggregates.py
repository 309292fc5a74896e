"""Reports kept up to date as resources stream in.

No watermark is set: rows arriving years late still update their group, as clinical feeds
often deliver them. State therefore holds one row per group for as long as the query runs.

* Small, bounded key spaces (weekdays, months) use *complete* output: every micro-batch
  rewrites the whole result table, which never holds more than a few hundred rows.
* Per-patient results use *update* output: a micro-batch appends only the groups it changed,
  tagged with its batch id, to an upsert log; the current result is the latest row per key.
  Counts only grow, so a row filtered out by a threshold can never come back.

Each micro-batch writes its own ``batch_id=N`` partition (or the single result table), so a
replayed batch overwrites its own output and the result stays exact after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretrail.functions import times
from caretrail.operators.reports import BLOOD_PRESSURE, nested_pressure_values
from caretrail.session import read_parquet_or_empty
from caretrail.sources import files


def _start(df: DataFrame, mode: str, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def maintain_complete(aggregated: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``folder/result`` equal to the full current result of a bounded streaming aggregate."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files.write_table(batch, os.path.join(folder, "result"))

    return _start(aggregated, "complete", handle, checkpoint, available_now)


def maintain_upserts(aggregated: DataFrame, folder: str, checkpoint: str, keep: Column | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append the groups each micro-batch changed to the upsert log ``folder/updates``.

    ``keep`` filters the changed rows before they are logged (a threshold that, once met,
    stays met).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch if keep is None else batch.where(keep)
        files.write_table(changed, os.path.join(folder, "updates", f"batch_id={batch_id}"))

    return _start(aggregated, "update", handle, checkpoint, available_now)


def complete_result(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return read_parquet_or_empty(spark, os.path.join(folder, "result"), schema)


def latest_upserts(spark: SparkSession, folder: str, key: str, schema: str) -> DataFrame:
    """The current result of an upsert log: the row of the latest batch for each key."""
    log = read_parquet_or_empty(spark, os.path.join(folder, "updates"), schema + ", batch_id int")
    values = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("row"))
    return latest.select(key, *[F.col("row").getField(c).alias(c) for c in values])


# --- the streaming reports ----------------------------------------------------------------------


def weekday_counts(encounters: DataFrame) -> DataFrame:
    """Running encounters per weekday number of the wall-clock start."""
    day = times.wall_clock(F.col("period.start")).cast("date")
    return (
        encounters.select(F.dayofweek(day).alias("dow"))
        .where(F.col("dow").isNotNull())
        .groupBy("dow")
        .agg(F.count(F.lit(1)).alias("encounters"))
    )


def weekday_result(counts: DataFrame) -> DataFrame:
    return counts.orderBy("dow").select(times.weekday_name(F.col("dow")).alias("day_of_week"), "encounters")


def observation_counts(observations: DataFrame) -> DataFrame:
    """Running observations per non-NULL subject reference."""
    ref = F.col("subject.reference")
    return observations.where(ref.isNotNull()).groupBy(ref.alias("patient_id")).agg(
        F.count(F.lit(1)).alias("obs_count")
    )


def monthly_pressure_means(observations: DataFrame, code: str = BLOOD_PRESSURE) -> DataFrame:
    """Running mean of blood-pressure component values per wall-clock month."""
    return nested_pressure_values(observations, code).groupBy("month").agg(F.avg("value").alias("avg_bp"))


def visit_spans(encounters: DataFrame) -> DataFrame:
    """Running count, earliest and latest start instant per reference (NULL is a group)."""
    start = times.instant(F.col("period.start"))
    return (
        encounters.select(F.col("subject.reference").alias("patient_id"), start.alias("start"))
        .where(F.col("start").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("num_visits"),
            F.min("start").alias("first_visit"),
            F.max("start").alias("last_visit"),
        )
    )
