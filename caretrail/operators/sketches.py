"""Approximate reports with bounded memory: heavy hitters, quantiles and distinct counts.

* ``approx_top_labels`` uses Spark's ``approx_top_k``, a frequent-items sketch of at most ``capacity``
  counters for each task, whatever the skew.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna), distinct counts its
  HyperLogLog++ ``approx_count_distinct``; both are mergeable partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.operators.reports import nested_stay_hours


def approx_top_labels(df: DataFrame, label: Column, label_name: str, count_name: str, k: int = 10,
                      capacity: int = 10_000) -> DataFrame:
    """About the ``k`` most frequent non-NULL labels with counts within ``4 N / capacity``.

    Any label more frequent than the k-th by twice that bound is returned, and none rarer by as
    much. Memory per task is bounded by ``capacity`` counters, not by the number of labels.
    """
    labels = df.select(label.alias("label")).where(F.col("label").isNotNull())
    top = labels.agg(F.expr(f"approx_top_k(label, {k}, {capacity})").alias("top")).select(F.inline("top"))
    return top.toDF(label_name, count_name).orderBy(F.desc(count_name), F.asc(label_name))


def approx_top_diagnoses(condition: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    return approx_top_labels(condition, F.col("code.text"), "condition", "occurrences", k, capacity)


def approx_length_of_stay_quantiles(encounter: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ``class.code``: exact stay count and approximate median and 90th percentile of whole hours."""
    stays = encounter.select(
        F.col("class.code").alias("encounter_type"), nested_stay_hours(encounter).alias("hours")
    ).where(F.col("hours").isNotNull())
    quantiles = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    per_type = stays.groupBy("encounter_type").agg(
        F.count(F.lit(1)).alias("encounter_count"), quantiles.alias("q")
    )
    return per_type.select(
        "encounter_type",
        "encounter_count",
        F.col("q")[0].cast("double").alias("p50_hours"),
        F.col("q")[1].cast("double").alias("p90_hours"),
    )


def approx_patients_per_diagnosis(condition: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per diagnosis text, an estimate of its distinct patient references."""
    rows = condition.select(
        F.col("code.text").alias("condition"), F.col("subject.reference").alias("patient")
    ).where(F.col("condition").isNotNull() & F.col("patient").isNotNull())
    return rows.groupBy("condition").agg(
        F.approx_count_distinct("patient", relative_sd).cast("double").alias("approx_patients")
    )
