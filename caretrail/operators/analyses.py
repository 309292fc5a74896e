"""Analyses built on the nested reports: pivots, a histogram, means and peaks.

Each takes a report DataFrame and stays distributed; none collects patient-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions import ages
from caretrail.session import checkpointed, cores

# Pivot columns of the comorbidity matrix and the en-dash brackets they hold.
COMORBIDITY_COLUMNS = {
    "b_0_2": "0–2",
    "b_3_5": "3–5",
    "b_6_8": "6–8",
    "b_9_plus": "9+",
}
# Pivot columns of the demographics matrix and the gender each holds (None is a missing gender).
GENDER_COLUMNS = {
    "female": "female",
    "male": "male",
    "other": "other",
    "unknown": "unknown",
    "no_gender": None,
}


def comorbidity_matrix(comorbidity: DataFrame) -> DataFrame:
    """One row per age group, one column per diagnosis bracket of mean diagnoses; empty cells are 0."""
    assert list(COMORBIDITY_COLUMNS.values()) == ages.bracket_labels(ages.CONDITION_BRACKET_STARTS, ages.EN_DASH)
    cells = [
        F.coalesce(
            F.max(F.when(F.col("condition_bracket") == label, F.col("avg_num_conditions"))), F.lit(0.0)
        ).alias(name)
        for name, label in COMORBIDITY_COLUMNS.items()
    ]
    return comorbidity.groupBy("age_group").agg(*cells).orderBy("age_group")


def demographics_matrix(demographics: DataFrame) -> DataFrame:
    """One row per age bracket, one column per gender of patient counts; empty cells stay NULL."""
    cells = []
    for name, gender in GENDER_COLUMNS.items():
        match = F.col("gender").isNull() if gender is None else F.col("gender") == gender
        cells.append(F.max(F.when(match, F.col("patient_count"))).alias(name))
    return demographics.groupBy("age_bracket").agg(*cells).orderBy("age_bracket")


def top_utilizers(high_utilizers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cohort members with most observations; ties go to the smaller id."""
    return high_utilizers.orderBy(F.desc("obs_count"), F.asc("patient_id")).limit(k)


def diagnosis_labels(df: DataFrame, column: str = "concept") -> DataFrame:
    """Distinct serialised concepts with a short label: the first ``display=`` value, else the whole text.

    The label runs from after the first ``display=`` to the first ',', '}' or ']'; when nothing
    follows, or there is no ``display=``, it is the whole text.
    """
    text = F.col(column)
    display = F.regexp_extract(text, r"display=([^,}\]]*)", 1)
    label = F.when(text.contains("display=") & (display != ""), display).otherwise(text)
    return df.where(text.isNotNull()).select(text.alias("concept")).distinct().select(
        "concept", label.alias("label")
    )


def visit_histogram(spark: SparkSession, repeat_visits: DataFrame) -> DataFrame:
    """Patients per visit count, one row for every count from 2 to the largest, empty bins as 0.

    The bins come from ``spark.range``, so a very large maximum is spread over many tasks
    instead of one exploded array. The counts per visit number (one row per distinct number) are
    computed once and checkpointed; the maximum, the only value brought to the driver, is read
    from them, so the visits are grouped a single time.
    """
    counts = checkpointed(repeat_visits.groupBy("num_visits").agg(F.count(F.lit(1)).alias("patient_count")))
    largest = counts.agg(F.max("num_visits")).first()[0]
    if largest is None or largest < 2:
        return counts.where(F.lit(False)).select(
            F.col("num_visits").cast("long").alias("num_visits"), F.col("patient_count").cast("long")
        )
    # About ten million bins per partition, and never fewer partitions than cores.
    partitions = max(cores(spark), -(-(int(largest) - 1) // 10_000_000))
    bins = spark.range(2, int(largest) + 1, numPartitions=partitions).select(F.col("id").alias("num_visits"))
    # The counts have one row per distinct visit number. Distinct numbers k need at least
    # k(k+1)/2 encounters, so there are at most sqrt(2 x encounters) of them: about 1.4 million
    # rows for a trillion encounters. Broadcasting them leaves the bins, the large side, unshuffled.
    return (
        bins.join(F.broadcast(counts), "num_visits", "left")
        .select("num_visits", F.coalesce("patient_count", F.lit(0)).cast("long").alias("patient_count"))
        .orderBy("num_visits")
    )


def mean_repeat_visits(repeat_visits: DataFrame) -> DataFrame:
    """Mean visits among repeat visitors; NULL when there are none."""
    return repeat_visits.agg(F.avg("num_visits").cast("double").alias("mean_visits"))


def peak_blood_pressure(monthly: DataFrame) -> DataFrame:
    """The month with the highest mean; the earliest month wins a tie, an undated month loses it."""
    return monthly.orderBy(F.desc("avg_bp"), F.asc_nulls_last("month")).limit(1)
