"""Diagnoses through time: patients newly diagnosed, and patients living with each, month by month.

A patient's conditions of one diagnosis are merged into spans of months that do not overlap, so only the months
where someone starts or stops being counted move between machines, not a row for each patient and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions import times
from caretrail.operators.versions import latest_rows

#: Stands for the month of a condition that has not ended.
NEVER = 1 << 30


def dated_conditions(conditions: DataFrame) -> DataFrame:
    """``(patient_id, condition, onset, abatement)`` from the latest version of each condition.

    Rows without a patient reference, a text or a readable onset are left out. ``abatement`` is NULL where the
    condition never ends: none is given, it is unreadable, or it lies before the onset.
    """
    rows = conditions.select("id", "meta", F.col("subject.reference").alias("patient_id"), F.col("code.text").alias("condition"), "onsetDateTime", "abatementDateTime")
    dated = latest_rows(rows).where("patient_id is not null and condition is not null").select(
        "patient_id", "condition", times.instant(F.col("onsetDateTime")).alias("onset"), times.instant(F.col("abatementDateTime")).alias("end")
    )
    return dated.where("onset is not null").select("patient_id", "condition", "onset", F.when(F.col("end") >= F.col("onset"), F.col("end")).alias("abatement"))


def _month(instant: str) -> Column:
    """Months from the year 0 to the UTC month of an instant."""
    date = times.utc_date(F.col(instant))
    return F.year(date) * 12 + F.month(date) - 1


def diagnosis_prevalence(conditions: DataFrame) -> DataFrame:
    """``(condition, month, new_patients, active_patients)`` for every UTC month from a diagnosis's first onset on.

    ``conditions`` are those of ``dated_conditions``. All diagnoses run to the latest onset of any. A patient is new
    in the month of their first onset, and active in every month from an onset to its abatement, both included.
    """
    months = conditions.select("patient_id", "condition", _month("onset").alias("first"), F.coalesce(_month("abatement"), F.lit(NEVER)).alias("last"))
    # At most one row for each patient, diagnosis and month, however many copies or versions there are.
    spans = months.groupBy("patient_id", "condition", "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy("patient_id", "condition").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.max("last").over(before))
    start = F.greatest("first", F.col("covered") + 1)
    changes = F.array(
        F.struct(F.col("first").alias("number"), F.col("covered").isNull().cast("bigint").alias("new"), F.lit(0).cast("bigint").alias("change")),
        F.struct(start.alias("number"), F.lit(0).cast("bigint").alias("new"), F.lit(1).cast("bigint").alias("change")),
        F.struct((F.col("last") + 1).alias("number"), F.lit(0).cast("bigint").alias("new"), F.lit(-1).cast("bigint").alias("change")),
    )
    longer = F.col("covered").isNull() | (F.col("last") > F.col("covered"))
    counted = spans.where(longer).select("condition", F.inline(changes)).groupBy("condition", "number").agg(F.sum("new").alias("new"), F.sum("change").alias("change"))
    latest = months.agg(F.max("first")).scalar()
    calendar = months.groupBy("condition").agg(F.min("first").alias("first")).select("condition", F.explode(F.sequence("first", latest)).alias("number"))
    so_far = Window.partitionBy("condition").orderBy("number")
    return calendar.join(counted, ["condition", "number"], "left").select(
        "condition",
        F.make_date(F.floor(F.col("number") / 12).cast("int"), (F.col("number") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.coalesce("new", F.lit(0)).alias("new_patients"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("active_patients"),
    )
