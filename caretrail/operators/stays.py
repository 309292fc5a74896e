"""Inpatient stays: how often patients come back soon after a discharge, and how many are in hospital each day.

Neither report compares a patient's stays with each other or makes a row for each day of a stay. Both cut time
into blocks and keep a small summary for each patient and block, which combines before the shuffle, so
a patient who holds a large share of all stays is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions import times
from caretrail.operators.versions import latest_rows

#: Days in a block of the census: one bit each of a 64-bit number.
BLOCK_DAYS = 32


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """``(patient_id, start, end)`` of every distinct inpatient stay, from the latest version of each encounter.

    Class code ``IMP`` marks a stay. One without a patient reference, a readable start or a readable end, or
    one that ends before it starts, is left out.
    """
    rows = encounters.select("id", "meta", F.col("class.code").alias("code"), F.col("subject.reference").alias("patient_id"), "period")
    stays = latest_rows(rows).where("code = 'IMP' and patient_id is not null").select(
        "patient_id", times.instant(F.col("period.start")).alias("start"), times.instant(F.col("period.end")).alias("end")
    )
    return stays.where("end >= start").distinct()


def readmission_rate(stays: DataFrame, hours: int = 720) -> DataFrame:
    """``(month, discharges, readmitted, readmission_rate)`` for each UTC month in which stays end.

    A stay is readmitted if another stay of the patient starts after its end, by ``hours`` at most. With
    time cut into blocks of that length, such a start lies in the block of the end, where it is enough to
    know the last start, or in the next block, where it is enough to know the first.
    """
    width = hours * times.MICROS_PER_HOUR
    micros = stays.select("patient_id", F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end"), F.trunc(times.utc_date(F.col("end")), "month").alias("month"))
    block = lambda instant: F.floor(F.col(instant) / F.lit(width))
    none = F.lit(None).cast("bigint")
    seen_from = F.array(
        F.struct(block("start").alias("block"), F.col("start").alias("same"), none.alias("next")),
        F.struct((block("start") - 1).alias("block"), none.alias("same"), F.col("start").alias("next")),
    )
    starts = micros.select("patient_id", F.inline(seen_from)).groupBy("patient_id", "block").agg(F.max("same").alias("last_here"), F.min("next").alias("first_after"))
    again = F.coalesce(F.col("last_here") > F.col("end"), F.lit(False)) | F.coalesce(F.col("first_after") <= F.col("end") + width, F.lit(False))
    followed = micros.withColumn("block", block("end")).join(starts, ["patient_id", "block"], "left").select("month", again.cast("bigint").alias("again"))
    months = followed.groupBy("month").agg(F.count("*").alias("discharges"), F.sum("again").alias("readmitted"))
    return months.withColumn("readmission_rate", F.col("readmitted") / F.col("discharges"))


def inpatient_census(stays: DataFrame) -> DataFrame:
    """``(day, patients)``: the patients in hospital on every UTC date from the first start to the last end.

    A patient's days in a block are the bits of one number, so overlapping stays merge by a bitwise or.
    """
    days = stays.select("patient_id", F.unix_date(times.utc_date(F.col("start"))).alias("first"), F.unix_date(times.utc_date(F.col("end"))).alias("last"))
    number = lambda day: F.floor(F.col(day) / F.lit(BLOCK_DAYS))
    blocks = days.withColumn("block", F.explode(F.sequence(number("first"), number("last"))))
    low = F.greatest(F.col("first") - F.col("block") * BLOCK_DAYS, F.lit(0)).cast("int")
    high = F.least(F.col("last") - F.col("block") * BLOCK_DAYS, F.lit(BLOCK_DAYS - 1)).cast("int")
    upto = lambda bits: F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
    present = blocks.groupBy("patient_id", "block").agg(F.bit_or(upto(high + 1) - upto(low)).alias("bits"))
    sums = F.array(*[F.sum(F.shiftright("bits", i).bitwiseAND(F.lit(1))) for i in range(BLOCK_DAYS)])
    counted = present.groupBy("block").agg(sums.alias("patients")).select("block", F.posexplode("patients").alias("place", "patients"))
    counted = counted.select((F.col("block") * BLOCK_DAYS + F.col("place")).alias("number"), "patients")
    calendar = days.agg(F.min("first").alias("first"), F.max("last").alias("last")).select(F.explode(F.sequence("first", "last")).alias("number"))
    return calendar.join(counted, "number", "left").select(F.date_from_unix_date("number").alias("day"), F.coalesce("patients", F.lit(0)).alias("patients"))
