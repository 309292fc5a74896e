"""The latest value of each kind of measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions import times
from caretrail.operators.versions import latest_rows


def latest_readings(observations: DataFrame) -> DataFrame:
    """``(patient_id, measurement, measured_at, value, unit)``: the last reading of each patient and measurement.

    An observation gives its own value, and each of its components gives one too. Readings without a value, a
    text, a patient or a readable time are left out, as are superseded versions. Of readings at the same
    instant the largest value counts, then the first unit by code point.
    """
    reading = lambda code, quantity: F.struct(code.getField("text").alias("measurement"), quantity.getField("value").alias("value"), quantity.getField("unit").alias("unit"))
    parts = F.transform(F.coalesce("component", F.array()), lambda c: reading(c["code"], c["valueQuantity"]))
    all_readings = F.concat(F.array(reading(F.col("code"), F.col("valueQuantity"))), parts)
    rows = observations.select("id", "meta", F.col("subject.reference").alias("patient_id"), "effectiveDateTime", all_readings.alias("readings"))
    found = latest_rows(rows).select("patient_id", times.instant(F.col("effectiveDateTime")).alias("measured_at"), F.inline("readings"))
    found = found.where("patient_id is not null and measured_at is not null and measurement is not null and value is not null")
    units = found.groupBy("patient_id", "measurement", "measured_at", "value").agg(F.min("unit").alias("unit"))
    last = units.groupBy("patient_id", "measurement").agg(F.max(F.struct("measured_at", "value", "unit")).alias("last"))
    return last.select("patient_id", "measurement", "last.*")
