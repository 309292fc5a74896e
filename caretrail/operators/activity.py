"""Per-patient activity across the five clinical resource types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output column, and the reference column linking each resource type to its patient.
ACTIVITY_LINKS = {
    "encounters": "subject.reference",
    "conditions": "subject.reference",
    "medication_requests": "subject.reference",
    "immunizations": "patient.reference",
    "observations": "subject.reference",
}


def patient_activity_summary(patient: DataFrame, facts: dict[str, DataFrame], prefix: str = "Patient/") -> DataFrame:
    """One row per distinct patient id with the number of rows of each type referring to it.

    ``facts`` maps each ``ACTIVITY_LINKS`` name to its resource table. The references of all
    five are tagged and unioned, counted per patient in one aggregation (partial counts absorb a
    patient holding a large share of rows), then joined once to the distinct patient ids.
    """
    tagged = None
    for name, link in ACTIVITY_LINKS.items():
        ref = F.col(link)
        part = facts[name].where(ref.startswith(prefix)).select(
            F.substring(ref, len(prefix) + 1, 1 << 30).alias("patient_id"), F.lit(name).alias("kind")
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("patient_id").agg(
        *[F.count_if(F.col("kind") == name).alias(name) for name in ACTIVITY_LINKS]
    )
    ids = patient.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id")).distinct()
    return ids.join(counts, "patient_id", "left").select(
        "patient_id", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ACTIVITY_LINKS]
    )
