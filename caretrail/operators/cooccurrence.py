"""Diagnoses that occur together in a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Diagnoses of one patient that are paired in one piece; a patient with more is spread over several.
PIECE = 256


def diagnosis_pairs(conditions: DataFrame, piece: int = PIECE) -> DataFrame:
    """``(condition_a, condition_b, patients, patients_a, patients_b)`` for every two diagnosis texts that some patient has.

    A patient has a diagnosis if any of their rows holds its text. Rows without a reference or a text are left
    out. Of each pair the text that comes first by code point is ``condition_a``. A patient's diagnoses are
    dealt into pieces of about ``piece``, every two of which meet under a key of their own: the pairs of
    a patient with very many of them are made by many tasks.
    """
    held = conditions.select(F.col("subject.reference").alias("patient"), F.col("code.text").alias("text")).where("patient is not null and text is not null").distinct()
    pieces = held.groupBy("patient").agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces"))
    dealt = held.join(pieces, "patient").withColumn("own", F.pmod(F.xxhash64("text"), F.col("pieces")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    a = dealt.select("patient", F.col("text").alias("condition_a"), F.col("own").alias("i"), other.alias("j"))
    b = dealt.select("patient", F.col("text").alias("condition_b"), other.alias("i"), F.col("own").alias("j"))
    pairs = a.join(b, ["patient", "i", "j"]).where("condition_a < condition_b").groupBy("condition_a", "condition_b").agg(F.count("*").alias("patients"))
    totals = held.groupBy("text").agg(F.count("*").alias("total"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("text").alias(f"condition_{side}"), F.col("total").alias(f"patients_{side}")), f"condition_{side}")
    return pairs.select("condition_a", "condition_b", "patients", "patients_a", "patients_b")
