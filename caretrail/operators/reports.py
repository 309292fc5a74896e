"""The ten clinical reports, in the two profiles the library supports.

* The **nested** profile reads the resource tables of a bulk export (``fhir_condition`` and so on):
  references keep their ``Patient/`` prefix, times are instants with their offsets applied,
  ages are completed years and bracket labels use an en dash.
* The **flat** profile reads the six flat tables loaded from bundle files (``conditions`` and so
  on): patient ids are bare, times are wall clocks, ages are calendar-year differences and
  labels use a hyphen.

Each report is one shared implementation parametrised by columns and rules. All are built-in
DataFrame operations: partial aggregation absorbs heavy patients before any shuffle, top-k runs
as a per-partition take-ordered, and the one join happens after both sides are aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions import ages, times
from caretrail.functions.numbers import rounded_mean

BLOOD_PRESSURE = "Blood Pressure"
SYSTOLIC = "Systolic Blood Pressure"


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The run date of age-based reports; ``None`` means today."""
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


# --- top-k counts -------------------------------------------------------------------------


def top_labels(df: DataFrame, label: Column, label_name: str, count_name: str, k: int = 10,
               keep_null: bool = True) -> DataFrame:
    """The ``k`` labels with most rows; ties go to the smaller label, NULL last.

    With ``keep_null`` the NULL label is one group that competes for a place.
    """
    labels = df.select(label.alias(label_name))
    if not keep_null:
        labels = labels.where(F.col(label_name).isNotNull())
    counts = labels.groupBy(label_name).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc_nulls_last(label_name)).limit(k)


def nested_top_diagnoses(condition: DataFrame, k: int = 10) -> DataFrame:
    return top_labels(condition, F.col("code.text"), "condition", "occurrences", k, keep_null=False)


def nested_top_vaccines(immunization: DataFrame, k: int = 10) -> DataFrame:
    return top_labels(immunization, F.col("vaccineCode.text"), "vaccine_type", "total_administered", k)


def nested_med_requests(medication_request: DataFrame, k: int = 10) -> DataFrame:
    return top_labels(medication_request, F.col("medicationCodeableConcept.text"), "drug", "request_count", k)


def flat_top_diagnoses(conditions: DataFrame, k: int = 10) -> DataFrame:
    return top_labels(conditions, F.col("code_text"), "condition", "occurrences", k, keep_null=False)


def flat_top_vaccines(immunizations: DataFrame, k: int = 10) -> DataFrame:
    return top_labels(immunizations, F.col("vaccine_text"), "vaccine_type", "total_administered", k)


def flat_med_requests(medications: DataFrame, k: int = 10) -> DataFrame:
    return top_labels(medications, F.col("medication"), "drug", "request_count", k, keep_null=False)


# --- cohorts -------------------------------------------------------------------------------


def nested_high_utilizers(observation: DataFrame, more_than: int = 50) -> DataFrame:
    """References with more than ``more_than`` observations, most first; the reference is kept as written."""
    ref = F.col("subject.reference")
    counts = (
        observation.where(ref.isNotNull())
        .groupBy(ref.alias("patient_id"))
        .agg(F.count(F.lit(1)).alias("obs_count"))
    )
    return counts.where(F.col("obs_count") > more_than).orderBy(F.desc("obs_count"), F.asc("patient_id"))


def visits(df: DataFrame, patient: Column, start: Column, more_than: int = 1) -> DataFrame:
    """Per patient with more than ``more_than`` parseable starts: count, earliest and latest start.

    Unparseable starts are skipped by the aggregates themselves (they ignore NULL), rather than
    by a filter that the optimizer would copy, with the whole parse, below the projection.
    """
    starts = df.select(patient.alias("patient_id"), start.alias("start"))
    per_patient = starts.groupBy("patient_id").agg(
        F.count("start").alias("num_visits"),
        F.min("start").alias("first_visit"),
        F.max("start").alias("last_visit"),
    )
    return per_patient.where(F.col("num_visits") > more_than)


def nested_repeat_visits(encounter: DataFrame, more_than: int = 1) -> DataFrame:
    """Repeat visitors by reference (a missing one is the NULL group), with start instants."""
    return visits(encounter, F.col("subject.reference"), times.instant(F.col("period.start")), more_than)


def nested_repeat_visits_offset(encounter: DataFrame, more_than: int = 1) -> DataFrame:
    """As ``nested_repeat_visits``, but first and last visit are the start text as written.

    Among texts of the same instant the smallest wins, so the choice is deterministic.
    """
    text = F.col("period.start")
    micros = F.unix_micros(times.instant(text))
    starts = encounter.select(
        F.col("subject.reference").alias("patient_id"), micros.alias("micros"), text.alias("text")
    ).where(F.col("micros").isNotNull())
    per_patient = starts.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("num_visits"),
        F.min(F.struct("micros", "text")).alias("first"),
        F.min(F.struct((-F.col("micros")).alias("neg_micros"), F.col("text"))).alias("last"),
    )
    return per_patient.where(F.col("num_visits") > more_than).select(
        "patient_id", "num_visits", F.col("first.text").alias("first_visit"), F.col("last.text").alias("last_visit")
    )


def flat_repeat_visits(encounters: DataFrame, more_than: int = 1) -> DataFrame:
    """Repeat visitors by bare patient id ('' for no subject), with wall-clock starts."""
    return visits(encounters, F.col("patient_id"), times.wall_clock(F.col("start")), more_than)


flat_high_utilizers = flat_repeat_visits


# --- weekday volume --------------------------------------------------------------------------


def weekday_volume(df: DataFrame, day: Column) -> DataFrame:
    """Rows per English weekday of ``day`` (a date), Sunday first; empty days are absent."""
    days = df.select(F.dayofweek(day).alias("dow"))
    counts = days.groupBy("dow").agg(F.count(F.lit(1)).alias("encounters")).where(F.col("dow").isNotNull())
    return counts.orderBy("dow").select(times.weekday_name(F.col("dow")).alias("day_of_week"), "encounters")


def nested_weekday_volume(encounter: DataFrame) -> DataFrame:
    return weekday_volume(encounter, times.wall_clock(F.col("period.start")).cast("date"))


def nested_weekday_volume_utc(encounter: DataFrame) -> DataFrame:
    return weekday_volume(encounter, times.utc_date(times.instant(F.col("period.start"))))


def flat_weekday_volume(encounters: DataFrame) -> DataFrame:
    return weekday_volume(encounters, times.wall_clock(F.col("start")).cast("date"))


# --- length of stay --------------------------------------------------------------------------


def length_of_stay(df: DataFrame, group: Column, hours: Column) -> DataFrame:
    """Stays per group with the exact mean of their hours, rounded half away from zero, longest first."""
    stays = df.select(group.alias("encounter_type"), hours.alias("hours"))
    sums = stays.groupBy("encounter_type").agg(
        F.count("hours").alias("encounter_count"), F.sum("hours").alias("total_hours")
    ).where(F.col("encounter_count") > 0)
    return sums.select(
        "encounter_type",
        "encounter_count",
        rounded_mean(F.col("total_hours"), F.col("encounter_count")).alias("avg_los_hours"),
    ).orderBy(F.desc("avg_los_hours"), F.asc_nulls_last("encounter_type"))


def nested_stay_hours(encounter: DataFrame) -> Column:
    """Whole hours elapsed between the start and end instants of an encounter."""
    return times.whole_hours_elapsed(times.instant(F.col("period.start")), times.instant(F.col("period.end")))


def nested_length_of_stay(encounter: DataFrame) -> DataFrame:
    """Mean whole hours elapsed per ``class.code``."""
    return length_of_stay(encounter, F.col("class.code"), nested_stay_hours(encounter))


def flat_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Mean hour boundaries crossed per type text."""
    return length_of_stay(encounters, F.col("type"), times.hour_boundaries_crossed(F.col("start"), F.col("end")))


# --- blood pressure ---------------------------------------------------------------------------


def monthly_mean(values: DataFrame) -> DataFrame:
    """Unrounded mean ``value`` per ``month``; a NULL month is one group, ordered last."""
    return (
        values.groupBy("month")
        .agg(F.avg("value").alias("avg_bp"))
        .orderBy(F.asc_nulls_last("month"))
    )


def nested_pressure_values(observation: DataFrame, code: str = BLOOD_PRESSURE,
                           component_code: str | None = None) -> DataFrame:
    """(month, value) per non-NULL component value of panels whose ``code.text`` is ``code``.

    With ``component_code`` only components of that ``code.text`` count. Only the leaf arrays
    are projected before exploding, so the scan reads the component values, not whole panels.
    """
    panels = observation.where(F.col("code.text") == code)
    values = F.col("component.valueQuantity.value")
    if component_code is not None:
        # Zipping the two leaf arrays, rather than filtering the components themselves, keeps
        # the scan to those two leaves.
        pairs = F.arrays_zip(F.col("component.code.text").alias("code"), values.alias("value"))
        chosen = F.filter(pairs, lambda c: c["code"] == component_code)
        values = F.transform(chosen, lambda c: c["value"])
    month = times.month_start(times.wall_clock(F.col("effectiveDateTime")))
    return (
        panels.select(month.alias("month"), F.explode(values).alias("value"))
        .where(F.col("value").isNotNull())
    )


def nested_blood_pressure(observation: DataFrame, code: str = BLOOD_PRESSURE) -> DataFrame:
    """Monthly mean of all component values of blood-pressure panels, systolic and diastolic pooled."""
    return monthly_mean(nested_pressure_values(observation, code))


def nested_systolic_blood_pressure(observation: DataFrame, code: str = BLOOD_PRESSURE,
                                   component_code: str = SYSTOLIC) -> DataFrame:
    """Monthly mean of the systolic component values only."""
    return monthly_mean(nested_pressure_values(observation, code, component_code))


def flat_blood_pressure(observations: DataFrame, code: str = BLOOD_PRESSURE) -> DataFrame:
    """Monthly mean of top-level values of rows coded ``code``; component-only readings give nothing."""
    month = times.month_start(times.wall_clock(F.col("effective_date")))
    values = observations.where((F.col("code_text") == code) & F.col("value").isNotNull()).select(
        month.alias("month"), F.col("value").cast("double").alias("value")
    )
    return monthly_mean(values)


# --- demographics and comorbidity -------------------------------------------------------------


def demographics(patients: DataFrame, gender: Column, birth_text: Column, age_rule, dash: str,
                 as_of: dt.date | str | None) -> DataFrame:
    """Patients per gender and age bracket; a missing age falls in the last bracket."""
    age = age_rule(ages.birth_date(birth_text), as_of_date(as_of))
    brackets = patients.select(
        gender.alias("gender"), ages.bracket(age, ages.AGE_BRACKET_STARTS, dash).alias("age_bracket")
    )
    counts = brackets.groupBy("gender", "age_bracket").agg(F.count(F.lit(1)).alias("patient_count"))
    return counts.orderBy(F.asc_nulls_last("age_bracket"), F.asc_nulls_last("gender"))


def nested_demographics(patient: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return demographics(patient, F.col("gender"), F.col("birthDate"), ages.completed_years, ages.EN_DASH, as_of)


def flat_demographics(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return demographics(patients, F.col("gender"), F.col("birthDate"), ages.calendar_year_age, ages.HYPHEN, as_of)


def comorbidity(conditions: DataFrame, patients: DataFrame, age_rule, dash: str,
                as_of: dt.date | str | None) -> DataFrame:
    """Patients per age group and bracket of distinct diagnoses, with the mean diagnosis count.

    ``conditions`` has ``patient_id`` and ``code_text``; ``patients`` has ``id`` and ``birthDate``.
    Diagnoses are counted per patient before the join, so the join sees one row per patient.
    Distinct (patient, text) pairs are found first, shuffled on both columns, so a patient with
    a large share of all rows is spread over many tasks; the count per patient that follows is
    combined map-side. A grouped ``count_distinct`` would instead send every pair of a patient
    to one task.
    """
    pairs = conditions.where(F.col("patient_id").isNotNull()).select("patient_id", "code_text").distinct()
    per_patient = pairs.groupBy("patient_id").agg(F.count("code_text").alias("num_conditions"))
    born = ages.birth_date(F.col("birthDate"))
    aged = patients.select(
        F.col("id").alias("patient_id"), age_rule(born, as_of_date(as_of)).alias("age")
    ).where(F.col("age").isNotNull())
    joined = per_patient.join(aged, "patient_id", "inner")
    grouped = joined.groupBy(
        ages.bracket(F.col("age"), ages.AGE_BRACKET_STARTS, dash).alias("age_group"),
        ages.bracket(F.col("num_conditions"), ages.CONDITION_BRACKET_STARTS, dash).alias("condition_bracket"),
    ).agg(F.count(F.lit(1)).alias("patient_count"), F.sum("num_conditions").alias("total_conditions"))
    return grouped.select(
        "age_group",
        "condition_bracket",
        "patient_count",
        rounded_mean(F.col("total_conditions"), F.col("patient_count")).alias("avg_num_conditions"),
    ).orderBy("age_group", "condition_bracket")


def nested_condition_texts(condition: DataFrame, prefix: str = "Patient/") -> DataFrame:
    """(patient_id, code_text) of conditions with a subject, the prefix removed from the reference."""
    ref = F.col("subject.reference")
    return condition.where(ref.isNotNull()).select(
        F.replace(ref, F.lit(prefix), F.lit("")).alias("patient_id"), F.col("code.text").alias("code_text")
    )


def nested_comorbidity(condition: DataFrame, patient: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return comorbidity(
        nested_condition_texts(condition), patient.select("id", "birthDate"), ages.completed_years, ages.EN_DASH, as_of
    )


def flat_comorbidity(conditions: DataFrame, patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return comorbidity(
        conditions.select("patient_id", "code_text"), patients.select("id", "birthDate"),
        ages.calendar_year_age, ages.HYPHEN, as_of,
    )
