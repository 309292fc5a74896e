"""Flattening nested resources into the six scalar-only tables.

Each flattener maps one nested row to one flat row, keeping text exactly as written. A missing
field, a JSON null in place of an object, or an empty list whose first element is read all give
NULL; the one exception is the patient id, which is '' when the reference is missing. The input
is either a typed nested table (``STRUCT``) or JSON resources in a ``variant`` column
(``JSON_RESOURCE``); the latter are read leaf by leaf, so no resource is cast as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix that bundle references carry in front of the patient id.
BUNDLE_PREFIX = "urn:uuid:"


class Fields:
    """Reads a field path such as ``type[0].text`` from the rows being flattened."""

    def __call__(self, path: str, kind: str = "string") -> Column:
        raise NotImplementedError


class StructFields(Fields):
    """Fields of nested struct columns, as the typed resource tables hold them."""

    def __call__(self, path: str, kind: str = "string") -> Column:
        column = None
        for part in path.split("."):
            name, _, index = part.partition("[")
            column = F.col(name) if column is None else column.getField(name)
            if index:
                column = F.get(column, int(index.rstrip("]")))
        return column.cast(kind)


class VariantFields(Fields):
    """Fields of a JSON resource held as a ``variant`` column, read by path without a full cast."""

    def __init__(self, column: str = "resource"):
        self.column = column

    def __call__(self, path: str, kind: str = "string") -> Column:
        return F.try_variant_get(F.col(self.column), "$." + path, kind)


STRUCT = StructFields()
JSON_RESOURCE = VariantFields("resource")


def patient_id(reference: Column, prefix: str = BUNDLE_PREFIX) -> Column:
    """The reference with every ``prefix`` removed; '' when the reference is missing."""
    return F.replace(F.coalesce(reference, F.lit("")), F.lit(prefix), F.lit(""))


#: The columns of each flat table, and the field of the resource that each is read from.
FLAT_FIELDS = {
    "Patient": {"id": "id", "gender": "gender", "birthDate": "birthDate", "city": "address[0].city", "state": "address[0].state"},
    "Condition": {"id": "id", "patient_id": "subject.reference", "code_text": "code.text", "onset_date": "onsetDateTime"},
    "Encounter": {"id": "id", "patient_id": "subject.reference", "type": "type[0].text", "start": "period.start", "end": "period.end"},
    "MedicationRequest": {
        "id": "id", "patient_id": "subject.reference", "medication": "medicationCodeableConcept.text", "authored_on": "authoredOn",
    },
    "Immunization": {"id": "id", "patient_id": "patient.reference", "vaccine_text": "vaccineCode.text", "date": "occurrenceDateTime"},
    "Observation": {
        "id": "id", "patient_id": "subject.reference", "code_text": "code.text", "value": "valueQuantity.value",
        "unit": "valueQuantity.unit", "effective_date": "effectiveDateTime",
    },
}


def flat_columns(resource_type: str, prefix: str = BUNDLE_PREFIX, fields: Fields = JSON_RESOURCE) -> list[Column]:
    """The columns of the flat table of one resource type."""
    columns = []
    for name, path in FLAT_FIELDS[resource_type].items():
        column = fields(path, "double" if name == "value" else "string")
        columns.append((patient_id(column, prefix) if name == "patient_id" else column).alias(name))
    return columns


def flatten(resource_type: str, resources: DataFrame, prefix: str = BUNDLE_PREFIX,
            fields: Fields = JSON_RESOURCE) -> DataFrame:
    """Flatten resources of one type."""
    return resources.select(*flat_columns(resource_type, prefix, fields))


def flatten_patients(patient: DataFrame) -> DataFrame:
    """id, gender, birthDate and the city and state of the first address."""
    return flatten("Patient", patient, fields=STRUCT)


def flatten_conditions(condition: DataFrame, prefix: str = BUNDLE_PREFIX) -> DataFrame:
    """id, patient_id, the diagnosis text and the onset text."""
    return flatten("Condition", condition, prefix, STRUCT)


def flatten_encounters(encounter: DataFrame, prefix: str = BUNDLE_PREFIX) -> DataFrame:
    """id, patient_id, the first type's text and the period's start and end text; class is dropped."""
    return flatten("Encounter", encounter, prefix, STRUCT)


def flatten_medications(medication_request: DataFrame, prefix: str = BUNDLE_PREFIX) -> DataFrame:
    """id, patient_id, the inline drug text (NULL for a drug given by reference) and the order time."""
    return flatten("MedicationRequest", medication_request, prefix, STRUCT)


def flatten_immunizations(immunization: DataFrame, prefix: str = BUNDLE_PREFIX) -> DataFrame:
    """id, patient_id from the ``patient`` link (not ``subject``), vaccine text and time."""
    return flatten("Immunization", immunization, prefix, STRUCT)


def flatten_observations(observation: DataFrame, prefix: str = BUNDLE_PREFIX) -> DataFrame:
    """id, patient_id, code text, the top-level quantity and unit, and the time; components are dropped."""
    return flatten("Observation", observation, prefix, STRUCT)
