"""Declared schemas of the nested resource tables, the flat tables and the reports.

Nested tables follow the FHIR R4 resources as a bulk export writes them; only the fields the
library reads or carries are declared, every one nullable. A resource parsed from JSON is cast
to these types field by field, so an unexpected kind in one field leaves the others intact.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CONCEPT = "struct<coding: array<struct<system: string, code: string, display: string>>, text: string>"
REF = "struct<reference: string>"
META = "struct<versionId: string, lastUpdated: string>"

# FHIR resourceType of each nested table, and the table's name.
RESOURCE_TABLES = {
    "Patient": "fhir_patient",
    "Encounter": "fhir_encounter",
    "Condition": "fhir_condition",
    "MedicationRequest": "fhir_medication_request",
    "Immunization": "fhir_immunization",
    "Observation": "fhir_observation",
}
KEPT_TYPES = list(RESOURCE_TABLES)

NESTED_DDL = {
    "Patient": (
        "id string, resourceType string, meta " + META + ", gender string, birthDate string, "
        "address array<struct<line: array<string>, city: string, state: string, postalCode: string, "
        "country: string>>, deceasedDateTime string"
    ),
    "Encounter": (
        "id string, resourceType string, meta " + META + ", status string, "
        "class struct<system: string, code: string>, type array<" + CONCEPT + ">, subject " + REF
        + ", period struct<start: string, `end`: string>, serviceProvider " + REF
    ),
    "Condition": (
        "id string, resourceType string, meta " + META + ", clinicalStatus string, subject " + REF
        + ", code " + CONCEPT + ", onsetDateTime string, abatementDateTime string"
    ),
    "MedicationRequest": (
        "id string, resourceType string, meta " + META + ", status string, intent string, subject "
        + REF + ", medicationCodeableConcept " + CONCEPT + ", medicationReference " + REF
        + ", authoredOn string"
    ),
    "Immunization": (
        "id string, resourceType string, meta " + META + ", status string, patient " + REF
        + ", vaccineCode " + CONCEPT + ", occurrenceDateTime string, primarySource boolean"
    ),
    "Observation": (
        "id string, resourceType string, meta " + META + ", status string, subject " + REF
        + ", code " + CONCEPT + ", effectiveDateTime string, "
        "valueQuantity struct<value: double, unit: string, system: string, code: string>, "
        "valueCodeableConcept " + CONCEPT + ", "
        "component array<struct<code: " + CONCEPT + ", valueQuantity: struct<value: double, unit: string>>>"
    ),
}


def nested_schema(resource_type: str) -> StructType:
    return StructType.fromDDL(NESTED_DDL[resource_type])


def nested_struct_ddl(resource_type: str) -> str:
    """The nested schema as a ``struct<...>`` type string, for casting a variant."""
    return nested_schema(resource_type).simpleString()


# Flat table of each kept resource type, with its scalar columns.
FLAT_TABLES = {
    "Patient": "patients",
    "Condition": "conditions",
    "Encounter": "encounters",
    "MedicationRequest": "medications",
    "Immunization": "immunizations",
    "Observation": "observations",
}

FLAT_DDL = {
    "patients": "id string, gender string, birthDate string, city string, state string",
    "conditions": "id string, patient_id string, code_text string, onset_date string",
    "encounters": "id string, patient_id string, type string, start string, `end` string",
    "medications": "id string, patient_id string, medication string, authored_on string",
    "immunizations": "id string, patient_id string, vaccine_text string, date string",
    "observations": "id string, patient_id string, code_text string, value double, unit string, effective_date string",
}

BUNDLE_FILES_DDL = "path string, modification_time timestamp, length bigint, content string"
EXPORT_LINES_DDL = "path string, line_number bigint, value string"
