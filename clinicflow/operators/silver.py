"""Silver: one typed row per Bronze resource of a flattened type.

Each table is a single projection over the parsed resource, so no Silver table
shuffles. Values are the source text; absent fields are NULL. Rows keep an internal
``source_order`` column (file, position, entry) used to pick the copy loaded last;
``public`` drops it.

Input frames need ``resource_type``, ``resource`` (the parsed Variant) and
``source_order``: the internal Bronze frame, or a stored Bronze table passed
through ``parse_stored_bronze``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.fhir import concept, first_present, reference_id
from clinicflow.functions.json import number, text, try_variant
from clinicflow.functions.text import join_present_array
from clinicflow.operators.bronze import ORDER
from clinicflow.sql import RESOURCES_CTE

# Identifier type labels that mark the medical record number.
MRN_TYPES = ["MRN", "Medical record number"]

SILVER_TABLES = [
    "silver_patient",
    "silver_encounter",
    "silver_condition",
    "silver_observation",
    "silver_medication",
    "silver_claim",
    "silver_procedure",
    "silver_provider",
]

# Resource types each Silver table reads.
SOURCE_TYPES = {
    "silver_patient": ["Patient"],
    "silver_encounter": ["Encounter"],
    "silver_condition": ["Condition"],
    "silver_observation": ["Observation"],
    "silver_medication": ["MedicationRequest"],
    "silver_claim": ["Claim"],
    "silver_procedure": ["Procedure"],
    "silver_provider": ["Organization", "Practitioner"],
}


def parse_stored_bronze(bronze: DataFrame) -> DataFrame:
    """A stored Bronze table with its JSON parsed back into a Variant."""
    return bronze.withColumn("resource", try_variant(F.col("raw_resource_json")))


def _of_type(resources: DataFrame, *types: str) -> DataFrame:
    return resources.where(F.col("resource_type").isin(*types))


def _patient_columns() -> list[Column]:
    R = F.col("resource")
    identifiers = F.try_variant_get(R, "$.identifier", "array<variant>")
    mrn_entry = F.get(
        F.filter(identifiers, lambda i: F.try_variant_get(i, "$.type.text", "string").isin(*MRN_TYPES)), 0
    )
    return [
        text(R, "$.id").alias("patient_id"),
        text(mrn_entry, "$.value").alias("mrn"),
        text(R, "$.name[0].given[0]").alias("first_name"),
        text(R, "$.name[0].family").alias("last_name"),
        text(R, "$.gender").alias("gender"),
        text(R, "$.birthDate").alias("birth_date"),
        F.coalesce(F.try_variant_get(R, "$.deceasedBoolean", "boolean"), F.lit(False)).alias("deceased"),
        text(R, "$.address[0].city").alias("city"),
        text(R, "$.address[0].state").alias("state"),
        text(R, "$.address[0].postalCode").alias("postal_code"),
    ]


def _encounter_columns() -> list[Column]:
    R = F.col("resource")
    kind = concept(R, "$.type")
    return [
        text(R, "$.id").alias("encounter_id"),
        reference_id(R, "$.subject").alias("patient_id"),
        text(R, "$.status").alias("status"),
        text(R, "$.class.code").alias("encounter_class"),
        kind.code.alias("encounter_type_code"),
        kind.display.alias("encounter_type_display"),
        text(R, "$.period.start").alias("start_datetime"),
        text(R, "$.period.end").alias("end_datetime"),
        reference_id(R, "$.serviceProvider").alias("service_provider_id"),
    ]


def _condition_columns() -> list[Column]:
    R = F.col("resource")
    code = concept(R, "$.code")
    status = concept(R, "$.clinicalStatus")
    return [
        text(R, "$.id").alias("condition_id"),
        reference_id(R, "$.subject").alias("patient_id"),
        reference_id(R, "$.encounter").alias("encounter_id"),
        first_present(status.display, status.coding_code, text(R, "$.clinicalStatus.text")).alias("clinical_status"),
        code.code.alias("condition_code"),
        code.system.alias("condition_system"),
        code.display.alias("condition_display"),
        text(R, "$.onsetDateTime").alias("onset_datetime"),
        text(R, "$.recordedDate").alias("recorded_date"),
    ]


def _observation_columns() -> list[Column]:
    R = F.col("resource")
    code = concept(R, "$.code")
    return [
        text(R, "$.id").alias("observation_id"),
        reference_id(R, "$.subject").alias("patient_id"),
        reference_id(R, "$.encounter").alias("encounter_id"),
        text(R, "$.status").alias("status"),
        code.code.alias("observation_code"),
        code.system.alias("observation_system"),
        code.display.alias("observation_display"),
        text(R, "$.effectiveDateTime").alias("effective_datetime"),
        number(R, "$.valueQuantity.value").alias("value_number"),
        first_present(text(R, "$.valueQuantity.unit"), text(R, "$.valueQuantity.code")).alias("value_unit"),
    ]


def _medication_columns() -> list[Column]:
    R = F.col("resource")
    drug = concept(R, "$.medicationCodeableConcept")
    return [
        text(R, "$.id").alias("medication_request_id"),
        reference_id(R, "$.subject").alias("patient_id"),
        reference_id(R, "$.encounter").alias("encounter_id"),
        text(R, "$.status").alias("status"),
        text(R, "$.intent").alias("intent"),
        text(R, "$.authoredOn").alias("authored_on"),
        drug.code.alias("medication_code"),
        drug.system.alias("medication_system"),
        first_present(drug.display, text(R, "$.medicationCodeableConcept.text")).alias("medication_display"),
    ]


def _claim_columns() -> list[Column]:
    R = F.col("resource")
    kind = concept(R, "$.type")
    return [
        text(R, "$.id").alias("claim_id"),
        reference_id(R, "$.patient").alias("patient_id"),
        text(R, "$.status").alias("status"),
        kind.code.alias("claim_type_code"),
        kind.display.alias("claim_type_display"),
        text(R, "$.created").alias("created_date"),
        reference_id(R, "$.provider").alias("provider_id"),
        number(R, "$.total.value").alias("amount"),
        text(R, "$.total.currency").alias("currency"),
    ]


def _procedure_columns() -> list[Column]:
    R = F.col("resource")
    code = concept(R, "$.code")
    return [
        text(R, "$.id").alias("procedure_id"),
        reference_id(R, "$.subject").alias("patient_id"),
        reference_id(R, "$.encounter").alias("encounter_id"),
        text(R, "$.status").alias("status"),
        code.code.alias("procedure_code"),
        code.system.alias("procedure_system"),
        code.display.alias("procedure_display"),
        text(R, "$.performedDateTime").alias("performed_datetime"),
    ]


def _provider_columns() -> list[Column]:
    R = F.col("resource")
    is_practitioner = F.col("resource_type") == F.lit("Practitioner")
    given = F.coalesce(F.try_variant_get(R, "$.name[0].given", "array<string>"), F.array().cast("array<string>"))
    full_name = join_present_array(" ", F.concat(given, F.array(text(R, "$.name[0].family"))))
    return [
        text(R, "$.id").alias("provider_id"),
        F.col("resource_type").alias("provider_type"),
        F.when(is_practitioner, full_name).otherwise(text(R, "$.name")).alias("provider_name"),
        F.when(~is_practitioner, text(R, "$.address[0].city")).alias("city"),
        F.when(~is_practitioner, text(R, "$.address[0].state")).alias("state"),
    ]


_COLUMNS: dict[str, Callable[[], list[Column]]] = {
    "silver_patient": _patient_columns,
    "silver_encounter": _encounter_columns,
    "silver_condition": _condition_columns,
    "silver_observation": _observation_columns,
    "silver_medication": _medication_columns,
    "silver_claim": _claim_columns,
    "silver_procedure": _procedure_columns,
    "silver_provider": _provider_columns,
}


def silver_table(resources: DataFrame, name: str) -> DataFrame:
    """One Silver table with its internal ``source_order`` column last."""
    return _of_type(resources, *SOURCE_TYPES[name]).select(*_COLUMNS[name](), F.col(ORDER))


def silver_tables(resources: DataFrame) -> dict[str, DataFrame]:
    return {name: silver_table(resources, name) for name in SILVER_TABLES}


def public(df: DataFrame) -> DataFrame:
    """A table without internal columns."""
    return df.drop(ORDER) if ORDER in df.columns else df


# Reference SQL: Claim resources flattened, one row each.
SILVER_CLAIM_SQL = RESOURCES_CTE + """,
claims AS (
  SELECT json_extract_string(r, '$.id') AS claim_id,
         string_split(coalesce(
           CASE WHEN json_type(r, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(r, '$.patient.reference') END,
           CASE WHEN json_type(r, '$.patient') = 'VARCHAR' THEN json_extract_string(r, '$.patient') END), '/')[-1]
           AS patient_id,
         json_extract_string(r, '$.status') AS status,
         CASE WHEN json_type(t, '$.coding[0]') IS NOT NULL THEN json_extract_string(t, '$.coding[0].code') END
           AS claim_type_code,
         CASE WHEN json_type(t, '$.coding[0]') IS NOT NULL THEN json_extract_string(t, '$.coding[0].display')
              ELSE json_extract_string(t, '$.text') END AS claim_type_display,
         json_extract_string(r, '$.created') AS created_date,
         string_split(coalesce(
           CASE WHEN json_type(r, '$.provider.reference') = 'VARCHAR' THEN json_extract_string(r, '$.provider.reference') END,
           CASE WHEN json_type(r, '$.provider') = 'VARCHAR' THEN json_extract_string(r, '$.provider') END), '/')[-1]
           AS provider_id,
         CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(r, '$.total.value') AS DOUBLE)
              WHEN json_type(r, '$.total.value') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(r, '$.total.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(json_extract_string(r, '$.total.value') AS DOUBLE) END AS amount,
         json_extract_string(r, '$.total.currency') AS currency
  FROM (SELECT *, CASE WHEN json_type(r, '$.type') = 'ARRAY' THEN json_extract(r, '$.type[0]')
                       ELSE json_extract(r, '$.type') END AS t
        FROM typed WHERE resource_type = 'Claim')
)
SELECT * FROM claims
"""


# Reference SQL: Observation resources flattened, one row each.
SILVER_OBSERVATION_SQL = RESOURCES_CTE + """,
observations AS (
  SELECT json_extract_string(r, '$.id') AS observation_id,
         string_split(coalesce(
           CASE WHEN json_type(r, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(r, '$.subject.reference') END,
           CASE WHEN json_type(r, '$.subject') = 'VARCHAR' THEN json_extract_string(r, '$.subject') END), '/')[-1]
           AS patient_id,
         string_split(coalesce(
           CASE WHEN json_type(r, '$.encounter.reference') = 'VARCHAR' THEN json_extract_string(r, '$.encounter.reference') END,
           CASE WHEN json_type(r, '$.encounter') = 'VARCHAR' THEN json_extract_string(r, '$.encounter') END), '/')[-1]
           AS encounter_id,
         json_extract_string(r, '$.status') AS status,
         CASE WHEN json_type(c, '$.coding[0]') IS NOT NULL THEN json_extract_string(c, '$.coding[0].code') END
           AS observation_code,
         CASE WHEN json_type(c, '$.coding[0]') IS NOT NULL THEN json_extract_string(c, '$.coding[0].system') END
           AS observation_system,
         CASE WHEN json_type(c, '$.coding[0]') IS NOT NULL THEN json_extract_string(c, '$.coding[0].display')
              ELSE json_extract_string(c, '$.text') END AS observation_display,
         json_extract_string(r, '$.effectiveDateTime') AS effective_datetime,
         CASE WHEN json_type(r, '$.valueQuantity.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(r, '$.valueQuantity.value') AS DOUBLE)
              WHEN json_type(r, '$.valueQuantity.value') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(r, '$.valueQuantity.value'),
                                         '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(json_extract_string(r, '$.valueQuantity.value') AS DOUBLE) END AS value_number,
         coalesce(nullif(json_extract_string(r, '$.valueQuantity.unit'), ''),
                  json_extract_string(r, '$.valueQuantity.code')) AS value_unit
  FROM (SELECT *, CASE WHEN json_type(r, '$.code') = 'ARRAY' THEN json_extract(r, '$.code[0]')
                       ELSE json_extract(r, '$.code') END AS c
        FROM typed WHERE resource_type = 'Observation')
)
SELECT * FROM observations
"""
