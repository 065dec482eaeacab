"""Schema drift: top-level resource fields that no Silver table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Top-level fields each flattened type reads; resourceType and id are read for all.
COMMON_FIELDS = ["resourceType", "id"]
KNOWN_FIELDS = {
    "Patient": ["identifier", "name", "gender", "birthDate", "deceasedBoolean", "address"],
    "Encounter": ["status", "class", "type", "subject", "period", "serviceProvider"],
    "Condition": ["clinicalStatus", "code", "subject", "encounter", "onsetDateTime", "recordedDate"],
    "Observation": ["status", "code", "subject", "encounter", "effectiveDateTime", "valueQuantity"],
    "MedicationRequest": ["status", "intent", "medicationCodeableConcept", "subject", "encounter", "authoredOn"],
    "Procedure": ["status", "code", "subject", "encounter", "performedDateTime"],
    "Claim": ["status", "type", "patient", "created", "provider", "total"],
    "Organization": ["name", "address"],
    "Practitioner": ["name"],
}


def known_fields(spark: SparkSession) -> DataFrame:
    rows = [(t, f) for t, fields in KNOWN_FIELDS.items() for f in COMMON_FIELDS + fields]
    return spark.createDataFrame(rows, "resource_type string, field_name string")


def unknown_field_report(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """Rows of the nine flattened types per other top-level key they carry. Keys are
    read from the JSON text without building the values; the known-field list is a
    small literal table."""
    keys = bronze.where(F.col("resource_type").isin(*KNOWN_FIELDS)).select(
        "resource_type", F.explode(F.json_object_keys(F.col("raw_resource_json"))).alias("field_name")
    )
    per_key = keys.groupBy("resource_type", "field_name").agg(F.count(F.lit(1)).alias("resource_count"))
    return per_key.join(F.broadcast(known_fields(spark)), ["resource_type", "field_name"], "left_anti")
