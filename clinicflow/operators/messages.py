"""Admission messages: Bundles whose resources have no ids and cite each other by entry URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.json import json_string, node, text

URN = "^urn:uuid:"


def _own_id(entry: Column) -> Column:
    """The resource's id, or else the last part of the entry's URL."""
    from_url = F.regexp_replace(F.substring_index(json_string(entry, "$.fullUrl"), "/", -1), URN, "")
    return F.coalesce(F.nullif(text(entry, "$.resource.id"), F.lit("")), F.nullif(from_url, F.lit("")))


def _reference(resource: Column, path: str) -> Column:
    return F.coalesce(json_string(resource, path + ".reference"), json_string(resource, path))


def _cited_id(reference: Column) -> Column:
    """The id of the message's first entry with that URL, or else the last part of the reference."""
    place = F.array_position(F.col("urls"), reference)
    return F.when(place > 0, F.get(F.col("ids"), (place - 1).cast("int"))).otherwise(
        F.substring_index(reference, "/", -1)
    )


def admission_message_load(documents: DataFrame) -> DataFrame:
    """One row per typed resource of a message Bundle, linked to its patient and encounter.
    References are resolved inside their own message, so nothing shuffles."""
    value = F.col("value")
    is_message = (json_string(value, "$.resourceType") == F.lit("Bundle")) & (
        json_string(value, "$.type") == F.lit("message")
    )
    messages = documents.where(is_message).select(
        "source_file", "position", F.try_variant_get(value, "$.entry", "array<variant>").alias("entries")
    )
    entries = messages.select(
        "source_file",
        "position",
        F.transform("entries", lambda e: json_string(e, "$.fullUrl")).alias("urls"),
        F.transform("entries", _own_id).alias("ids"),
        F.posexplode("entries").alias("entry_index", "entry"),
    )
    resource = F.col("resource")
    rows = entries.withColumn("resource", node(F.col("entry"), "$.resource")).withColumn(
        "resource_type", json_string(resource, "$.resourceType")
    )
    own = F.get(F.col("ids"), F.col("entry_index"))
    subject = F.when(node(resource, "$.subject").isNotNull(), _reference(resource, "$.subject")).otherwise(
        _reference(resource, "$.patient")
    )
    kind = F.col("resource_type")
    return rows.where(kind.isNotNull()).select(
        "source_file",
        "position",
        "entry_index",
        "resource_type",
        own.alias("resource_id"),
        F.when(kind == F.lit("Patient"), own).otherwise(_cited_id(subject)).alias("patient_id"),
        F.when(kind == F.lit("Encounter"), own)
        .otherwise(_cited_id(_reference(resource, "$.encounter")))
        .alias("encounter_id"),
    )
