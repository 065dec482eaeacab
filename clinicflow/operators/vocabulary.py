"""Concept mapping against a user-supplied vocabulary.

Vocabulary rows count when valid on ``as_of`` (inside their validity dates and not
retired). Codes and systems compare exactly. The vocabulary is reduced to one row per
``(system, code)`` before it meets the clinical rows; Spark broadcasts it when its
statistics show it is small and shuffles both sides otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_lit

# Clinical tables with a source code: (table, system column, code column).
CODED_TABLES = [
    ("silver_condition", "condition_system", "condition_code"),
    ("silver_observation", "observation_system", "observation_code"),
    ("silver_medication", "medication_system", "medication_code"),
    ("silver_procedure", "procedure_system", "procedure_code"),
]


CONCEPT_IDS = ["source_concept_id", "standard_concept_id"]


def valid_vocabulary(vocabulary: DataFrame, as_of: dt.date) -> DataFrame:
    day = date_lit(as_of)
    return vocabulary.where(
        (F.col("valid_start_date") <= day) & (day <= F.col("valid_end_date")) & F.col("invalid_reason").isNull()
    )


def source_concepts(vocabulary: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ``(code_system, concept_code)``: the smallest valid concept id and its
    standard mapping."""
    return (
        valid_vocabulary(vocabulary, as_of)
        .groupBy("code_system", "concept_code")
        .agg(F.min_by(F.struct("concept_id", "maps_to_concept_id"), F.col("concept_id")).alias("best"))
        .select(
            "code_system",
            "concept_code",
            F.col("best.concept_id").alias("source_concept_id"),
            F.col("best.maps_to_concept_id").alias("standard_concept_id"),
        )
    )


def condition_concept_mapping(condition: DataFrame, vocabulary: DataFrame, as_of: dt.date) -> DataFrame:
    """Each condition row with its source and standard concept ids (NULL if none)."""
    concepts = source_concepts(vocabulary, as_of)
    joined = condition.join(
        concepts,
        (condition["condition_system"] == concepts["code_system"])
        & (condition["condition_code"] == concepts["concept_code"]),
        "left",
    )
    return joined.select(
        "condition_id", "patient_id", "condition_system", "condition_code", "source_concept_id", "standard_concept_id"
    )


def with_concepts(rows: DataFrame, system: str, code: str, concepts: DataFrame) -> DataFrame:
    """``rows`` with their ``source_concept_id`` and ``standard_concept_id`` from ``source_concepts``,
    0 where there is none."""
    matches = (rows[system] == concepts["code_system"]) & (rows[code] == concepts["concept_code"])
    ids = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CONCEPT_IDS]
    return rows.join(concepts, matches, "left").select(*[rows[c] for c in rows.columns], *ids)


def unmapped_source_codes(silver: dict[str, DataFrame], vocabulary: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows with a non-empty code and no valid vocabulary row mapping it to a standard
    concept, counted per table, system and code. Rows are counted per code first, so
    the check against the vocabulary sees one row per distinct code."""
    mapped = (
        valid_vocabulary(vocabulary, as_of)
        .where(F.col("maps_to_concept_id").isNotNull())
        .select(F.col("code_system").alias("m_system"), F.col("concept_code").alias("m_code"))
        .distinct()
    )
    parts = []
    for table, system_col, code_col in CODED_TABLES:
        parts.append(
            silver[table]
            .where(F.nullif(F.col(code_col), F.lit("")).isNotNull())
            .groupBy(F.col(system_col).alias("code_system"), F.col(code_col).alias("source_code"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(table).alias("source_table"), "code_system", "source_code", "record_count")
        )
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    return counted.join(
        mapped,
        (counted["code_system"] == mapped["m_system"]) & (counted["source_code"] == mapped["m_code"]),
        "left_anti",
    )
