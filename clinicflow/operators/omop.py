"""OMOP-style mapping: one row out per Silver row in.

Keys are hashed from source ids, not looked up, so the mapping needs no join and an
orphan keeps its foreign keys. Each table is one projection; nothing shuffles. The tables of
coded events also take columns to ``keep`` as they are, such as concept ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import birth_year, calendar_date
from clinicflow.functions.keys import stable_key
from clinicflow.functions.text import join_present

OMOP_TABLES = [
    "omop_person",
    "omop_visit_occurrence",
    "omop_condition_occurrence",
    "omop_measurement",
    "omop_drug_exposure",
    "omop_procedure_occurrence",
    "omop_payer_plan_period",
]

# Each OMOP table: its Silver source, its own key column and the source id it hashes.
OMOP_SOURCES = {
    "omop_person": ("silver_patient", "person_id", "patient_id"),
    "omop_visit_occurrence": ("silver_encounter", "visit_occurrence_id", "encounter_id"),
    "omop_condition_occurrence": ("silver_condition", "condition_occurrence_id", "condition_id"),
    "omop_measurement": ("silver_observation", "measurement_id", "observation_id"),
    "omop_drug_exposure": ("silver_medication", "drug_exposure_id", "medication_request_id"),
    "omop_procedure_occurrence": ("silver_procedure", "procedure_occurrence_id", "procedure_id"),
    "omop_payer_plan_period": ("silver_claim", "payer_plan_period_id", "claim_id"),
}


KeyFn = Callable[[Column], Column]


def _key(col: str, key: KeyFn):
    return key(F.col(col))


def omop_person(patient: DataFrame, key: KeyFn = stable_key) -> DataFrame:
    return patient.select(
        _key("patient_id", key).alias("person_id"),
        F.col("patient_id").alias("fhir_patient_id"),
        F.col("gender").alias("gender_source_value"),
        birth_year(F.col("birth_date")).cast("int").alias("year_of_birth"),
        F.col("birth_date").alias("birth_datetime"),
        F.lit(None).cast("string").alias("race_source_value"),
        F.lit(None).cast("string").alias("ethnicity_source_value"),
        join_present(", ", F.col("city"), F.col("state")).alias("location_source_value"),
    )


def omop_visit_occurrence(encounter: DataFrame, key: KeyFn = stable_key) -> DataFrame:
    return encounter.select(
        _key("encounter_id", key).alias("visit_occurrence_id"),
        _key("patient_id", key).alias("person_id"),
        F.col("encounter_id").alias("fhir_encounter_id"),
        F.col("encounter_class").alias("visit_concept_code"),
        F.col("encounter_type_display").alias("visit_source_value"),
        F.col("start_datetime").alias("visit_start_datetime"),
        F.col("end_datetime").alias("visit_end_datetime"),
    )


def omop_condition_occurrence(condition: DataFrame, key: KeyFn = stable_key, keep: Sequence[str] = ()) -> DataFrame:
    return condition.select(
        _key("condition_id", key).alias("condition_occurrence_id"),
        _key("patient_id", key).alias("person_id"),
        _key("encounter_id", key).alias("visit_occurrence_id"),
        F.col("condition_code").alias("condition_source_code"),
        F.col("condition_display").alias("condition_source_value"),
        F.coalesce(F.nullif(F.col("onset_datetime"), F.lit("")), F.col("recorded_date")).alias(
            "condition_start_datetime"
        ),
        *keep,
    )


def omop_measurement(observation: DataFrame, key: KeyFn = stable_key, keep: Sequence[str] = ()) -> DataFrame:
    return observation.select(
        _key("observation_id", key).alias("measurement_id"),
        _key("patient_id", key).alias("person_id"),
        _key("encounter_id", key).alias("visit_occurrence_id"),
        F.col("observation_code").alias("measurement_source_code"),
        F.col("observation_display").alias("measurement_source_value"),
        F.col("effective_datetime").alias("measurement_datetime"),
        F.col("value_number").alias("value_as_number"),
        F.col("value_unit").alias("unit_source_value"),
        *keep,
    )


def omop_drug_exposure(medication: DataFrame, key: KeyFn = stable_key, keep: Sequence[str] = ()) -> DataFrame:
    return medication.select(
        _key("medication_request_id", key).alias("drug_exposure_id"),
        _key("patient_id", key).alias("person_id"),
        _key("encounter_id", key).alias("visit_occurrence_id"),
        F.col("medication_code").alias("drug_source_code"),
        F.col("medication_display").alias("drug_source_value"),
        F.col("authored_on").alias("drug_exposure_start_datetime"),
        *keep,
    )


def omop_procedure_occurrence(procedure: DataFrame, key: KeyFn = stable_key, keep: Sequence[str] = ()) -> DataFrame:
    return procedure.select(
        _key("procedure_id", key).alias("procedure_occurrence_id"),
        _key("patient_id", key).alias("person_id"),
        _key("encounter_id", key).alias("visit_occurrence_id"),
        F.col("procedure_code").alias("procedure_source_code"),
        F.col("procedure_display").alias("procedure_source_value"),
        F.col("performed_datetime").alias("procedure_datetime"),
        *keep,
    )


def omop_payer_plan_period(claim: DataFrame, key: KeyFn = stable_key) -> DataFrame:
    return claim.select(
        _key("claim_id", key).alias("payer_plan_period_id"),
        _key("patient_id", key).alias("person_id"),
        F.col("claim_type_display").alias("payer_source_value"),
        F.col("claim_type_code").alias("plan_source_value"),
        F.col("created_date").alias("period_start_date"),
    )


MAPPERS = {
    "omop_person": omop_person,
    "omop_visit_occurrence": omop_visit_occurrence,
    "omop_condition_occurrence": omop_condition_occurrence,
    "omop_measurement": omop_measurement,
    "omop_drug_exposure": omop_drug_exposure,
    "omop_procedure_occurrence": omop_procedure_occurrence,
    "omop_payer_plan_period": omop_payer_plan_period,
}


def omop_tables(silver, key: KeyFn = stable_key) -> dict[str, DataFrame]:
    """The seven tables. ``key`` is the surrogate key: the 31-bit ``stable_key`` by
    default, or ``wide_key`` (60 bits) where 31-bit keys would collide too often."""
    return {name: MAPPERS[name](silver[OMOP_SOURCES[name][0]], key) for name in OMOP_TABLES}


# Date texts of clinical records: (Silver table, its date columns).
DATED = [
    ("silver_encounter", ["start_datetime", "end_datetime"]),
    ("silver_condition", ["onset_datetime", "recorded_date"]),
    ("silver_observation", ["effective_datetime"]),
    ("silver_medication", ["authored_on"]),
    ("silver_procedure", ["performed_datetime"]),
]


def omop_observation_period(silver, key: KeyFn = stable_key) -> DataFrame:
    """Per known patient with a dated record, the first and last day on record, as written.
    Records are reduced to one row per patient before they meet the patients."""
    days = None
    for table, columns in DATED:
        dates = [calendar_date(F.col(c)) for c in columns]
        rows = silver[table].select(
            "patient_id",
            (F.least(*dates) if len(dates) > 1 else dates[0]).alias("first_day"),
            (F.greatest(*dates) if len(dates) > 1 else dates[0]).alias("last_day"),
        )
        days = rows if days is None else days.unionByName(rows)
    spans = (
        days.where(F.col("first_day").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    known = silver["silver_patient"].where(F.nullif("patient_id", F.lit("")).isNotNull()).select("patient_id")
    return spans.join(known, "patient_id", "left_semi").select(
        F.col("patient_id").alias("fhir_patient_id"),
        _key("patient_id", key).alias("person_id"),
        F.col("first_day").alias("observation_period_start_date"),
        F.col("last_day").alias("observation_period_end_date"),
    )


def omop_key_collisions(silver, key: KeyFn = stable_key) -> DataFrame:
    """Surrogate keys reached by two or more distinct non-empty source ids, per OMOP
    table, with those ids sorted. Ids are made distinct first; only colliding keys
    (a few per million ids) ever collect their id lists."""
    parts = []
    for name in OMOP_TABLES:
        source, _, id_col = OMOP_SOURCES[name]
        ids = (
            silver[source]
            .where(F.nullif(F.col(id_col), F.lit("")).isNotNull())
            .select(F.col(id_col).alias("source_id"))
            .distinct()
        )
        keyed = ids.select(F.lit(name).alias("omop_table"), key(F.col("source_id")).alias("surrogate_key"), "source_id")
        parts.append(keyed)
    keyed = parts[0]
    for p in parts[1:]:
        keyed = keyed.unionByName(p)
    counts = keyed.groupBy("omop_table", "surrogate_key").agg(F.count(F.lit(1)).alias("source_id_count"))
    colliding = counts.where(F.col("source_id_count") >= 2)
    return (
        keyed.join(colliding, ["omop_table", "surrogate_key"], "left_semi")
        .groupBy("omop_table", "surrogate_key")
        .agg(
            F.count(F.lit(1)).alias("source_id_count"),
            F.array_sort(F.collect_list("source_id")).alias("source_ids"),
        )
    )
