"""Ready-made queries over a folder of landing tables.

Each function takes ``(spark, folder)``, reads ``fhir_ndjson_lines``,
``fhir_json_files`` (and ``concept_vocabulary`` where needed) from that folder and
returns the query's DataFrame with the default run parameters (``RunConfig()``:
as-of date 2026-06-17).

The queries named after a table of the lakehouse store that table and return what they
stored. They take a ``TableStore``, whose earlier table of that name they replace; without
one they write to a fresh folder inside the session's shared checkpoint directory
(``spark.checkpoint.dir``), as all queries do that store something.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.functions.dates import timestamp_lit
from clinicflow.functions.hashing import small_batches
from clinicflow.operators import bronze as B
from clinicflow.operators import gold as G
from clinicflow.operators import quality as Q
from clinicflow.operators import reports as R
from clinicflow.operators.drift import unknown_field_report as _unknown_field_report
from clinicflow.operators.encounters import encounter_length_of_stay as _encounter_length_of_stay
from clinicflow.operators.encounters import inpatient_readmissions as _inpatient_readmissions
from clinicflow.operators.history import resource_version_history as _resource_version_history
from clinicflow.operators.messages import admission_message_load as _admission_message_load
from clinicflow.operators.observations import observation_value_summary as _observation_value_summary
from clinicflow.operators.omop import DATED, MAPPERS
from clinicflow.operators.omop import omop_key_collisions as _omop_key_collisions
from clinicflow.operators.omop import omop_observation_period as _omop_observation_period
from clinicflow.operators.silver import public
from clinicflow.operators.vocabulary import condition_concept_mapping as _condition_concept_mapping
from clinicflow.operators.vocabulary import unmapped_source_codes as _unmapped_source_codes
from clinicflow.plans import jobs
from clinicflow.plans.incremental import load_new_files, table_counts
from clinicflow.plans.layers import Layers, build
from clinicflow.plans.validated import validated_silver_job as _validated_silver_job
from clinicflow.sinks.catalog import create_omop_tables as _create_omop_tables
from clinicflow.sinks.catalog import described_tables
from clinicflow.sinks.catalog import publish_tables as _publish_tables
from clinicflow.sinks.scratch import shared_dir
from clinicflow.sinks.store import TableStore
from clinicflow.sources import documents as D
from clinicflow.sources import listing as L
from clinicflow.sources.landing import Landing, read_landing_tables, read_vocabulary

CONFIG = RunConfig()
OBSERVATION = "Observation"


def fresh_store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, f"{shared_dir(spark)}/clinicflow/{name}-{uuid.uuid4().hex}")


def layers(spark: SparkSession, folder: str) -> Layers:
    return build(spark, read_landing_tables(spark, folder), CONFIG)


@contextmanager
def shared_layers(spark: SparkSession, folder: str, silver: list[str] | None = None) -> Iterator[Layers]:
    """Layers whose Silver tables (``silver``, default all) come from one stored parse, for
    queries that read several of them. The parse is deleted at the end, so results must be
    stored before."""
    root = f"{shared_dir(spark)}/clinicflow/parsed-{uuid.uuid4().hex}"
    try:
        yield build(spark, read_landing_tables(spark, folder), CONFIG, materialize_at=root, materialize=silver)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored_table(spark: SparkSession, name: str, df: DataFrame, store: TableStore | None = None) -> DataFrame:
    """``df`` stored as table ``name``, in place of an earlier one, and read back."""
    store = store or fresh_store(spark, "tables")
    with small_batches(spark):
        store.write(name, df)
    return store.read(name, df.schema)


def _silver(spark: SparkSession, folder: str):
    return layers(spark, folder).silver


# The Silver tables of queries that read three or more.
_CHECKED = ["silver_patient", "silver_encounter", "silver_condition", "silver_observation", "silver_medication", "silver_claim", "silver_procedure"]
_WIDE = {
    "gold_patient_summary": ["silver_patient", "silver_condition", "silver_encounter", "silver_medication", "silver_claim"],
    "quality_check_results": _CHECKED,
    "quality_failed_records": _CHECKED,
    "quality_run_summary": _CHECKED,
}


def _table(spark: SparkSession, folder: str, name: str, store: TableStore | None) -> DataFrame:
    if name not in _WIDE:
        return stored_table(spark, name, layers(spark, folder).tables()[name], store)
    with shared_layers(spark, folder, _WIDE[name]) as lay:
        return stored_table(spark, name, lay.tables()[name], store)


def _table_query(name: str):
    def query(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
        return _table(spark, folder, name, store)

    query.__name__ = name
    query.__doc__ = f"Stores the {name} table of the landing data in ``folder`` and returns it."
    return query


# Sources -------------------------------------------------------------------------


def landing_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_file_listing(read_landing_tables(spark, folder))


def json_documents(spark: SparkSession, folder: str) -> DataFrame:
    return D.json_documents(read_landing_tables(spark, folder).files)


def ndjson_documents(spark: SparkSession, folder: str) -> DataFrame:
    return D.ndjson_documents(read_landing_tables(spark, folder).lines)


def source_resource_census(spark: SparkSession, folder: str) -> DataFrame:
    return L.source_resource_census(read_landing_tables(spark, folder))


# Bronze --------------------------------------------------------------------------


def unbundled_resources(spark: SparkSession, folder: str) -> DataFrame:
    docs = D.parsed_documents(read_landing_tables(spark, folder))
    return B.unbundled_resources(B.unbundle(docs, hash_mode="none"))


bronze_fhir_resources = _table_query("bronze_fhir_resources")
bronze_rejected_records = _table_query("bronze_rejected_records")
bronze_ingestion_audit = _table_query("bronze_ingestion_audit")


def ingestion_audit_by_type(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return B.ingestion_audit_by_type(lay.bronze_public(), lay.rejected)


def approx_ingestion_audit_by_type(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return B.approx_ingestion_audit_by_type(lay.bronze_public(), lay.rejected)


def resources_of_type(spark: SparkSession, folder: str, resource_type: str = OBSERVATION) -> DataFrame:
    """Bronze rows of one type; only documents that may hold it are hashed."""
    documents = D.parsed_documents(read_landing_tables(spark, folder), [resource_type])
    return B.resources_of_type(B.bronze_fhir_resources(B.unbundle(documents), CONFIG), resource_type)


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    unhashed = build(spark, read_landing_tables(spark, folder), CONFIG, hash_mode="none")
    return _unknown_field_report(spark, unhashed.bronze_public())


def resource_version_history(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Stores every version of each resource with the period in which it was current."""
    history = _resource_version_history(layers(spark, folder).resources)
    return stored_table(spark, "resource_version_history", history, store)


def admission_message_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Stores the resources of admission messages, linked to their patient and encounter."""
    documents = D.parsed_documents(read_landing_tables(spark, folder), ["message"], whole=True)
    return stored_table(spark, "admission_message_resources", _admission_message_load(documents), store)


def named_file_load(spark: SparkSession, folder: str, source_files: list[str] | None = None) -> DataFrame:
    """Resources and invalid documents of the named files, whatever their suffix; by default of
    all files that the other loads skip."""
    return B.load_outcome(D.named_documents(read_landing_tables(spark, folder), source_files))


# Silver --------------------------------------------------------------------------


silver_patient = _table_query("silver_patient")
silver_encounter = _table_query("silver_encounter")
silver_condition = _table_query("silver_condition")
silver_observation = _table_query("silver_observation")
silver_medication = _table_query("silver_medication")
silver_claim = _table_query("silver_claim")
silver_procedure = _table_query("silver_procedure")
silver_provider = _table_query("silver_provider")


# Quality -------------------------------------------------------------------------


def _check(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        lay = layers(spark, folder)
        bronze = lay.bronze_public() if name == "duplicate_resource_check" else None
        return Q.run_check(name, bronze, lay.silver, CONFIG.as_of)

    query.__name__ = name
    query.__doc__ = f"Violations of the {name} check."
    return query


patient_id_not_null = _check("patient_id_not_null")
patient_birth_date_valid = _check("patient_birth_date_valid")
encounter_has_patient = _check("encounter_has_patient")
condition_has_patient = _check("condition_has_patient")
observation_has_code = _check("observation_has_code")
claim_amount_non_negative = _check("claim_amount_non_negative")
duplicate_resource_check = _check("duplicate_resource_check")


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical rows citing an unknown encounter (five Silver tables, one stored parse)."""
    name = "referential_integrity_check"
    with shared_layers(spark, folder, ["silver_encounter", *(table for table, _ in Q.ENCOUNTER_REFERENCING)]) as lay:
        return stored_table(spark, name, Q.run_check(name, None, lay.silver, CONFIG.as_of))


quality_check_results = _table_query("quality_check_results")
quality_failed_records = _table_query("quality_failed_records")


quality_run_summary = _table_query("quality_run_summary")


# OMOP ----------------------------------------------------------------------------


omop_person = _table_query("omop_person")
omop_visit_occurrence = _table_query("omop_visit_occurrence")
omop_condition_occurrence = _table_query("omop_condition_occurrence")
omop_measurement = _table_query("omop_measurement")
omop_drug_exposure = _table_query("omop_drug_exposure")
omop_procedure_occurrence = _table_query("omop_procedure_occurrence")
omop_payer_plan_period = _table_query("omop_payer_plan_period")


def omop_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    with shared_layers(spark, folder) as lay:
        return stored_table(spark, "omop_key_collisions", _omop_key_collisions(lay.public_silver))


def omop_observation_period(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Stores the first and last day on record of each known patient."""
    with shared_layers(spark, folder, ["silver_patient", *(table for table, _ in DATED)]) as lay:
        return stored_table(spark, "omop_observation_period", _omop_observation_period(lay.silver), store)


def create_omop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ``omop_person`` in a new catalog namespace, creates the other OMOP tables empty
    beside it, and describes all seven."""
    namespace = "clinicflow_" + uuid.uuid4().hex[:12]
    location = fresh_store(spark, "omop").root
    person = MAPPERS["omop_person"](public(_silver(spark, folder)["silver_patient"]))
    _publish_tables(spark, {"omop_person": person}, namespace, location=location)
    return described_tables(spark, namespace, _create_omop_tables(spark, namespace, location=location))


# Gold ----------------------------------------------------------------------------


def latest_patient_record(spark: SparkSession, folder: str) -> DataFrame:
    return G.latest_patient_record(_silver(spark, folder)["silver_patient"])


def patient_linked_condition(spark: SparkSession, folder: str) -> DataFrame:
    return G.patient_linked_condition(_silver(spark, folder)["silver_condition"])


gold_patient_summary = _table_query("gold_patient_summary")


def gold_patient_summary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's claims in total per currency, never added across currencies."""
    s = _silver(spark, folder)
    return G.gold_patient_summary_by_currency(s["silver_claim"], G.latest_patient_record(s["silver_patient"]))


gold_condition_prevalence = _table_query("gold_condition_prevalence")


def gold_condition_prevalence_by_patients(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    latest = G.latest_patient_record(s["silver_patient"])
    return G.gold_condition_prevalence_by_patients(s["silver_condition"], latest, CONFIG.as_of)


def approx_condition_prevalence_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates the known patients per condition and age group from stored sketches."""
    s = _silver(spark, folder)
    latest = stored_table(spark, "latest_patient_record", G.latest_patient_record(s["silver_patient"]))
    sketches = G.condition_patient_sketches(s["silver_condition"], latest, CONFIG.as_of)
    return G.approx_condition_prevalence_patients(stored_table(spark, "condition_patient_sketches", sketches))


gold_encounter_utilization = _table_query("gold_encounter_utilization")
gold_claim_cost_summary = _table_query("gold_claim_cost_summary")


def gold_claim_cost_all_conditions(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return G.gold_claim_cost_all_conditions(s["silver_claim"], s["silver_condition"])


gold_medication_usage = _table_query("gold_medication_usage")


def gold_medication_usage_all_conditions(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return G.gold_medication_usage_all_conditions(s["silver_medication"], s["silver_condition"])


gold_population_health_cohort = _table_query("gold_population_health_cohort")


def cohort_matching_reasons(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    latest = G.latest_patient_record(s["silver_patient"])
    return G.gold_population_health_cohort(latest, s["silver_condition"], CONFIG.as_of, reasons="matching")


def observation_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _observation_value_summary(public(_silver(spark, folder)["silver_observation"]))


def encounter_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    return _encounter_length_of_stay(public(_silver(spark, folder)["silver_encounter"]))


def inpatient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return _inpatient_readmissions(_silver(spark, folder)["silver_encounter"])


# Vocabulary ----------------------------------------------------------------------


def condition_concept_mapping(spark: SparkSession, folder: str) -> DataFrame:
    condition = public(_silver(spark, folder)["silver_condition"])
    return _condition_concept_mapping(condition, read_vocabulary(spark, folder), CONFIG.as_of)


def unmapped_source_codes(spark: SparkSession, folder: str) -> DataFrame:
    tables = ["silver_condition", "silver_observation", "silver_medication", "silver_procedure"]
    with shared_layers(spark, folder, tables) as lay:
        codes = _unmapped_source_codes(lay.public_silver, read_vocabulary(spark, folder), CONFIG.as_of)
        return stored_table(spark, "unmapped_source_codes", codes)


# Reports -------------------------------------------------------------------------


def report_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_top_conditions(gold_condition_prevalence(spark, folder))


def report_encounters_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_encounters_by_month(gold_encounter_utilization(spark, folder))


def report_claim_cost(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_claim_cost(gold_claim_cost_summary(spark, folder))


def report_medication_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_medication_usage(gold_medication_usage(spark, folder))


def report_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_cohort(gold_population_health_cohort(spark, folder))


def report_quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_quality_gates(quality_check_results(spark, folder))


# Stored runs ---------------------------------------------------------------------


def bronze_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "bronze")
    return jobs.bronze_ingest_job(spark, read_landing_tables(spark, folder), store, CONFIG)


def _staged(spark: SparkSession, folder: str, name: str) -> TableStore:
    store = fresh_store(spark, name)
    jobs.bronze_ingest_job(spark, read_landing_tables(spark, folder), store, CONFIG)
    return store


def silver_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.silver_parse_job(spark, _staged(spark, folder, "silver"))


def quality_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    store = _staged(spark, folder, "quality")
    jobs.silver_parse_job(spark, store)
    return jobs.quality_checks_job(spark, store, CONFIG)


def omop_build_job(spark: SparkSession, folder: str) -> DataFrame:
    store = _staged(spark, folder, "omop")
    jobs.silver_parse_job(spark, store)
    return jobs.omop_build_job(spark, store)


def omop_standard_concepts_job(spark: SparkSession, folder: str) -> DataFrame:
    store = _staged(spark, folder, "concepts")
    jobs.silver_parse_job(spark, store)
    return jobs.omop_standard_concepts_job(store, read_vocabulary(spark, folder), CONFIG)


def validated_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    store = _staged(spark, folder, "validated")
    jobs.silver_parse_job(spark, store)
    return _validated_silver_job(store, CONFIG)


def incremental_lakehouse_load(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 5, 1)
) -> DataFrame:
    """Loads what landed before ``cutoff`` (UTC), then the rest, and returns the rows of each
    table after both loads."""
    store = fresh_store(spark, "incremental")
    landing = read_landing_tables(spark, folder)
    early = F.col("landed_at") < timestamp_lit(cutoff)
    load_new_files(spark, Landing(lines=landing.lines.where(early), files=landing.files.where(early)), store, CONFIG)
    before = stored_table(spark, "rows_before", table_counts(store), store)
    load_new_files(spark, landing, store, CONFIG.with_batch(CONFIG.batch_id + "-2"))
    after = table_counts(store).withColumnRenamed("row_count", "rows_after")
    return before.withColumnRenamed("row_count", "rows_before").join(after, "table_name")


def gold_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    store = _staged(spark, folder, "gold")
    jobs.silver_parse_job(spark, store)
    return jobs.gold_publish_job(spark, store, CONFIG)


def _full_run(spark: SparkSession, folder: str, name: str, export: bool) -> tuple[TableStore, DataFrame]:
    store = fresh_store(spark, name)
    export_dir = f"{store.root}/export" if export else None
    summary = jobs.fhir_lakehouse_run(
        spark, read_landing_tables(spark, folder), store, CONFIG, source=folder, export_dir=export_dir
    )
    return store, summary


def fhir_lakehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    return _full_run(spark, folder, "run", export=True)[1]


def run_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _full_run(spark, folder, "counts", export=False)
    return store.read(jobs.RUN_TABLE_COUNTS)


def layer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _full_run(spark, folder, "metrics", export=False)
    return jobs.layer_metrics(store.read(jobs.RUN_TABLE_COUNTS), store.read("quality_run_summary"))


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _full_run(spark, folder, "publish", export=False)
    namespace = "clinicflow_" + uuid.uuid4().hex[:12]
    return _publish_tables(spark, jobs.public_tables(store), namespace, location=f"{store.root}/catalog")
