"""Queries agree with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from clinicflow.operators.bronze import INGESTION_AUDIT_BY_TYPE_SQL
from clinicflow.operators.gold import (
    GOLD_CLAIM_COST_SUMMARY_SQL,
    GOLD_CONDITION_PREVALENCE_BY_PATIENTS_SQL,
    GOLD_CONDITION_PREVALENCE_SQL,
    GOLD_ENCOUNTER_UTILIZATION_SQL,
    GOLD_MEDICATION_USAGE_SQL,
    GOLD_PATIENT_SUMMARY_SQL,
    GOLD_POPULATION_HEALTH_COHORT_SQL,
    PATIENT_LINKED_CONDITION_SQL,
)
from clinicflow.operators.quality import (
    CLAIM_AMOUNT_NON_NEGATIVE_SQL,
    DUPLICATE_RESOURCE_CHECK_SQL,
    OBSERVATION_HAS_CODE_SQL,
)
from clinicflow.operators.silver import SILVER_CLAIM_SQL, SILVER_OBSERVATION_SQL
from clinicflow.plans import queries as Q
from clinicflow.sources.documents import JSON_DOCUMENTS_SQL, NDJSON_DOCUMENTS_SQL
from clinicflow.sources.listing import LANDING_FILE_LISTING_SQL, SOURCE_RESOURCE_CENSUS_SQL
from tests.helpers import assert_same_bag

CASES = {
    "landing_file_listing": LANDING_FILE_LISTING_SQL,
    "source_resource_census": SOURCE_RESOURCE_CENSUS_SQL,
    "ndjson_documents": NDJSON_DOCUMENTS_SQL,
    "json_documents": JSON_DOCUMENTS_SQL,
    "ingestion_audit_by_type": INGESTION_AUDIT_BY_TYPE_SQL,
    "duplicate_resource_check": DUPLICATE_RESOURCE_CHECK_SQL,
    "gold_encounter_utilization": GOLD_ENCOUNTER_UTILIZATION_SQL,
    "patient_linked_condition": PATIENT_LINKED_CONDITION_SQL,
    "gold_condition_prevalence": GOLD_CONDITION_PREVALENCE_SQL,
    "gold_condition_prevalence_by_patients": GOLD_CONDITION_PREVALENCE_BY_PATIENTS_SQL,
    "gold_claim_cost_summary": GOLD_CLAIM_COST_SUMMARY_SQL,
    "gold_medication_usage": GOLD_MEDICATION_USAGE_SQL,
    "gold_patient_summary": GOLD_PATIENT_SUMMARY_SQL,
    "gold_population_health_cohort": GOLD_POPULATION_HEALTH_COHORT_SQL,
    "silver_claim": SILVER_CLAIM_SQL,
    "claim_amount_non_negative": CLAIM_AMOUNT_NON_NEGATIVE_SQL,
    "silver_observation": SILVER_OBSERVATION_SQL,
    "observation_has_code": OBSERVATION_HAS_CODE_SQL,
}


@pytest.fixture(scope="module")
def duck(dataset):
    folder = dataset[0]
    con = duckdb.connect()
    for table in ("fhir_ndjson_lines", "fhir_json_files", "concept_vocabulary"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, name):
    folder, con = duck
    expected = con.execute(CASES[name]).fetchall()
    got = getattr(Q, name)(spark, folder).collect()
    assert_same_bag(got, expected)
