"""Output schemas of the published tables, as DDL strings."""

from __future__ import annotations

TABLE_SCHEMAS = {
    "bronze_fhir_resources": "batch_id string, source_file string, resource_type string, resource_id string, "
    "raw_resource_json string, raw_hash string, parse_status string, ingested_at timestamp",
    "bronze_rejected_records": "batch_id string, source_file string, resource_type string, resource_id string, "
    "raw_resource_json string, raw_hash string, parse_status string, error_message string, ingested_at timestamp",
    "bronze_ingestion_audit": "batch_id string, source_file_count bigint, resource_count bigint, "
    "resource_type string, resource_type_count bigint, ingested_at timestamp",
    "silver_patient": "patient_id string, mrn string, first_name string, last_name string, gender string, "
    "birth_date string, deceased boolean, city string, state string, postal_code string",
    "silver_encounter": "encounter_id string, patient_id string, status string, encounter_class string, "
    "encounter_type_code string, encounter_type_display string, start_datetime string, end_datetime string, "
    "service_provider_id string",
    "silver_condition": "condition_id string, patient_id string, encounter_id string, clinical_status string, "
    "condition_code string, condition_system string, condition_display string, onset_datetime string, "
    "recorded_date string",
    "silver_observation": "observation_id string, patient_id string, encounter_id string, status string, "
    "observation_code string, observation_system string, observation_display string, "
    "effective_datetime string, value_number double, value_unit string",
    "silver_medication": "medication_request_id string, patient_id string, encounter_id string, status string, "
    "intent string, authored_on string, medication_code string, medication_system string, "
    "medication_display string",
    "silver_claim": "claim_id string, patient_id string, status string, claim_type_code string, "
    "claim_type_display string, created_date string, provider_id string, amount double, currency string",
    "silver_procedure": "procedure_id string, patient_id string, encounter_id string, status string, "
    "procedure_code string, procedure_system string, procedure_display string, performed_datetime string",
    "silver_provider": "provider_id string, provider_type string, provider_name string, city string, state string",
    "quality_check_results": "batch_id string, check_name string, table_name string, failed_count bigint, "
    "status string, checked_at timestamp",
    "quality_failed_records": "batch_id string, check_name string, table_name string, failed_record_json string, "
    "checked_at timestamp",
    "quality_run_summary": "batch_id string, checks_run bigint, checks_passed bigint, checks_failed bigint, "
    "failed_record_count bigint, checked_at timestamp",
    "omop_person": "person_id bigint, fhir_patient_id string, gender_source_value string, year_of_birth int, "
    "birth_datetime string, race_source_value string, ethnicity_source_value string, "
    "location_source_value string",
    "omop_visit_occurrence": "visit_occurrence_id bigint, person_id bigint, fhir_encounter_id string, "
    "visit_concept_code string, visit_source_value string, visit_start_datetime string, "
    "visit_end_datetime string",
    "omop_condition_occurrence": "condition_occurrence_id bigint, person_id bigint, visit_occurrence_id bigint, "
    "condition_source_code string, condition_source_value string, condition_start_datetime string",
    "omop_measurement": "measurement_id bigint, person_id bigint, visit_occurrence_id bigint, "
    "measurement_source_code string, measurement_source_value string, measurement_datetime string, "
    "value_as_number double, unit_source_value string",
    "omop_drug_exposure": "drug_exposure_id bigint, person_id bigint, visit_occurrence_id bigint, "
    "drug_source_code string, drug_source_value string, drug_exposure_start_datetime string",
    "omop_procedure_occurrence": "procedure_occurrence_id bigint, person_id bigint, visit_occurrence_id bigint, "
    "procedure_source_code string, procedure_source_value string, procedure_datetime string",
    "omop_payer_plan_period": "payer_plan_period_id bigint, person_id bigint, payer_source_value string, "
    "plan_source_value string, period_start_date string",
    "gold_patient_summary": "patient_id string, age_group string, gender string, condition_count bigint, "
    "encounter_count bigint, medication_count bigint, valid_claim_amount double",
    "gold_condition_prevalence": "condition_display string, age_group string, patient_count bigint",
    "gold_encounter_utilization": "encounter_month string, encounter_count bigint",
    "gold_claim_cost_summary": "condition_display string, claim_count bigint, total_claim_amount double, "
    "average_claim_amount double",
    "gold_medication_usage": "medication_display string, condition_display string, request_count bigint",
    "gold_population_health_cohort": "patient_id string, age_group string, gender string, cohort_reason string",
}

OMOP_SCHEMAS = {name: ddl for name, ddl in TABLE_SCHEMAS.items() if name.startswith("omop_")}
