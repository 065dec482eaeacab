"""Silver flattening rules on hand-built resources (all made up for the tests)."""

from __future__ import annotations

import json


from clinicflow.config import RunConfig
from clinicflow.functions.hashing import document_hashes
from clinicflow.plans.layers import build
from tests import builders as b


def silver(spark, *resources, hash_mode="python"):
    land = b.landing(spark, ndjson={"s.ndjson": [json.dumps(r) for r in resources]})
    return build(spark, land, RunConfig(), hash_mode=hash_mode)


def test_patient_fields(spark):
    lay = silver(
        spark,
        {
            "resourceType": "Patient",
            "id": "p1",
            "identifier": [{"type": {"text": "Insurance"}, "value": "I-1"}, {"type": {"text": "MRN"}, "value": "M-1"}],
            "name": [{"given": ["Ana", "Lu"], "family": "Ruiz"}],
            "address": [{"city": "Oslo", "state": "ca", "postalCode": "0150"}],
        },
        {"resourceType": "Patient", "id": "p2", "identifier": [{"value": "X"}], "deceasedBoolean": True},
    )
    rows = {r.patient_id: r for r in lay.tables()["silver_patient"].collect()}
    assert (rows["p1"].mrn, rows["p1"].first_name, rows["p1"].last_name, rows["p1"].deceased) == ("M-1", "Ana", "Ruiz", False)
    assert (rows["p1"].city, rows["p1"].state, rows["p1"].postal_code) == ("Oslo", "ca", "0150")
    assert rows["p2"].mrn is None and rows["p2"].deceased is True
    person = {r.fhir_patient_id: r for r in lay.tables()["omop_person"].collect()}
    assert person["p1"].location_source_value == "Oslo, ca" and person["p2"].location_source_value == ""


def test_concept_fallbacks(spark):
    lay = silver(
        spark,
        {"resourceType": "Condition", "id": "c1", "code": {"text": "Only text"}, "clinicalStatus": {"text": "active"}},
        {
            "resourceType": "Condition",
            "id": "c2",
            "code": {"coding": [{"system": "s", "code": "k"}], "text": "Has text"},
            "clinicalStatus": {"coding": [{"code": "resolved"}]},
        },
        {
            "resourceType": "MedicationRequest",
            "id": "m1",
            "medicationCodeableConcept": {"coding": [{"code": "rx"}], "text": "Drug text"},
        },
        {"resourceType": "MedicationRequest", "id": "m2", "medicationReference": {"reference": "Medication/1"}},
    )
    cond = {r.condition_id: r for r in lay.tables()["silver_condition"].collect()}
    assert (cond["c1"].condition_display, cond["c1"].condition_code, cond["c1"].clinical_status) == ("Only text", None, "active")
    assert (cond["c2"].condition_display, cond["c2"].condition_code, cond["c2"].clinical_status) == (None, "k", "resolved")
    meds = {r.medication_request_id: r for r in lay.tables()["silver_medication"].collect()}
    assert meds["m1"].medication_display == "Drug text" and meds["m1"].medication_code == "rx"
    assert meds["m2"].medication_display is None and meds["m2"].medication_code is None


def test_providers_and_amounts(spark):
    lay = silver(
        spark,
        {"resourceType": "Practitioner", "id": "d1", "name": [{"given": ["Mia", "", "Jo"], "family": "Lee", "prefix": ["Dr"]}]},
        {"resourceType": "Practitioner", "id": "d2"},
        {"resourceType": "Organization", "id": "o1", "name": "Clinic", "address": [{"city": "Bergen", "state": "NO"}]},
        {"resourceType": "Claim", "id": "k1", "patient": "Patient/p1", "total": {"value": "12.5", "currency": "EUR"}},
        {"resourceType": "Claim", "id": "k2", "patient": {"reference": "Patient/p1"}, "total": {"value": "abc"}},
        {"resourceType": "Observation", "id": "o1", "valueQuantity": {"value": "<5", "code": "mg"}},
    )
    prov = {r.provider_id: r for r in lay.tables()["silver_provider"].collect()}
    assert prov["d1"].provider_name == "Mia Jo Lee" and prov["d2"].provider_name == ""
    assert (prov["o1"].provider_name, prov["o1"].city, prov["d1"].city) == ("Clinic", "Bergen", None)
    claims = {r.claim_id: r for r in lay.tables()["silver_claim"].collect()}
    assert (claims["k1"].amount, claims["k1"].patient_id, claims["k1"].currency) == (12.5, "p1", "EUR")
    assert claims["k2"].amount is None
    obs = lay.tables()["silver_observation"].collect()[0]
    assert obs.value_number is None and obs.value_unit == "mg"


def test_encounter_references(spark):
    lay = silver(
        spark,
        b.encounter("e1", "p1"),
        {"resourceType": "Procedure", "id": "x1", "subject": {"reference": "Patient/p1"}, "encounter": {"reference": "Encounter/zz"}},
        {"resourceType": "Procedure", "id": "x2", "subject": {"reference": "Patient/p1"}},
        {"resourceType": "Procedure", "id": "x3", "encounter": {"reference": "Encounter/e1"}},
    )
    from clinicflow.operators.quality import referential_integrity_check

    bad = referential_integrity_check(lay.silver).collect()
    assert [(r.source_table, r.record_id) for r in bad] == [("silver_procedure", "x1")]
    assert json.loads(bad[0].failed_record_json)["performed_datetime"] is None
    visits = {r.procedure_source_code: r for r in lay.tables()["omop_procedure_occurrence"].collect()}
    assert len(visits) == 1
    keys = {r.procedure_occurrence_id: r.visit_occurrence_id for r in lay.tables()["omop_procedure_occurrence"].collect()}
    assert sum(v is None for v in keys.values()) == 1


def test_hash_modes(spark):
    res = {"resourceType": "Observation", "id": "o1", "valueQuantity": {"value": 20.0}, "note": "é"}
    python_rows = silver(spark, res).bronze_public().collect()
    assert python_rows[0].raw_hash == document_hashes(json.dumps(res))[0]
    assert python_rows[0].raw_resource_json == json.dumps(res, separators=(",", ":"))
    variant_rows = silver(spark, res, hash_mode="variant").bronze_public().select("raw_hash").collect()
    reordered = silver(spark, dict(reversed(list(res.items()))), hash_mode="variant").bronze_public()
    assert variant_rows[0].raw_hash == reordered.select("raw_hash").collect()[0].raw_hash
    plan = silver(spark, res, hash_mode="variant").bronze_public()._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan
