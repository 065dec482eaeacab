"""Every query over the landing tables agrees with the brute-force model."""

from __future__ import annotations

import json

import pytest

from clinicflow.plans import queries as Q
from tests import model as M
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module")
def expected(dataset):
    folder, lines, files = dataset
    docs = M.documents(lines, files)
    resources = M.unbundle(docs)
    bronze = M.bronze(resources)
    silver = M.silver(bronze)
    return {
        "folder": folder,
        "lines": lines,
        "files": files,
        "docs": docs,
        "resources": resources,
        "bronze": bronze,
        "silver": silver,
        "gold": M.gold(silver),
        "quality": M.quality(bronze, silver),
    }


def test_ndjson_documents(spark, expected):
    got = Q.ndjson_documents(spark, expected["folder"]).collect()
    assert_same_bag(got, M.ndjson_documents(expected["lines"]))


def test_json_documents(spark, expected):
    got = Q.json_documents(spark, expected["folder"]).collect()
    assert_same_bag(got, M.json_documents(expected["files"]))


def same_value(v):
    """A JSON value with every number as a float, so that 20 and 20.0 compare equal."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [same_value(x) for x in v]
    return {k: same_value(x) for k, x in v.items()}


def canon(v):
    return json.dumps(same_value(v), sort_keys=True)


def test_unbundled_resources(spark, expected):
    got = [
        (r.source_file, r.position, r.entry_index, r.resource_type, r.resource_id, canon(json.loads(r.resource_json)))
        for r in Q.unbundled_resources(spark, expected["folder"]).collect()
    ]
    want = [
        (f, p, i, M.rtype(res), M.text_of(res.get("id")) if isinstance(res, dict) else None, canon(res))
        for f, p, i, res, _t, _k in expected["resources"]
    ]
    assert_same_bag(got, want)


def test_bronze_fhir_resources(spark, expected):
    rows = Q.bronze_fhir_resources(spark, expected["folder"]).collect()
    got = [(r.source_file, r.resource_type, r.resource_id, r.raw_hash, r.parse_status) for r in rows]
    want = [(f, t, i, h, "parsed") for f, t, i, _res, h, _o in expected["bronze"]]
    assert_same_bag(got, want)
    by_hash = {h: res for _f, _t, _i, res, h, _o in expected["bronze"]}
    for r in rows:
        assert canon(json.loads(r.raw_resource_json)) == canon(by_hash[r.raw_hash])


def test_bronze_rejected_records(spark, expected):
    rows = Q.bronze_rejected_records(spark, expected["folder"]).collect()
    got = [(r.source_file, r.raw_resource_json) for r in rows]
    want = [(f, t) for f, t, _line, _p in expected_rejects(expected)]
    assert_same_bag(got, want)
    for r in rows:
        untyped = r.error_message == "Missing resourceType"
        assert r.parse_status == "rejected" and r.resource_type is None
        assert r.resource_id == (json.loads(r.raw_resource_json.strip()).get("id") if untyped else None)
        if r.error_message.startswith("line "):
            assert r.error_message.split(":")[0].split(" ")[1].isdigit()


def expected_rejects(expected):
    return M.rejected(expected["docs"], expected["resources"])


def test_counts_balance(spark, expected):
    bronze = Q.bronze_fhir_resources(spark, expected["folder"]).count()
    rejected = Q.bronze_rejected_records(spark, expected["folder"]).count()
    docs = len(expected["docs"])
    extra_entries = len(expected["resources"]) - sum(1 for d in expected["docs"] if d[3])
    assert bronze + rejected == docs + extra_entries


SILVER = [
    "silver_patient",
    "silver_encounter",
    "silver_condition",
    "silver_observation",
    "silver_medication",
    "silver_claim",
    "silver_procedure",
    "silver_provider",
]


@pytest.mark.parametrize("name", SILVER)
def test_silver(spark, expected, name):
    got = getattr(Q, name)(spark, expected["folder"]).collect()
    assert_same_bag(got, [r for r, _ in expected["silver"][name]])


GOLD = [
    "latest_patient_record",
    "patient_linked_condition",
    "gold_patient_summary",
    "gold_condition_prevalence",
    "gold_condition_prevalence_by_patients",
    "gold_encounter_utilization",
    "gold_claim_cost_summary",
    "gold_claim_cost_all_conditions",
    "gold_medication_usage",
    "gold_medication_usage_all_conditions",
    "gold_population_health_cohort",
    "cohort_matching_reasons",
]


@pytest.mark.parametrize("name", GOLD)
def test_gold(spark, expected, name):
    got = getattr(Q, name)(spark, expected["folder"]).collect()
    assert_same_bag(got, expected["gold"][name])


CHECKS = [
    "patient_id_not_null",
    "patient_birth_date_valid",
    "encounter_has_patient",
    "condition_has_patient",
    "observation_has_code",
    "claim_amount_non_negative",
    "duplicate_resource_check",
]


@pytest.mark.parametrize("name", CHECKS)
def test_quality_checks(spark, expected, name):
    got = getattr(Q, name)(spark, expected["folder"]).collect()
    assert_same_bag(got, expected["quality"][name])


def test_referential_integrity(spark, expected):
    rows = Q.referential_integrity_check(spark, expected["folder"]).collect()
    assert_same_bag([tuple(r)[:4] for r in rows], expected["quality"]["referential_integrity_check"])
    for r in rows:
        record = json.loads(r.failed_record_json)
        assert record["encounter_id"] == r.encounter_id and list(record.values())[0] == r.record_id


def test_quality_results_match_checks(spark, expected):
    results = {r.check_name: r for r in Q.quality_check_results(spark, expected["folder"]).collect()}
    assert len(results) == 8
    for name, rows in expected["quality"].items():
        assert results[name].failed_count == len(rows)
        assert results[name].status == ("pass" if not rows else "fail")
    summary = Q.quality_run_summary(spark, expected["folder"]).collect()[0]
    assert summary.checks_run == 8
    assert summary.checks_passed + summary.checks_failed == 8
    assert summary.failed_record_count == sum(len(v) for v in expected["quality"].values())


def test_omop_person_keys(spark, expected):
    rows = Q.omop_person(spark, expected["folder"]).collect()
    want = [
        (M.stable_key(r[0]), r[0], r[4], M.calendar_date(r[5]).year if M.calendar_date(r[5]) else None)
        for r, _ in expected["silver"]["silver_patient"]
    ]
    assert_same_bag([(r.person_id, r.fhir_patient_id, r.gender_source_value, r.year_of_birth) for r in rows], want)


def test_observation_value_summary(spark, expected):
    got = Q.observation_value_summary(spark, expected["folder"]).collect()
    assert_same_bag(got, M.observation_value_summary(expected["silver"]))


def test_encounter_length_of_stay(spark, expected):
    got = Q.encounter_length_of_stay(spark, expected["folder"]).collect()
    assert_same_bag(got, M.encounter_length_of_stay(expected["silver"]))


def test_approximate_counts_within_bound(spark, expected):
    exact = {(d, a): n for d, a, n in expected["gold"]["gold_condition_prevalence_by_patients"]}
    got = {(r.condition_display, r.age_group): r.patient_count_estimate for r in Q.approx_condition_prevalence_patients(spark, expected["folder"]).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    audit = {r.resource_type: r for r in Q.ingestion_audit_by_type(spark, expected["folder"]).collect()}
    approx = {r.resource_type: r for r in Q.approx_ingestion_audit_by_type(spark, expected["folder"]).collect()}
    assert set(audit) == set(approx)
    for k, r in audit.items():
        assert approx[k].record_count == r.record_count
        assert abs(approx[k].file_count_estimate - r.file_count) <= 0.05 * r.file_count


REPORT_ORDER = {
    "report_top_conditions": lambda r: (-r.patient_count, r.condition_display.encode()),
    "report_encounters_by_month": lambda r: r.encounter_month.encode(),
    "report_claim_cost": lambda r: -r.total_claim_amount,
    "report_medication_usage": lambda r: (-r.request_count, r.medication_display.encode()),
    "report_cohort": lambda r: (r.age_group.encode(), r.patient_id.encode()),
    "report_quality_gates": lambda r: (r.status != "pass", r.check_name),
}


@pytest.mark.parametrize("name", sorted(REPORT_ORDER))
def test_report_order(spark, expected, name):
    rows = getattr(Q, name)(spark, expected["folder"]).collect()
    keys = [REPORT_ORDER[name](r) for r in rows]
    assert keys == sorted(keys)
