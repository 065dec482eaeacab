"""Whole-pipeline behaviour on small made-up inputs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.operators import gold as G
from clinicflow.plans import jobs
from clinicflow.plans.layers import TABLE_NAMES, build
from clinicflow.sinks.store import TableStore
from clinicflow.sources.documents import parsed_documents
from clinicflow.sources.landing import read_landing_directory
from tests import builders as b


def tables(spark, land):
    return build(spark, land, RunConfig()).tables()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fan_out_does_not_multiply_claims(spark):
    land = b.landing(
        spark,
        files={
            "p/1.json": b.bundle(
                b.patient("p1"),
                b.condition("c1", "p1", "Type 2 diabetes"),
                b.condition("c2", "p1", "Asthma"),
                b.encounter("e1", "p1"),
                b.encounter("e2", "p1"),
                b.encounter("e3", "p1"),
                b.medication("m1", "p1"),
                b.medication("m2", "p1"),
                b.claim("k1", "p1", 100),
                b.claim("k2", "p1", 50),
            )
        },
    )
    t = tables(spark, land)
    summary = t["gold_patient_summary"].collect()[0]
    assert (summary.condition_count, summary.encounter_count, summary.medication_count) == (2, 3, 2)
    assert summary.valid_claim_amount == 150.0
    # The last loaded condition is Asthma: all cost goes there; "all" attribution splits it per row.
    assert rows(t["gold_claim_cost_summary"]) == [("Asthma", 2, 150.0, 75.0)]
    lay = build(spark, land, RunConfig())
    both = rows(G.gold_claim_cost_all_conditions(lay.silver["silver_claim"], lay.silver["silver_condition"]))
    assert both == [("Asthma", 2, 150.0, 75.0), ("Type 2 diabetes", 2, 150.0, 75.0)]
    cohort = t["gold_population_health_cohort"].collect()[0]
    assert cohort.cohort_reason == "asthma, type 2 diabetes"


def test_prevalence_rows_versus_patients(spark):
    land = b.landing(
        spark,
        ndjson={"a.ndjson": b.lines(b.patient("p1"), b.condition("c1", "p1", "Asthma"), b.condition("c2", "p1", "Asthma"))},
    )
    lay = build(spark, land, RunConfig())
    by_rows = rows(lay.tables()["gold_condition_prevalence"])
    latest = G.latest_patient_record(lay.silver["silver_patient"])
    by_patients = rows(G.gold_condition_prevalence_by_patients(lay.silver["silver_condition"], latest, RunConfig().as_of))
    assert by_rows == [("Asthma", "35-49", 2)] and by_patients == [("Asthma", "35-49", 1)]


def test_quarantine_keeps_good_lines(spark):
    # Deliberately corrupted lines, made up for the test.
    land = b.landing(
        spark,
        ndjson={"d.ndjson": [json.dumps(b.patient("p1")), "   ", '{"resourceType": "Patient", "id": "p2"', json.dumps(b.patient("p3")), "[1]", '{"id":"x"}']},
    )
    t = tables(spark, land)
    assert sorted(r.resource_id for r in t["bronze_fhir_resources"].collect()) == ["p1", "p3"]
    reasons = sorted(r.error_message for r in t["bronze_rejected_records"].collect())
    assert reasons == ["Missing resourceType", "line 3: is not valid JSON", "line 5: not a JSON object"]


def test_last_loaded_copy_wins(spark):
    land = b.landing(
        spark,
        ndjson={
            "a.ndjson": b.lines(b.patient("p1", gender="female")),
            "b.ndjson": b.lines(b.patient("p1", gender="male")),
        },
    )
    t = tables(spark, land)
    assert [r.gender for r in t["gold_patient_summary"].collect()] == ["male"]
    dup = t["quality_check_results"].where(F.col("check_name") == "duplicate_resource_check").collect()[0]
    assert dup.failed_count == 1 and dup.status == "fail"


def test_empty_input_gives_typed_tables_and_passing_checks(spark, scratch_dir):
    land = b.landing(spark)
    store = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir))
    export = os.path.join(store.root, "export")
    summary = jobs.fhir_lakehouse_run(spark, land, store, RunConfig(), source="none", export_dir=export).collect()[0]
    assert set(summary.table_counts) == set(TABLE_NAMES)
    assert summary.table_counts["quality_check_results"] == 8
    assert summary.quality.checks_passed == 8 and summary.quality.failed_record_count == 0
    manifest = spark.read.json(os.path.join(export, "manifest")).collect()[0]
    assert len(manifest.tables) == 28 and manifest.tables == sorted(manifest.tables)


def test_export_round_trip(spark, scratch_dir):
    land = b.landing(spark, files={"x.json": b.bundle(b.patient("p1"), b.claim("k1", "p1", 12.5), b.claim("k2", "p1", -3))})
    store = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir))
    export = os.path.join(store.root, "export")
    jobs.fhir_lakehouse_run(spark, land, store, RunConfig(), source="x", export_dir=export)
    stored = jobs.public_tables(store)
    for name in ["silver_claim", "quality_failed_records", "gold_patient_summary"]:
        back = spark.read.schema(stored[name].schema).json(os.path.join(export, name))
        assert rows(back) == rows(stored[name])
    failed = stored["quality_failed_records"].where(F.col("check_name") == "claim_amount_non_negative").collect()
    assert json.loads(failed[0].failed_record_json)["amount"] == -3.0
    assert "currency" in json.loads(failed[0].failed_record_json)


def test_rerun_gives_same_tables(spark, scratch_dir):
    land = b.landing(spark, ndjson={"a.ndjson": b.lines(b.patient("p1"), b.condition("c1", "p1", "Asthma"))})
    store = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir))
    first = jobs.fhir_lakehouse_run(spark, land, store, RunConfig(), source="a").collect()[0].table_counts
    second = jobs.fhir_lakehouse_run(spark, land, store, RunConfig(), source="a").collect()[0].table_counts
    assert first == second


def test_directory_reader(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    os.makedirs(os.path.join(root, "feed", "2026"))
    with open(os.path.join(root, "feed", "2026", "a.NDJSON"), "w") as f:
        f.write(json.dumps(b.patient("p1")) + "\n\n" + json.dumps(b.patient("p2")) + "\n")
    with open(os.path.join(root, "feed", "two.json"), "w") as f:
        f.write(json.dumps(b.patient("p3")) + "\n" + json.dumps(b.patient("p4")) + "\n")
    with open(os.path.join(root, "feed", "empty.json"), "w") as f:
        f.write("")
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write(json.dumps(b.patient("skipped")))
    land = read_landing_directory(spark, root)
    found = sorted((r.source_file.rsplit("/", 1)[1], r.line_number) for r in land.lines.collect())
    assert found == [("a.NDJSON", 1), ("a.NDJSON", 2), ("a.NDJSON", 3)]
    docs = parsed_documents(land)
    ids = sorted(r.resource_id for r in build(spark, land, RunConfig()).bronze_public().collect())
    assert ids == ["p1", "p2", "p3", "p4"]
    assert docs.where(F.col("value").isNull()).count() == 0


def test_directory_reader_numbers_lines_across_splits(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    path = os.path.join(root, "big.ndjson")
    with open(path, "w") as f:
        for i in range(1, 3001):
            f.write("" if i % 7 == 0 else json.dumps({"resourceType": "Basic", "id": str(i)}))
            f.write("\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        land = read_landing_directory(spark, root)
        got = {r.line_number: r.line_text for r in land.lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3000
    assert all(got[i] == ("" if i % 7 == 0 else json.dumps({"resourceType": "Basic", "id": str(i)})) for i in got)


def test_silver_and_omop_do_not_shuffle_or_call_python(spark):
    land = b.landing(spark, ndjson={"a.ndjson": b.lines(b.patient("p1"))})
    lay = build(spark, land, RunConfig())
    for df in [lay.silver["silver_patient"], lay.tables()["omop_person"]]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_length_of_stay_ignores_session_time_zone(spark):
    from clinicflow.operators.encounters import encounter_length_of_stay

    enc = {
        "resourceType": "Encounter",
        "id": "e1",
        "class": {"code": "IMP"},
        "period": {"start": "2026-03-01T22:00:00-05:00", "end": "2026-03-02T05:30:00+01:00"},
    }
    day_only = {"resourceType": "Encounter", "id": "e2", "class": {"code": "IMP"}, "period": {"start": "2026-03-01", "end": "2026-03-02"}}
    land = b.landing(spark, ndjson={"e.ndjson": b.lines(enc, day_only)})
    results = []
    for zone in ("UTC", "Pacific/Auckland"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            lay = build(spark, land, RunConfig())
            results.append(rows(encounter_length_of_stay(lay.tables()["silver_encounter"])))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == [("IMP", 2, 1, 1.5, 1.5, 1.5)]
