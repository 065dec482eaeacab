"""Input that is valid but extreme, or broken, must not stop a load or change other rows.
All records are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.operators.bronze import load_outcome
from clinicflow.operators.gold import gold_patient_summary_by_currency, latest_patient_record
from clinicflow.plans import jobs, queries
from clinicflow.plans.layers import build
from clinicflow.sinks.store import TableStore
from clinicflow.sources.documents import json_documents, named_documents
from tests.builders import bundle, claim, condition, landing, lines, patient
from tests.conftest import data_dir
from tests.helpers import bag

OBSERVATION = '{"resourceType":"Observation","id":"o1","valueQuantity":{"value":%s}}'


@pytest.fixture(scope="module")
def hostile(spark, scratch_dir):
    rows = lines(patient("p1"), condition("c1", "p1", "Asthma"), claim("k1", "p1", 10.25), claim("k2", "p1", 1e30))
    rows += ["[" * 200_000, OBSERVATION % "1e999", OBSERVATION % "0.12345678901234567891", '{"resourceType":"","id":"e"}']
    untyped = '{"resourceType":"Bundle","entry":[{"resource":{"id":"u", "b":20.0, "a":1}}]}'
    source = landing(spark, {"a.ndjson": rows}, {"b.json": untyped})
    store = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir))
    jobs.fhir_lakehouse_run(spark, source, store, RunConfig(), source="test")
    return source, store


def test_a_run_survives_extreme_lines(hostile):
    _, store = hostile
    summary = store.read("gold_patient_summary").collect()
    assert [(r.patient_id, r.condition_count, r.valid_claim_amount) for r in summary] == [("p1", 1, 1e30)]
    cost = store.read("gold_claim_cost_summary").collect()
    assert [(r.claim_count, r.total_claim_amount, r.average_claim_amount) for r in cost] == [(2, 1e30, 5e29)]
    assert sorted(r[0] for r in store.read("silver_observation").select("value_number").collect()) == [0.12345678901234568, float("inf")]


def test_bronze_keeps_numbers_and_types_as_written(hostile):
    source, store = hostile
    bronze = jobs.stored_bronze(store)
    text = [r[0] for r in bronze.where("resource_type = 'Observation'").select("raw_resource_json").collect()]
    assert sorted(text) == sorted([OBSERVATION % "1e999", OBSERVATION % "0.12345678901234567891"])
    assert bronze.where("resource_type = ''").count() == 1 and bronze.where("resource_type IS NULL").count() == 0
    lazy = build(bronze.sparkSession, source, RunConfig()).tables()
    for name in ["bronze_fhir_resources", "bronze_rejected_records"]:
        assert bag(lazy[name].collect()) == bag(jobs.public_tables(store)[name].collect()), name


def test_quarantine_keeps_untyped_entries_as_written(hostile):
    _, store = hostile
    rejected = store.read("bronze_rejected_records").where("source_file = 'b.json'").collect()
    assert [(r.resource_id, r.resource_type, r.raw_resource_json) for r in rejected] == [("u", None, '{"id":"u","b":20.0,"a":1}')]


def test_strings_above_twenty_million_characters(spark):
    files = landing(spark, {}, {"good.json": "", "cut.json": ""}).files
    text = F.concat(F.lit('{"resourceType":"Binary","data":"'), F.repeat(F.lit("x"), 20_100_000), F.lit('"'))
    text = F.when(F.col("source_file") == "good.json", F.concat(text, F.lit("}"))).otherwise(text)
    found = json_documents(files.withColumn("file_text", text)).select("source_file", "is_valid").collect()
    assert {tuple(r) for r in found} == {("good.json", True), ("cut.json", False)}


def test_claims_of_each_currency(spark):
    def priced(cid, pid, value, currency):
        return claim(cid, pid, value) | {"total": {"value": value, "currency": currency}}

    rows = lines(patient("p1"), patient("p2"), priced("a", "p1", 0.1, "USD"), priced("b", "p1", 0.2, "USD"), priced("c", "p1", 5, "EUR"))
    rows += lines(priced("d", "p1", -1, "EUR"), priced("e", "p1", 0, ""), claim("f", "p1", 7), priced("g", "unknown", 1, "USD"))
    silver = build(spark, landing(spark, {"a.ndjson": rows})).silver
    found = gold_patient_summary_by_currency(silver["silver_claim"], latest_patient_record(silver["silver_patient"]))
    assert bag(found.collect()) == bag([("p1", "USD", 2, 0.3), ("p1", "EUR", 1, 5.0), ("p1", None, 2, 7.0)])


def test_named_files_load_whatever_their_suffix(spark):
    source = landing(
        spark,
        {"a.log": [json.dumps(patient("p1")), " ", "{broken", '{"resourceType":"Patient","id":12}'], "b.ndjson": lines(patient("p2"))},
        {"c.json.bak": bundle(patient("p3")), "d.json": "[1]"},
    )
    skipped = load_outcome(named_documents(source)).collect()
    assert bag(skipped) == bag([
        ("a.log", 1, None, "Patient", "p1", "parsed"),
        ("a.log", 3, None, None, None, "rejected"),
        ("a.log", 4, None, "Patient", None, "parsed"),
        ("c.json.bak", 1, 0, "Patient", "p3", "parsed"),
    ])
    named = load_outcome(named_documents(source, ["b.ndjson", "d.json"])).collect()
    assert bag(named) == bag([("b.ndjson", 1, None, "Patient", "p2", "parsed"), ("d.json", 1, None, None, None, "rejected")])


def test_table_queries_store_their_table(spark, scratch_dir):
    folder = os.path.join(data_dir(), "odd")
    store = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir))
    for name in ["bronze_rejected_records", "silver_patient", "omop_person", "gold_patient_summary", "quality_run_summary"]:
        query = getattr(queries, name)
        first = bag(query(spark, folder, store).collect())
        assert bag(query(spark, folder, store).collect()) == first == bag(store.read(name).collect()), name


def test_missing_omop_tables_are_created(spark):
    folder = os.path.join(data_dir(), "odd")
    found = {r.table_name: r for r in queries.create_omop_tables(spark, folder).collect()}
    assert len(found) == 7
    assert found["omop_person"].row_count == queries.silver_patient(spark, folder).count() > 0
    assert found["omop_measurement"].row_count == 0
    assert found["omop_measurement"].column_types == ["bigint"] * 3 + ["string"] * 3 + ["double", "string"]
