"""Stored stage jobs: counts that must agree across layers, and catalog publishing."""

from __future__ import annotations

import os
import tempfile

import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.functions.hashing import BATCH_ROWS, DIGEST_TYPE
from clinicflow.operators import bronze
from clinicflow.operators.omop import OMOP_SOURCES
from clinicflow.operators.silver import SOURCE_TYPES
from clinicflow.plans import jobs
from clinicflow.plans.layers import build
from clinicflow.sinks.catalog import create_omop_tables, publish_tables
from clinicflow.sinks.store import TableStore
from clinicflow.sources.landing import Landing, read_landing_tables
from tests.conftest import data_dir
from tests.helpers import bag


@pytest.fixture(scope="module")
def stored(spark, scratch_dir):
    folder = os.path.join(data_dir(), "odd")
    store = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir))
    summary = jobs.fhir_lakehouse_run(spark, read_landing_tables(spark, folder), store, RunConfig(), source=folder)
    return folder, store, summary.collect()[0]


def test_silver_counts_equal_bronze_by_type(stored):
    _, store, summary = stored
    bronze = jobs.stored_bronze(store)
    for name, types in SOURCE_TYPES.items():
        assert summary.table_counts[name] == bronze.where(F.col("resource_type").isin(*types)).count()


def test_omop_counts_equal_silver(stored):
    _, _, summary = stored
    for name, (source, _, _) in OMOP_SOURCES.items():
        assert summary.table_counts[name] == summary.table_counts[source]


def test_gold_totals_add_up(stored):
    _, store, summary = stored
    utilization = store.read("gold_encounter_utilization").agg(F.sum("encounter_count")).collect()[0][0]
    assert utilization == summary.table_counts["silver_encounter"]
    valid_claims = store.read("silver_claim").where(F.col("amount") >= 0).count()
    assert store.read("gold_claim_cost_summary").agg(F.sum("claim_count")).collect()[0][0] == valid_claims
    requests = store.read("gold_medication_usage").agg(F.sum("request_count")).collect()[0][0]
    assert requests == summary.table_counts["silver_medication"]


def test_stored_run_matches_lazy_tables(spark, stored):
    folder, store, _ = stored
    lazy = build(spark, read_landing_tables(spark, folder), RunConfig()).tables()
    stored_tables = jobs.public_tables(store)
    for name in ["gold_patient_summary", "gold_condition_prevalence", "quality_check_results", "omop_measurement"]:
        assert bag(lazy[name].collect()) == bag(stored_tables[name].collect()), name


def test_repartitioned_input_gives_same_gold(spark, stored):
    folder, store, _ = stored
    landing = read_landing_tables(spark, folder)
    shuffled = type(landing)(lines=landing.lines.repartition(7), files=landing.files.repartition(3))
    a = build(spark, shuffled, RunConfig()).tables()["gold_medication_usage"].collect()
    assert bag(a) == bag(store.read("gold_medication_usage").collect())


def test_publish_and_create_tables(spark, stored, scratch_dir):
    _, store, _ = stored
    tables = {name: jobs.public_tables(store)[name] for name in ["silver_patient", "gold_encounter_utilization"]}
    location = tempfile.mkdtemp(dir=scratch_dir)
    first = {r.table_name: r.row_count for r in publish_tables(spark, tables, "cf_test", location=location).collect()}
    again = {r.table_name: r.row_count for r in publish_tables(spark, tables, "cf_test", location=location).collect()}
    assert first == again == {n: df.count() for n, df in tables.items()}
    created = create_omop_tables(spark, "cf_omop", location=tempfile.mkdtemp(dir=scratch_dir))
    assert len(created) == 7
    assert spark.table("cf_omop.omop_person").count() == 0
    assert "year_of_birth" in spark.table("cf_omop.omop_person").columns


def test_stored_bronze_and_quarantine_match_lazy(spark, stored):
    folder, store, _ = stored
    lazy = build(spark, read_landing_tables(spark, folder), RunConfig()).tables()
    stored_tables = jobs.public_tables(store)
    for name in ["bronze_fhir_resources", "bronze_rejected_records", "bronze_ingestion_audit"]:
        assert bag(lazy[name].collect()) == bag(stored_tables[name].collect()), name


def test_python_gets_few_documents_at_a_time(spark, scratch_dir, monkeypatch):
    def batch_sizes(texts: pa.Array) -> pa.Array:
        size = str(len(texts))
        return pa.array([[{"hash": size, "json": "{}", "written": None}]] * len(texts), kind)

    kind = pa.list_(pa.struct([("hash", pa.string()), ("json", pa.string()), ("written", pa.string())]))
    monkeypatch.setattr(bronze, "canonical_digests", F.arrow_udf(batch_sizes, DIGEST_TYPE))
    line = F.concat(F.lit('{"resourceType":"Patient","id":"'), F.col("id"), F.lit('"}')).alias("line_text")
    at = F.timestamp_seconds(F.lit(0)).alias("landed_at")
    lines = spark.range(0, 3000, 1, 1).select(F.lit("a.ndjson").alias("source_file"), F.col("id").cast("int").alias("line_number"), line, at)
    files = lines.limit(0).select("source_file", F.col("line_text").alias("file_text"), "landed_at")
    store, before = TableStore(spark, tempfile.mkdtemp(dir=scratch_dir)), spark.conf.get(BATCH_ROWS)
    jobs.bronze_ingest_job(spark, Landing(lines=lines, files=files), store, RunConfig())
    sizes = [int(row.raw_hash) for row in jobs.stored_bronze(store).select("raw_hash").collect()]
    assert len(sizes) == 3000 and max(sizes) <= 500
    assert spark.conf.get(BATCH_ROWS) == before


def test_audit_reads_bronze_once(spark, tmp_path):
    rows = [("b", "f1", "Patient"), ("b", "f1", "Patient"), ("b", "f1", "Claim"), ("b", "f2", "Claim"), ("b", None, "Claim"), ("b", "f3", None)]
    spark.createDataFrame(rows, "batch_id string, source_file string, resource_type string").write.parquet(f"{tmp_path}/rows")
    audit = bronze.bronze_ingestion_audit(spark.read.parquet(f"{tmp_path}/rows"), RunConfig())
    got = {row.resource_type: (row.resource_type_count, row.source_file_count, row.resource_count) for row in audit.collect()}
    assert got == {"Patient": (2, 3, 6), "Claim": (3, 3, 6), None: (1, 3, 6)}
    plan = audit._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
