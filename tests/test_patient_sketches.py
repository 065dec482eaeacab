"""Sketches of several loads give the estimate of one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicflow.operators.gold import (
    approx_condition_prevalence_patients,
    condition_patient_sketches,
    gold_condition_prevalence_by_patients,
)

AS_OF = dt.date(2026, 6, 17)


def test_sketches_of_loads_merge(spark):
    name = F.concat(F.lit("p"), F.col("id").cast("string"))
    latest = spark.range(60_000).select(
        name.alias("patient_id"), F.lit("female").alias("gender"), F.when(F.col("id") % 3 == 0, "1950-01-01").otherwise("1990-01-01").alias("birth_date")
    )
    # Half of the patients have rows in both loads; some ids are unknown, empty or missing.
    rows = spark.range(90_000).select(
        F.when(F.col("id") % 1000 == 1, "").when(F.col("id") % 1000 == 2, None).otherwise(name).alias("patient_id"),
        F.when(F.col("id") % 7 == 0, None).when(F.col("id") < 50, "rare").otherwise("common").alias("condition_display"),
    )
    loads = [rows.where("patient_id < 'p4' or patient_id is null or patient_id = ''"), rows.where("patient_id > 'p2'")]
    sketches = [condition_patient_sketches(load, latest, AS_OF) for load in loads]
    merged = approx_condition_prevalence_patients(sketches[0].unionByName(sketches[1]))
    exact = gold_condition_prevalence_by_patients(rows, latest, AS_OF)
    wanted = {(r.condition_display, r.age_group): r.patient_count for r in exact.collect()}
    got = {(r.condition_display, r.age_group): r.patient_count_estimate for r in merged.collect()}
    assert set(got) == set(wanted) and len(got) == 6
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in wanted.items())


def test_no_rows(spark):
    latest = spark.createDataFrame([], "patient_id string, gender string, birth_date string")
    rows = spark.createDataFrame([], "patient_id string, condition_display string")
    assert approx_condition_prevalence_patients(condition_patient_sketches(rows, latest, AS_OF)).count() == 0
