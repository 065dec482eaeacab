"""Data quality checks with row-level evidence.

A check never stops a run or removes a row; it yields the violating rows. Four rule
builders (required field, predicate, unique key, foreign key) make the eight checks,
and they work on any DataFrame.

Foreign-key checks take two steps: the distinct cited ids are compared with the known
ones, and those that are unknown are stored; then the rows that cite them are fetched. Spark
knows the size of the stored ids, so while they are few, no row is shuffled to find them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.functions.dates import calendar_date, date_lit, timestamp_lit
from clinicflow.functions.json import row_json
from clinicflow.operators.silver import SILVER_CLAIM_SQL, SILVER_OBSERVATION_SQL, public
from clinicflow.sinks.scratch import stored
from clinicflow.sql import RESOURCES_CTE

CHECKS = [
    ("patient_id_not_null", "silver_patient"),
    ("patient_birth_date_valid", "silver_patient"),
    ("encounter_has_patient", "silver_encounter"),
    ("condition_has_patient", "silver_condition"),
    ("observation_has_code", "silver_observation"),
    ("claim_amount_non_negative", "silver_claim"),
    ("duplicate_resource_check", "bronze_fhir_resources"),
    ("referential_integrity_check", "clinical_references"),
]

# Clinical tables whose encounter reference must resolve, with their record id column.
ENCOUNTER_REFERENCING = [
    ("silver_condition", "condition_id"),
    ("silver_observation", "observation_id"),
    ("silver_medication", "medication_request_id"),
    ("silver_procedure", "procedure_id"),
]


def missing(col: str) -> Column:
    """NULL or empty."""
    return F.nullif(F.col(col), F.lit("")).isNull()


def required(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL or empty."""
    return public(df).where(missing(col))


def violating(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` holds (NULL counts as passing)."""
    return public(df).where(F.coalesce(predicate, F.lit(False)))


def repeated_keys(df: DataFrame, keys: list[str], count_name: str = "duplicate_count") -> DataFrame:
    """One row per key (all parts non-empty) that occurs in more than one row."""
    present = None
    for k in keys:
        test = ~missing(k)
        present = test if present is None else present & test
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def unknown_ids(tables: list[DataFrame], col: str, target: DataFrame, target_col: str, null_fails: bool) -> DataFrame:
    """``unknown_id``: the distinct values of ``col`` in ``tables`` that equal no non-empty
    ``target_col``, stored. NULL and empty values are among them with ``null_fails``."""
    cited = None
    for df in tables:
        ids = (df if null_fails else df.where(~missing(col))).select(F.col(col).alias("unknown_id")).distinct()
        cited = ids if cited is None else cited.unionByName(ids)
    known = target.where(~missing(target_col)).select(F.col(target_col).alias("unknown_id"))
    return stored(cited.join(known, "unknown_id", "left_anti").distinct(), "unknown-ids")


def citing(df: DataFrame, col: str, unknown: DataFrame) -> DataFrame:
    """Rows whose ``col`` is one of the unknown ids."""
    rows = public(df)
    return rows.join(unknown, rows[col].eqNullSafe(unknown["unknown_id"]), "left_semi")


def unresolved(df: DataFrame, col: str, target: DataFrame, target_col: str, null_fails: bool) -> DataFrame:
    """Rows whose ``col`` equals no non-empty ``target_col``. With ``null_fails`` a NULL
    or empty value is a violation; otherwise it passes."""
    return citing(df, col, unknown_ids([df], col, target, target_col, null_fails))


def patient_id_not_null(patient: DataFrame) -> DataFrame:
    return required(patient, "patient_id")


def bad_birth_date(as_of: dt.date) -> Column:
    """A present birth date that is not a real ``yyyy-mm-dd`` day, or is after as_of."""
    day = calendar_date(F.col("birth_date"))
    return ~missing("birth_date") & (day.isNull() | (day > date_lit(as_of)))


def patient_birth_date_valid(patient: DataFrame, as_of: dt.date) -> DataFrame:
    return violating(patient, bad_birth_date(as_of))


def encounter_has_patient(encounter: DataFrame, patient: DataFrame) -> DataFrame:
    return unresolved(encounter, "patient_id", patient, "patient_id", null_fails=True)


def condition_has_patient(condition: DataFrame, patient: DataFrame) -> DataFrame:
    return unresolved(condition, "patient_id", patient, "patient_id", null_fails=True)


def observation_has_code(observation: DataFrame) -> DataFrame:
    return required(observation, "observation_code")


def claim_amount_non_negative(claim: DataFrame) -> DataFrame:
    return violating(claim, F.col("amount") < 0)


def duplicate_resource_check(bronze: DataFrame) -> DataFrame:
    """Resource keys (type, id) that arrived more than once, whatever their content."""
    return repeated_keys(bronze, ["resource_type", "resource_id"])


def referential_integrity_check(silver) -> DataFrame:
    """Clinical rows citing an encounter that is present but unknown; a NULL or empty
    reference passes. Evidence is the whole row as JSON."""
    encounter = silver["silver_encounter"]
    tables = [silver[table] for table, _ in ENCOUNTER_REFERENCING]
    unknown = unknown_ids(tables, "encounter_id", encounter, "encounter_id", null_fails=False)
    parts = []
    for table, id_col in ENCOUNTER_REFERENCING:
        rows = citing(silver[table], "encounter_id", unknown)
        parts.append(
            rows.select(
                F.lit(table).alias("source_table"),
                F.col(id_col).alias("record_id"),
                "patient_id",
                "encounter_id",
                row_json(*rows.columns).alias("failed_record_json"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class QualityRun:
    """The violating rows of each check, by check name."""

    violations: dict[str, DataFrame]


def run_check(name: str, bronze: DataFrame, silver, as_of: dt.date) -> DataFrame:
    """The violating rows of one check; reads only the tables that check needs."""
    if name == "patient_id_not_null":
        return patient_id_not_null(silver["silver_patient"])
    if name == "patient_birth_date_valid":
        return patient_birth_date_valid(silver["silver_patient"], as_of)
    if name == "encounter_has_patient":
        return encounter_has_patient(silver["silver_encounter"], silver["silver_patient"])
    if name == "condition_has_patient":
        return condition_has_patient(silver["silver_condition"], silver["silver_patient"])
    if name == "observation_has_code":
        return observation_has_code(silver["silver_observation"])
    if name == "claim_amount_non_negative":
        return claim_amount_non_negative(silver["silver_claim"])
    if name == "duplicate_resource_check":
        return duplicate_resource_check(bronze)
    if name == "referential_integrity_check":
        return referential_integrity_check(silver)
    raise KeyError(name)


def run_checks(bronze: DataFrame, silver, as_of: dt.date) -> QualityRun:
    return QualityRun(violations={name: run_check(name, bronze, silver, as_of) for name, _ in CHECKS})


def quality_failed_records(run: QualityRun, config: RunConfig) -> DataFrame:
    """One row per check and violating row, with that row as JSON (NULLs kept)."""
    parts = []
    for name, table in CHECKS:
        rows = run.violations[name]
        evidence = F.col("failed_record_json") if name == "referential_integrity_check" else row_json(*rows.columns)
        parts.append(
            rows.select(
                F.lit(config.batch_id).alias("batch_id"),
                F.lit(name).alias("check_name"),
                F.lit(table).alias("table_name"),
                evidence.alias("failed_record_json"),
                timestamp_lit(config.run_time).alias("checked_at"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_catalog(spark: SparkSession) -> DataFrame:
    """The fixed list of checks as a small literal table."""
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name")) for name, table in CHECKS]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def quality_check_results(spark: SparkSession, failed: DataFrame, config: RunConfig) -> DataFrame:
    """Every check, passing ones included, with its failure count and status. Counts
    come from one aggregate over the evidence table."""
    counts = failed.groupBy("check_name").agg(F.count(F.lit(1)).alias("failed_count"))
    failed_count = F.coalesce(F.col("failed_count"), F.lit(0).cast("bigint"))
    return check_catalog(spark).join(F.broadcast(counts), "check_name", "left").select(
        F.lit(config.batch_id).alias("batch_id"),
        "check_name",
        "table_name",
        failed_count.alias("failed_count"),
        F.when(failed_count == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        timestamp_lit(config.run_time).alias("checked_at"),
    )


def quality_run_summary(results: DataFrame, config: RunConfig) -> DataFrame:
    """One row: checks run, passed and failed, and the total of failed records."""
    return results.agg(
        F.count(F.lit(1)).alias("checks_run"),
        F.count_if(F.col("status") == "pass").alias("checks_passed"),
        F.count_if(F.col("status") == "fail").alias("checks_failed"),
        F.coalesce(F.sum("failed_count"), F.lit(0)).cast("bigint").alias("failed_record_count"),
    ).select(
        F.lit(config.batch_id).alias("batch_id"),
        "checks_run",
        "checks_passed",
        "checks_failed",
        "failed_record_count",
        timestamp_lit(config.run_time).alias("checked_at"),
    )


# Reference SQL: resource keys that arrived more than once.
DUPLICATE_RESOURCE_CHECK_SQL = RESOURCES_CTE + """
SELECT resource_type, resource_id, count(*) AS duplicate_count
FROM typed WHERE resource_type IS NOT NULL AND coalesce(resource_type, '') <> '' AND coalesce(resource_id, '') <> ''
GROUP BY resource_type, resource_id HAVING count(*) > 1
"""


# Reference SQL: claims with a negative amount.
CLAIM_AMOUNT_NON_NEGATIVE_SQL = SILVER_CLAIM_SQL.replace("SELECT * FROM claims", "SELECT * FROM claims WHERE amount < 0")

# Reference SQL: observations without a code.
OBSERVATION_HAS_CODE_SQL = SILVER_OBSERVATION_SQL.replace(
    "SELECT * FROM observations", "SELECT * FROM observations WHERE coalesce(observation_code, '') = ''"
)
