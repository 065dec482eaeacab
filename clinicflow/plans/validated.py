"""Silver rows that pass the quality checks, stored apart from those that fail."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.functions.json import row_json
from clinicflow.operators import quality as Q
from clinicflow.operators.silver import SILVER_TABLES, public
from clinicflow.plans.jobs import stored_silver
from clinicflow.sinks.store import TableStore

QUARANTINE = "silver_quarantine"
PREFIX = "validated_"

# Columns whose value must be a known id: (column, Silver table that knows it).
REFERENCES = [("patient_id", "silver_patient"), ("encounter_id", "silver_encounter")]


def _unknown(column: str) -> Column:
    return Q.missing(column) | F.col(f"_unknown_{column}").isNotNull()


def _failures(name: str, as_of: dt.date) -> dict[str, Column]:
    """The checks of a Silver table, each with the condition under which a row fails it."""
    unresolved = {"referential_integrity_check": ~Q.missing("encounter_id") & _unknown("encounter_id")}
    checks = {
        "silver_patient": {
            "patient_id_not_null": Q.missing("patient_id"),
            "patient_birth_date_valid": Q.bad_birth_date(as_of),
        },
        "silver_encounter": {"encounter_has_patient": _unknown("patient_id")},
        "silver_condition": {"condition_has_patient": _unknown("patient_id"), **unresolved},
        "silver_observation": {"observation_has_code": Q.missing("observation_code"), **unresolved},
        "silver_medication": unresolved,
        "silver_procedure": unresolved,
        "silver_claim": {"claim_amount_non_negative": F.col("amount") < 0},
    }
    return checks.get(name, {})


# References that the checks of each table look up.
LOOKUPS = {
    "silver_encounter": ["patient_id"],
    "silver_condition": ["patient_id", "encounter_id"],
    "silver_observation": ["encounter_id"],
    "silver_medication": ["encounter_id"],
    "silver_procedure": ["encounter_id"],
}


def _unknown_ids(silver: dict[str, DataFrame], column: str, known_by: str) -> DataFrame:
    """The ids that rows cite in ``column`` and no row of the table ``known_by`` has, once each."""
    known = silver[known_by].select(column, F.lit(True).alias("known"))
    cited = [silver[name].select(column, F.lit(False).alias("known")) for name, columns in LOOKUPS.items() if column in columns]
    ids = reduce(DataFrame.unionByName, cited, known).where(~Q.missing(column))
    unknown = ids.groupBy(column).agg(F.bool_or("known").alias("known")).where(~F.col("known"))
    return unknown.select(F.col(column).alias(f"_unknown_{column}"))


def _judged(store: TableStore, name: str, rows: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that pass all checks, and those that do not, with the names of the checks they fail. The names
    are made for failing rows only: Spark compiles the conditions, but not the list of names."""
    columns = rows.columns
    for column in LOOKUPS.get(name, []):
        unknown = store.read(f"_unknown_{column}")
        rows = rows.join(unknown, rows[column] == unknown[f"_unknown_{column}"], "left")
    failures = _failures(name, as_of)
    fails = F.coalesce(reduce(or_, failures.values(), F.lit(False)), F.lit(False))
    names = F.array_compact(F.array(*[F.when(condition, F.lit(check)) for check, condition in failures.items()]).cast("array<string>"))
    return rows.where(~fails).select(*columns), rows.where(fails).select(*columns, names.alias("failed_checks"))


def validated_silver_job(store: TableStore, config: RunConfig) -> DataFrame:
    """Writes a ``validated_`` table beside each stored Silver table and one quarantine with the
    failing rows as JSON and the names of their checks; returns both counts for each table.

    The cited ids that are unknown are stored first. Spark then knows their size: while they are few, no row is
    shuffled to find them, and if they are many, it can split the join of an id with very many rows.
    """
    silver = stored_silver(store)
    for column, table in REFERENCES:
        store.write(f"_unknown_{column}", _unknown_ids(silver, column, table))
    failing = None
    for name in SILVER_TABLES:
        passed, failed = _judged(store, name, silver[name], config.as_of)
        store.write(PREFIX + name, passed)
        record = row_json(*public(silver[name]).columns).alias("record_json")
        rows = failed.select(F.lit(name).alias("table_name"), "failed_checks", record)
        failing = rows if failing is None else failing.unionByName(rows)
    store.write(QUARANTINE, failing)
    failed = store.read(QUARANTINE).groupBy("table_name").agg(F.count(F.lit(1)).alias("failed_count"))
    counts = store.counts([PREFIX + name for name in SILVER_TABLES]).select(
        F.substring("table_name", len(PREFIX) + 1, 100).alias("table_name"), F.col("row_count").alias("passed_count")
    )
    return counts.join(failed, "table_name", "left").select(
        "table_name", "passed_count", F.coalesce("failed_count", F.lit(0)).cast("bigint").alias("failed_count")
    )
