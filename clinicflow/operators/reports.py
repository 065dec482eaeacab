"""Dashboard reports: Gold and quality tables in display order, no row limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_top_conditions(prevalence: DataFrame) -> DataFrame:
    return prevalence.orderBy(F.desc("patient_count"), F.asc("condition_display"))


def report_encounters_by_month(utilization: DataFrame) -> DataFrame:
    return utilization.orderBy(F.asc("encounter_month"))


def report_claim_cost(cost: DataFrame) -> DataFrame:
    return cost.orderBy(F.desc("total_claim_amount"))


def report_medication_usage(usage: DataFrame) -> DataFrame:
    return usage.orderBy(F.desc("request_count"), F.asc("medication_display"))


def report_cohort(cohort: DataFrame) -> DataFrame:
    return cohort.orderBy(F.asc("age_group"), F.asc("patient_id"))


def report_quality_gates(results: DataFrame) -> DataFrame:
    """All checks without the batch column; ``pass`` sorts before ``fail``."""
    return results.select("check_name", "table_name", "failed_count", "status", "checked_at").orderBy(
        F.desc("status"), F.asc("check_name")
    )
