"""Lazy composition of every layer from landing data.

``build`` wires sources and operators into DataFrames without running anything;
Catalyst plans each table when it is written or collected. The stage jobs in
``clinicflow.plans.jobs`` materialize the same tables layer by layer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.operators import bronze as B
from clinicflow.operators import gold as G
from clinicflow.operators import quality as Q
from clinicflow.operators.omop import MAPPERS, OMOP_SOURCES
from clinicflow.operators.silver import SILVER_TABLES, SOURCE_TYPES, public, silver_table
from clinicflow.sources.documents import parsed_documents
from clinicflow.sources.landing import Landing

BRONZE_TABLES = ["bronze_fhir_resources", "bronze_rejected_records", "bronze_ingestion_audit"]
QUALITY_TABLES = ["quality_check_results", "quality_failed_records", "quality_run_summary"]
GOLD_TABLES = [
    "gold_patient_summary",
    "gold_condition_prevalence",
    "gold_encounter_utilization",
    "gold_claim_cost_summary",
    "gold_medication_usage",
    "gold_population_health_cohort",
]


def gold_table(
    silver: Mapping,
    name: str,
    as_of: dt.date,
    latest_records: DataFrame | None = None,
    linked_conditions: DataFrame | None = None,
) -> DataFrame:
    """One Gold table (default options) from Silver tables with source order; only the
    Silver tables it needs are read. Precomputed latest patient records and linked
    conditions may be passed in, so that several tables share them."""

    def latest():
        if latest_records is not None:
            return latest_records
        return G.latest_patient_record(silver["silver_patient"])

    def linked():
        if linked_conditions is not None:
            return linked_conditions
        return G.patient_linked_condition(silver["silver_condition"])

    if name == "gold_patient_summary":
        return G.gold_patient_summary(
            latest(),
            silver["silver_condition"],
            silver["silver_encounter"],
            silver["silver_medication"],
            silver["silver_claim"],
            as_of,
        )
    if name == "gold_condition_prevalence":
        return G.gold_condition_prevalence(silver["silver_condition"], latest(), as_of)
    if name == "gold_encounter_utilization":
        return G.gold_encounter_utilization(silver["silver_encounter"])
    if name == "gold_claim_cost_summary":
        return G.gold_claim_cost_summary(silver["silver_claim"], linked())
    if name == "gold_medication_usage":
        return G.gold_medication_usage(silver["silver_medication"], linked())
    if name == "gold_population_health_cohort":
        return G.gold_population_health_cohort(latest(), silver["silver_condition"], as_of)
    raise KeyError(name)


def gold_tables(silver: Mapping, as_of: dt.date) -> dict[str, DataFrame]:
    """The six Gold tables."""
    return {name: gold_table(silver, name, as_of) for name in GOLD_TABLES}


def quality_tables(
    spark: SparkSession, bronze: DataFrame, silver: dict[str, DataFrame], config: RunConfig
) -> dict[str, DataFrame]:
    run = Q.run_checks(bronze, silver, config.as_of)
    failed = Q.quality_failed_records(run, config)
    results = Q.quality_check_results(spark, failed, config)
    return {
        "quality_check_results": results,
        "quality_failed_records": failed,
        "quality_run_summary": Q.quality_run_summary(results, config),
    }


class LazyTables(Mapping):
    """A read-only mapping whose DataFrames are built on first access."""

    def __init__(self, names: list[str], make):
        self._names = list(names)
        self._make = make
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._make(name)
        return self._built[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class Layers:
    """All tables of one load, as lazy DataFrames built on first use.

    Each Silver table reads only the documents that may hold its resource types,
    so it skips parsing the rest."""

    def __init__(
        self,
        spark: SparkSession,
        landing: Landing,
        config: RunConfig,
        hash_mode: str = "python",
        materialize_at: str | None = None,
        materialize: list[str] | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.config = config
        self.hash_mode = hash_mode
        self.materialize_at = materialize_at
        self.materialize = materialize or SILVER_TABLES
        self.silver = LazyTables(SILVER_TABLES, self._silver_table)
        self._tables = LazyTables(TABLE_NAMES, self._table)
        self._quality: dict[str, DataFrame] | None = None

    @cached_property
    def documents(self) -> DataFrame:
        return parsed_documents(self.landing)

    @cached_property
    def resources(self) -> DataFrame:
        return B.unbundle(self.documents, hash_mode=self.hash_mode)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze rows with the internal ``source_order`` and parsed ``resource``."""
        return B.bronze_with_order(self.resources, self.config)

    @cached_property
    def rejected(self) -> DataFrame:
        """The quarantine, from one pass over the documents."""
        return B.bronze_rejected_records(self.documents, self.config)

    def bronze_public(self) -> DataFrame:
        return self.bronze.select(*B.BRONZE_COLUMNS)

    @cached_property
    def parsed_resources(self) -> DataFrame:
        """Resources of the Silver tables in ``materialize``, parsed once and written
        (partitioned by type) under ``materialize_at``; each table then reads its own part."""
        types = sorted({t for name in self.materialize for t in SOURCE_TYPES[name]})
        typed = B.unbundle(parsed_documents(self.landing, types), hash_mode="none")
        rows = B.bronze_with_order(typed, self.config).where(F.col("resource_type").isin(*types))
        rows.select("resource", B.ORDER, "resource_type").write.partitionBy("resource_type").parquet(
            self.materialize_at
        )
        schema = f"resource variant, {B.ORDER} struct<source_file:string,position:int,entry_index:int>, resource_type string"
        return self.spark.read.schema(schema).parquet(self.materialize_at)

    def _silver_table(self, name: str) -> DataFrame:
        if self.materialize_at and name in self.materialize:
            return silver_table(self.parsed_resources, name)
        typed = B.unbundle(parsed_documents(self.landing, SOURCE_TYPES[name]), hash_mode="none")
        return silver_table(B.bronze_with_order(typed, self.config), name)

    @cached_property
    def public_silver(self) -> Mapping:
        return LazyTables(SILVER_TABLES, lambda name: public(self.silver[name]))

    def _table(self, name: str) -> DataFrame:
        if name == "bronze_fhir_resources":
            return self.bronze_public()
        if name == "bronze_rejected_records":
            return self.rejected
        if name == "bronze_ingestion_audit":
            return B.bronze_ingestion_audit(self.bronze_public(), self.config)
        if name in SILVER_TABLES:
            return self.public_silver[name]
        if name in QUALITY_TABLES:
            if self._quality is None:
                self._quality = quality_tables(self.spark, self.bronze_public(), self.silver, self.config)
            return self._quality[name]
        if name in OMOP_SOURCES:
            return MAPPERS[name](self.public_silver[OMOP_SOURCES[name][0]])
        return gold_table(self.silver, name, self.config.as_of)

    def tables(self) -> Mapping:
        """The 27 tables by name, internal columns removed, built on first access."""
        return self._tables


def build(
    spark: SparkSession,
    landing: Landing,
    config: RunConfig | None = None,
    hash_mode: str = "python",
    materialize_at: str | None = None,
    materialize: list[str] | None = None,
) -> Layers:
    """Every layer over ``landing``, lazily. With ``materialize_at`` (a fresh folder
    in shared storage), the resources of the Silver tables in ``materialize`` (default
    all) are parsed once and stored there, for queries that read several of them."""
    return Layers(spark, landing, config or RunConfig(), hash_mode, materialize_at, materialize)


TABLE_NAMES = (
    BRONZE_TABLES
    + [
        "silver_patient",
        "silver_encounter",
        "silver_condition",
        "silver_observation",
        "silver_medication",
        "silver_claim",
        "silver_procedure",
        "silver_provider",
    ]
    + QUALITY_TABLES
    + [
        "omop_person",
        "omop_visit_occurrence",
        "omop_condition_occurrence",
        "omop_measurement",
        "omop_drug_exposure",
        "omop_procedure_occurrence",
        "omop_payer_plan_period",
    ]
    + GOLD_TABLES
)
