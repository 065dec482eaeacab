"""Stage jobs: each reads stored tables, writes its own and reports row counts.

Bronze is stored partitioned by type so that each Silver table reads
only the files of its own types, and each stage reads the previous stage's stored
tables, never the landing data again. Bronze and Silver keep the internal
``source_order`` column that Gold needs to pick the copy loaded last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.functions.dates import timestamp_lit
from clinicflow.functions.hashing import small_batches
from clinicflow.functions.keys import stable_key
from clinicflow.operators import bronze as B
from clinicflow.operators import quality as Q
from clinicflow.operators.omop import OMOP_SOURCES, OMOP_TABLES, MAPPERS
from clinicflow.operators.silver import SILVER_TABLES, SOURCE_TYPES, parse_stored_bronze, public, silver_table
from clinicflow.operators import gold as G
from clinicflow.operators.vocabulary import CODED_TABLES, CONCEPT_IDS, source_concepts, with_concepts
from clinicflow.plans.layers import BRONZE_TABLES, GOLD_TABLES, TABLE_NAMES, gold_table
from clinicflow.sinks.export import export_json_tables
from clinicflow.sinks.releases import Releases
from clinicflow.sinks.store import TableStore
from clinicflow.sources.documents import parsed_documents
from clinicflow.sources.landing import Landing

RUN_TABLE_COUNTS = "run_table_counts"
RUN_SUMMARY = "run_summary"


STORED_BRONZE_SCHEMA = (
    "batch_id string, source_file string, resource_id string, raw_resource_json string, raw_hash string, "
    "parse_status string, ingested_at timestamp, "
    "source_order struct<source_file:string,position:int,entry_index:int>, resource_type string, type_folder string"
)
# Bronze has one folder for each type. A folder name cannot be empty, so an empty type shares one.
TYPE_FOLDER = "type_folder"


PARTITIONED = {"bronze_fhir_resources": STORED_BRONZE_SCHEMA}


def stored_bronze(store: TableStore, types: list[str] | None = None) -> DataFrame:
    """Stored Bronze with its columns in table order; with ``types``, only their folders are read."""
    rows = store.read("bronze_fhir_resources", STORED_BRONZE_SCHEMA)
    if types:
        rows = rows.where(F.col(TYPE_FOLDER).isin(*types) & F.col("resource_type").isin(*types))
    return rows.select(*B.BRONZE_COLUMNS, B.ORDER)


def stored_silver(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in SILVER_TABLES}


def bronze_ingest_job(
    spark: SparkSession, landing: Landing, store: TableStore, config: RunConfig, hash_mode: str = "python"
) -> DataFrame:
    """Landing data to the three Bronze tables. One pass parses every document and
    yields Bronze and quarantine rows together; that projection (about the size of
    Bronze itself) is kept on executor disk while the two tables are written, then
    released. A lost executor recomputes its part from the landing data."""
    with small_batches(spark):
        outcome = B.landing_outcome(parsed_documents(landing), config, hash_mode).persist(StorageLevel.DISK_ONLY)
        try:
            parsed = outcome.where(F.col("parse_status") == F.lit("parsed"))
            folder = F.coalesce(F.nullif(F.col("resource_type"), F.lit("")), F.lit("none")).alias(TYPE_FOLDER)
            # Regrouped by type, so that a type has few files; adaptive execution splits the large ones.
            rows = parsed.select(*B.BRONZE_COLUMNS, B.ORDER, folder).hint("rebalance", TYPE_FOLDER)
            store.write("bronze_fhir_resources", rows, partition_by=[TYPE_FOLDER])
            rejected = outcome.where(F.col("parse_status") == F.lit("rejected"))
            store.write("bronze_rejected_records", rejected.select(*B.REJECTED_COLUMNS))
        finally:
            outcome.unpersist()
    audit = B.bronze_ingestion_audit(stored_bronze(store).select(*B.BRONZE_COLUMNS), config)
    store.write("bronze_ingestion_audit", audit)
    return store.counts(BRONZE_TABLES, PARTITIONED)


def silver_parse_job(spark: SparkSession, store: TableStore) -> DataFrame:
    """Stored Bronze to the eight Silver tables; each reads only its type partitions."""
    typed = {name: parse_stored_bronze(stored_bronze(store, SOURCE_TYPES[name])) for name in SILVER_TABLES}
    store.write_all({name: silver_table(rows, name) for name, rows in typed.items()})
    return store.counts(SILVER_TABLES)


def quality_checks_job(spark: SparkSession, store: TableStore, config: RunConfig) -> DataFrame:
    """The eight checks on stored tables. Evidence is written first; results are
    counted from the stored evidence, and the summary from the stored results, so no
    check runs twice."""
    bronze = stored_bronze(store).select(*B.BRONZE_COLUMNS)
    silver = stored_silver(store)
    run = Q.run_checks(bronze, silver, config.as_of)
    store.write("quality_failed_records", Q.quality_failed_records(run, config))
    store.write("quality_check_results", Q.quality_check_results(spark, store.read("quality_failed_records"), config))
    store.write("quality_run_summary", Q.quality_run_summary(store.read("quality_check_results"), config))
    return store.read("quality_check_results")


def omop_build_job(spark: SparkSession, store: TableStore) -> DataFrame:
    silver = stored_silver(store)
    store.write_all({name: MAPPERS[name](public(silver[OMOP_SOURCES[name][0]])) for name in OMOP_TABLES})
    return store.counts(OMOP_TABLES)


def omop_standard_concepts_job(store: TableStore, vocabulary: DataFrame, config: RunConfig) -> DataFrame:
    """The OMOP tables of coded events with source and standard concept ids (0 if none), from
    stored Silver; returns all their rows by source id. The valid concepts are stored first, so
    that Spark knows their size and can split the join of a very frequent code."""
    silver = stored_silver(store)
    store.write("_source_concepts", source_concepts(vocabulary, config.as_of))
    omop_names = {source: name for name, (source, _, _) in OMOP_SOURCES.items()}
    coded, tables = None, {}
    for table, system, code in CODED_TABLES:
        name = omop_names[table]
        rows = with_concepts(public(silver[table]), system, code, store.read("_source_concepts"))
        tables[name] = MAPPERS[name](rows, keep=CONCEPT_IDS)
        part = rows.select(
            F.lit(name).alias("omop_table"),
            F.col(OMOP_SOURCES[name][2]).alias("source_id"),
            stable_key(F.col("patient_id")).alias("person_id"),
            F.col(code).alias("source_code"),
            *CONCEPT_IDS,
        )
        coded = part if coded is None else coded.unionByName(part)
    store.write_all(tables)
    return coded


LATEST = "_latest_patient_record"
LINKED = "_patient_linked_condition"


def gold_publish_job(
    spark: SparkSession, store: TableStore, config: RunConfig, silver: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The six Gold tables from ``silver``, by default the Silver tables of ``store``. The latest patient records and each
    patient's last loaded condition are stored first and shared by the tables that
    need them, so neither aggregate runs more than once."""
    silver = silver or stored_silver(store)
    shared = {LATEST: G.latest_patient_record(silver["silver_patient"]), LINKED: G.patient_linked_condition(silver["silver_condition"])}
    store.write_all(shared)
    latest, linked = store.read(LATEST), store.read(LINKED)
    store.write_all({name: gold_table(silver, name, config.as_of, latest, linked) for name in GOLD_TABLES})
    return store.counts(GOLD_TABLES)


def run_table_counts(spark: SparkSession, store: TableStore, config: RunConfig, source_path: str) -> DataFrame:
    """Row count of each of the 27 stored tables, written as ``run_table_counts``."""
    counts = store.counts(TABLE_NAMES, PARTITIONED).select(
        F.lit(config.batch_id).alias("batch_id"),
        F.lit(source_path).alias("source_path"),
        "table_name",
        "row_count",
        timestamp_lit(config.run_time).alias("generated_at"),
    )
    store.write(RUN_TABLE_COUNTS, counts)
    return store.read(RUN_TABLE_COUNTS)


def layer_metrics(table_counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Headline totals of one run from its table counts and quality summary."""

    def rows_of(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("row_count"))), F.lit(0)).cast("bigint")

    name = F.col("table_name")
    totals = table_counts.agg(
        rows_of(name == "bronze_fhir_resources").alias("bronze_resources"),
        rows_of(name == "silver_patient").alias("patients"),
        rows_of(name.startswith("silver_")).alias("silver_rows"),
        rows_of(name.startswith("omop_")).alias("omop_rows"),
        rows_of(name.startswith("gold_")).alias("gold_rows"),
    )
    # Both sides hold exactly one row.
    return totals.crossJoin(summary.select("checks_run", "checks_failed", "failed_record_count"))


def public_tables(store: TableStore) -> dict[str, DataFrame]:
    """The 27 stored tables without internal columns."""
    out = {}
    for name in TABLE_NAMES:
        df = stored_bronze(store).select(*B.BRONZE_COLUMNS) if name == "bronze_fhir_resources" else store.read(name)
        out[name] = public(df)
    return out


def run_summary(store: TableStore, config: RunConfig, source: str, output: str) -> DataFrame:
    """One row: batch, source, output, the 27 row counts as a map and the quality
    summary as a struct."""
    counts = store.read(RUN_TABLE_COUNTS).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("table_name", "row_count")))).alias("table_counts")
    )
    quality = store.read("quality_run_summary").select(
        F.struct("batch_id", "checks_run", "checks_passed", "checks_failed", "failed_record_count", "checked_at").alias(
            "quality"
        )
    )
    return counts.crossJoin(quality).select(
        F.lit(config.batch_id).alias("batch_id"),
        F.lit(source).alias("source"),
        F.lit(output).alias("output"),
        "table_counts",
        "quality",
    )


def fhir_lakehouse_run(
    spark: SparkSession,
    landing: Landing,
    store: TableStore,
    config: RunConfig,
    source: str,
    export_dir: str | None = None,
    hash_mode: str = "python",
) -> DataFrame:
    """The whole load: Bronze, Silver, quality, OMOP and Gold tables in order, the
    table counts, the run summary and (when ``export_dir`` is given) a JSON export.
    A failed check never stops the run."""
    bronze_ingest_job(spark, landing, store, config, hash_mode=hash_mode)
    silver_parse_job(spark, store)
    quality_checks_job(spark, store, config)
    omop_build_job(spark, store)
    gold_publish_job(spark, store, config)
    run_table_counts(spark, store, config, source)
    store.write(RUN_SUMMARY, run_summary(store, config, source, store.root))
    summary = store.read(RUN_SUMMARY)
    if export_dir:
        tables = public_tables(store)
        tables[RUN_SUMMARY] = summary
        export_json_tables(spark, tables, export_dir, config.batch_id, counted=list(TABLE_NAMES))
    return summary


def release_publish_job(
    spark: SparkSession, landing: Landing, releases: Releases, config: RunConfig, source: str, hash_mode: str = "python"
) -> DataFrame:
    """The whole load, published as one release: its tables are written where no reader looks,
    and replace those of the release before all at once. Returns the run summary."""
    with releases.publication() as store:
        return fhir_lakehouse_run(spark, landing, store, config, source, hash_mode=hash_mode)
