"""Loading only what has newly landed.

Bronze, Silver and OMOP tables grow by one folder per load, since their rows depend on one
resource alone. So does a summary of each load for every patient: counts, exact sums and the records
loaded last. Gold tables are built from the summaries of all loads, not from all Silver rows, and each load
leaves its own, so that a load that fails changes none that are read. A load counts once its
list of files is stored, which happens last: a load that was cut off is not read, and the next
one overwrites it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.config import RunConfig
from clinicflow.operators.gold import summarised
from clinicflow.operators.omop import OMOP_TABLES
from clinicflow.operators.silver import SILVER_TABLES
from clinicflow.plans import jobs
from clinicflow.plans.layers import GOLD_TABLES
from clinicflow.sinks.store import NO_COLUMNS, TableStore
from clinicflow.sources.landing import Landing

GROWING = ["bronze_fhir_resources", "bronze_rejected_records", *SILVER_TABLES, *OMOP_TABLES]
LOADED_FILES = "loaded_files"
_NEW_FILES = "_new_files"
_SUMMARY = "_patients_"
SUMMARISED = ["silver_patient", "silver_condition", "silver_encounter", "silver_medication", "silver_claim"]


@dataclass(frozen=True)
class LoadStore(TableStore):
    """The part of each table that one load adds."""

    load: int = 0

    def path(self, name: str) -> str:
        return f"{super().path(name)}/load={self.load}"


def _is_stored(store: TableStore, name: str) -> bool:
    try:
        store.read(name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def finished_loads(store: TableStore) -> list[int]:
    """The numbers of the loads whose tables are complete."""
    if not _is_stored(store, LOADED_FILES):
        return []
    return sorted(row[0] for row in store.read(LOADED_FILES).select("load").distinct().collect())


def grown_table(store: TableStore, name: str, loads: list[int], schema: str | None = None) -> DataFrame:
    """A growing table as the given loads left it. ``schema`` may name fewer columns, ``load`` among them."""
    stored = jobs.PARTITIONED.get(name)
    rows = store.read(name, schema or (f"{stored}, load int" if stored else None))
    return rows.where(F.col("load").isin(*loads)).drop("load")


def gold_tables(store: TableStore, loads: list[int], schema: T.StructType | None = None) -> dict[str, DataFrame]:
    """The Gold tables as the last of the given loads left them. ``schema`` may name fewer columns."""
    last = LoadStore(store.spark, store.root, store.format, load=max(loads))
    return {name: last.read(name, schema) for name in GOLD_TABLES}


def _new_files(landing: Landing, store: TableStore, loads: list[int]) -> DataFrame:
    file = ["source_file", "landed_at"]
    landed = landing.lines.select(*file).unionByName(landing.files.select(*file)).distinct()
    return landed.join(store.read(LOADED_FILES), file, "left_anti") if loads else landed


def patient_summaries(part: LoadStore, loads: list[int]) -> dict[str, DataFrame]:
    """Stores the summaries of the load ``part`` and returns those of all ``loads``, by the Silver table
    that each stands for. Loads stored before there were summaries get theirs now."""
    earlier = [load for load in loads if load != part.load]
    missing = [] if not earlier or _is_stored(replace(part, load=max(earlier)), _SUMMARY + "silver_patient") else earlier
    for load in [*missing, part.load]:
        place = replace(part, load=load)
        place.write_all({_SUMMARY + name: rows for name, rows in summarised(jobs.stored_silver(place)).items()})
    whole = TableStore(part.spark, part.root, part.format)
    return {name: grown_table(whole, _SUMMARY + name, loads) for name in SUMMARISED}


def load_new_files(spark: SparkSession, landing: Landing, store: TableStore, config: RunConfig) -> bool:
    """Brings the stored tables up to date with ``landing``; False if it holds no new file.
    A file is known by its path and arrival time. Texts of files loaded earlier are not parsed."""
    loads = finished_loads(store)
    store.write(_NEW_FILES, _new_files(landing, store, loads))
    files = store.read(_NEW_FILES)
    earliest = files.agg(F.min("landed_at"))
    if files.isEmpty():
        return False

    def new(rows: DataFrame) -> DataFrame:
        # The bound on arrival lets the scan skip older data before the files are compared.
        recent = rows.where(F.col("landed_at") >= earliest.scalar())
        return recent.join(files, ["source_file", "landed_at"], "left_semi").select(*rows.columns)

    part = LoadStore(spark, store.root, store.format, load=max(loads, default=-1) + 1)
    jobs.bronze_ingest_job(spark, Landing(lines=new(landing.lines), files=new(landing.files)), part, config)
    jobs.silver_parse_job(spark, part)
    jobs.omop_build_job(spark, part)
    jobs.gold_publish_job(spark, part, config, patient_summaries(part, [*loads, part.load]))
    part.write(LOADED_FILES, files)
    return True


def table_counts(store: TableStore) -> DataFrame:
    """Rows of each table that the loads keep up to date, 0 before the first load."""
    loads = finished_loads(store)
    if not loads:
        return store.spark.createDataFrame([(name, 0) for name in [*GROWING, *GOLD_TABLES]], "table_name string, row_count long")
    tables = {name: grown_table(store, name, loads, "load int") for name in GROWING}
    tables |= gold_tables(store, loads, NO_COLUMNS)
    counts = None
    for name, rows in tables.items():
        count = rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts
