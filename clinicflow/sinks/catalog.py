"""Publishing tables into a catalog namespace."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.schemas import OMOP_SCHEMAS
from clinicflow.sinks.store import TableStore


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_ident(namespace)}{where}")


def _is_table(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.getTable(f"{_ident(namespace)}.{_ident(name)}").tableType != "VIEW"


def _show(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Makes ``namespace.name`` a view of ``query``. A view is altered in one step; a table that
    had the name is dropped once the view stands."""
    full = f"{_ident(namespace)}.{_ident(name)}"
    if not spark.catalog.tableExists(full):
        spark.sql(f"CREATE VIEW {full} AS {query}")
    elif _is_table(spark, namespace, name):
        aside = f"{_ident(namespace)}.{_ident(name + '_' + uuid.uuid4().hex)}"
        spark.sql(f"ALTER TABLE {full} RENAME TO {aside}")
        try:
            spark.sql(f"CREATE VIEW {full} AS {query}")
        except Exception:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {full}")
            raise
        spark.sql(f"DROP TABLE {aside}")
    else:
        spark.sql(f"ALTER VIEW {full} AS {query}")


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    namespace: str,
    format: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Publish each table as ``namespace.name``, replacing data and schema, and return
    ``table_name, row_count`` read back from the catalog by name.

    All tables are first written to a new folder under the namespace's location. Only then do the
    names, which are views, turn to it: a write that fails leaves every earlier table
    readable, and a table may be computed from its own earlier version. Earlier folders stay."""
    create_namespace(spark, namespace, location)
    place = (location or spark.catalog.getDatabase(_ident(namespace)).locationUri).rstrip("/")
    store = TableStore(spark, f"{place}/published-{uuid.uuid4().hex}", format)
    store.write_all(tables)
    for name in tables:
        _show(spark, namespace, name, f"SELECT * FROM {format}.{_ident(store.path(name))}")
    parts = [
        spark.table(f"{_ident(namespace)}.{_ident(name)}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def described_tables(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    """``table_name, column_names, column_types, row_count`` of catalog tables, read by name."""
    out = None
    for name in names:
        table = spark.table(f"{_ident(namespace)}.{_ident(name)}")
        columns, types = zip(*table.dtypes)
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.array(*map(F.lit, columns)).alias("column_names"),
            F.array(*map(F.lit, types)).alias("column_types"),
            "row_count",
        )
        out = row if out is None else out.unionByName(row)
    return out


def create_omop_tables(spark: SparkSession, namespace: str, format: str = "parquet", location: str | None = None) -> list[str]:
    """Create the seven typed OMOP tables when absent, so consumers can query them
    before the first load. Existing tables are left as they are."""
    create_namespace(spark, namespace, location)
    created = []
    for name, schema in OMOP_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").format(format).saveAsTable(
            f"{_ident(namespace)}.{_ident(name)}"
        )
        created.append(name)
    return created
