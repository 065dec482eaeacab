"""A folder of named tables written with Spark's own writers.

Stage jobs hand tables to each other only through a store, which also cuts the
lineage between stages: a lost executor recomputes from the last stored table, not
from the landing files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The schema for counting rows: it names no column, so Spark need not look one up in the files first.
NO_COLUMNS = T.StructType([])

#: Tables written at the same time.
WRITERS = 4


def write_together(spark: SparkSession, write: Callable[[str, DataFrame], None], tables: Mapping[str, DataFrame]) -> None:
    """``write(name, table)`` for each table, some at the same time: while the last tasks of one run, the
    other cores work on the next. Raises the first error once all have ended."""
    inheriting = inheritable_thread_target(spark)
    with ThreadPoolExecutor(WRITERS) as pool:
        running = [pool.submit(inheriting(write), name, df) for name, df in tables.items()]
    for one in running:
        one.result()


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str
    format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the table's data and schema."""
        writer = df.write.mode("overwrite").format(self.format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, none of which is computed from another."""
        write_together(self.spark, self.write, tables)

    def read(self, name: str, schema: str | T.StructType | None = None) -> DataFrame:
        """A stored table; pass ``schema`` for partitioned tables that may be empty."""
        reader = self.spark.read.format(self.format)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def counts(self, names: list[str], schemas: dict[str, str] | None = None) -> DataFrame:
        """``table_name, row_count`` of stored tables, as one lazy union."""
        schemas = schemas or {}
        parts = [self.read(n, schemas.get(n, NO_COLUMNS)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
