"""Change history: every version of a resource with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.bronze import source_order

KEY = ["resource_type", "resource_id"]


def resource_version_history(resources: DataFrame) -> DataFrame:
    """One row per version of each resource with an id, oldest first from 1.

    Copies are ordered by arrival, then by source order. A version starts wherever the
    content hash differs from the copy before, so a return to earlier content is a new
    version, while key order, spacing and escapes make none. Numbers differ when they are written
    differently (``20`` and ``20.0``, ``0.1`` and ``0.10``). ``resources``
    are unbundled resources with Python content hashes.

    All steps need the rows of one resource together and in order, so they share a single
    shuffle on its type and id; sorting and windows spill to disk for one with many copies.
    """
    place = source_order(F.col("source_file"), F.col("position"), F.col("entry_index"))
    rows = resources.where(F.col("resource_type").isNotNull() & F.nullif("resource_id", F.lit("")).isNotNull()).select(
        *KEY, "written_hash", "resource_json", F.struct("landed_at", place.alias("place"), "written_hash").alias("arrival")
    )
    in_order = Window.partitionBy(*KEY).orderBy("arrival")
    started = ~F.col("written_hash").eqNullSafe(F.lag("written_hash").over(in_order)) | (F.row_number().over(in_order) == 1)
    numbered = rows.withColumn("started", started.cast("bigint")).withColumn(
        "version_number", F.sum("started").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = numbered.groupBy(*KEY, "version_number").agg(
        F.min("arrival.landed_at").alias("valid_from"),
        F.count(F.lit(1)).alias("copy_count"),
        # Only the first copy of a version has started = 1.
        F.max(F.when(F.col("started") == 1, F.col("resource_json"))).alias("raw_resource_json"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version_number"))
    return versions.withColumn("valid_to", valid_to).select(
        *KEY,
        "version_number",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "copy_count",
        "raw_resource_json",
    )
