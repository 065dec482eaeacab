"""The landing zone in two shapes.

* ``lines``: one row per physical line of a landed newline-delimited file:
  ``source_file, line_number (1-based, blank lines counted), line_text, landed_at``.
* ``files``: one row per landed JSON file with its whole text:
  ``source_file, file_text, landed_at``.

Both can be read from stored landing tables (``read_landing_tables``) or built from a
directory of real files (``read_landing_directory``). Everything downstream reads
these two frames, so the two routes give the same results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.sources import bundles

LINES_TABLE = "fhir_ndjson_lines"
FILES_TABLE = "fhir_json_files"
VOCABULARY_TABLE = "concept_vocabulary"

LINES_COLUMNS = ["source_file", "line_number", "line_text", "landed_at"]
FILES_COLUMNS = ["source_file", "file_text", "landed_at"]

# Case-insensitive suffix filters for the two formats.
JSON_GLOB = "*.[jJ][sS][oO][nN]"
NDJSON_GLOB = "*.[nN][dD][jJ][sS][oO][nN]"


@dataclass(frozen=True)
class Landing:
    lines: DataFrame
    files: DataFrame
    #: The rows of ``files`` that are too large to parse whole, where a source knows them without reading.
    large_files: DataFrame | None = None
    #: Whether the files were named, and so load whatever their suffix.
    named: bool = False

    @cached_property
    def cut_files(self) -> DataFrame:
        """``files`` with large Bundles cut into entries, for the loaders. Looks for them once, on first use."""
        large = self.files.where(bundles.is_large(F.col("file_text"))) if self.large_files is None else self.large_files
        return self.files if large.isEmpty() else bundles.with_bundles_cut(self.files, large)


def read_landing_tables(spark: SparkSession, folder: str) -> Landing:
    """Landing tables stored as Parquet under ``folder``."""
    lines = spark.read.parquet(f"{folder}/{LINES_TABLE}.parquet").select(*LINES_COLUMNS)
    files = spark.read.parquet(f"{folder}/{FILES_TABLE}.parquet").select(*FILES_COLUMNS)
    return Landing(lines=lines, files=files)


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{VOCABULARY_TABLE}.parquet")


def has_suffix(path, suffix: str):
    """Case-insensitive suffix test on a path column."""
    return F.lower(path).endswith(suffix)


def _is_file(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return found is not None and len(found) == 1 and found[0].isFile()


def read_landing_directory(spark: SparkSession, path: str) -> Landing:
    """Landing frames from real files under ``path`` (searched recursively), or from the one file
    that ``path`` names: by line if it ends in ``.ndjson``, else whole, whatever its suffix.

    ``.json`` files are read whole, one row per file. ``.ndjson`` files are read with
    the splittable line reader, so a large export is spread over many tasks; line
    numbers are rebuilt from each split's position: lines of earlier splits of the
    same file plus the position inside the split. The file modification time stands in
    for the arrival time.
    """
    named = _is_file(spark, path)
    by_line = path.lower().endswith(".ndjson")
    reader = lambda glob: spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*" if named else glob)
    whole = reader(JSON_GLOB).text(path, wholetext=True).where(F.lit(not (named and by_line)))
    columns = [
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("file_text"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ]
    # Spark compares sizes in the file listing, so smaller files are not read for it.
    large = whole.where(F.col("_metadata.file_size") >= bundles.LARGE_FILE).select(*columns)
    files = whole.select(*columns)
    raw = (
        reader(NDJSON_GLOB)
        .text(path)
        .where(F.lit(by_line or not named))
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("line_text"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    # One row per split: its first row id and its line count. The number of splits is
    # the input size over the split size, small enough for a window per file.
    splits = raw.groupBy("source_file", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("split_lines")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start")
    splits = splits.withColumn(
        "lines_before", F.coalesce(F.sum("split_lines").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    lines = raw.join(splits, ["source_file", "block_start"]).select(
        "source_file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).cast("int").alias("line_number"),
        "line_text",
        "landed_at",
    )
    return Landing(lines=lines, files=files, large_files=large, named=named)
