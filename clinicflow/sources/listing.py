"""What the loader will read: the landed files and a pre-load census."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.json import is_blank, json_string, parse_strict, strip_ws
from clinicflow.sources.landing import Landing, has_suffix
from clinicflow.sql import RESOURCES_CTE


def landing_file_listing(landing: Landing) -> DataFrame:
    """One row per distinct landed ``.json``/``.ndjson`` path (suffix case-insensitive):
    ``source_file, file_format, landed_at, line_count``. A file delivered twice is one
    row; its line count counts each line number once, blank lines included."""
    ndjson = (
        landing.lines.where(has_suffix(F.col("source_file"), ".ndjson"))
        .groupBy("source_file")
        .agg(
            F.lit("ndjson").alias("file_format"),
            F.max("landed_at").alias("landed_at"),
            F.count_distinct("line_number").alias("line_count"),
        )
    )
    json_files = (
        landing.files.where(has_suffix(F.col("source_file"), ".json"))
        .groupBy("source_file")
        .agg(
            F.lit("json").alias("file_format"),
            F.max("landed_at").alias("landed_at"),
            F.lit(1).cast("bigint").alias("line_count"),
        )
    )
    return ndjson.unionByName(json_files)


def source_resource_census(landing: Landing) -> DataFrame:
    """One row: ``file_count`` landed files and ``resource_count`` resources expected
    before parsing: non-blank NDJSON lines (every delivered copy), Bundle entries,
    1 for other valid JSON files and 0 for invalid or empty ones."""
    files = landing_file_listing(landing).agg(F.count(F.lit(1)).alias("file_count"))
    ndjson_lines = (
        landing.lines.where(has_suffix(F.col("source_file"), ".ndjson"))
        .where(~is_blank(F.col("line_text")))
        .select(F.lit(1).cast("bigint").alias("resources"))
    )
    doc = F.col("doc")
    entries = F.try_variant_get(doc, "$.entry", "array<variant>")
    is_bundle = (json_string(doc, "$.resourceType") == F.lit("Bundle")) & entries.isNotNull()
    expected = F.when(doc.isNull(), F.lit(0)).when(is_bundle, F.size(entries)).otherwise(F.lit(1))
    # Counted before repeated paths go, so that no file text is shuffled.
    json_counts = (
        landing.files.where(has_suffix(F.col("source_file"), ".json"))
        .select("source_file", parse_strict(strip_ws(F.col("file_text"))).alias("doc"))
        .select("source_file", expected.cast("bigint").alias("resources"))
        .groupBy("source_file")
        .agg(F.max("resources").alias("resources"))
        .select("resources")
    )
    resources = ndjson_lines.unionByName(json_counts).agg(
        F.coalesce(F.sum("resources"), F.lit(0)).cast("bigint").alias("resource_count")
    )
    return files.crossJoin(resources)


# Reference SQL: the landed files by suffix, each path once.
LANDING_FILE_LISTING_SQL = """
SELECT source_file, 'ndjson' AS file_format, max(landed_at AT TIME ZONE 'UTC') AS landed_at,
       count(DISTINCT line_number) AS line_count
FROM fhir_ndjson_lines WHERE lower(source_file) LIKE '%.ndjson' GROUP BY source_file
UNION ALL
SELECT source_file, 'json', max(landed_at AT TIME ZONE 'UTC'), 1
FROM fhir_json_files WHERE lower(source_file) LIKE '%.json' GROUP BY source_file
"""

# Reference SQL: files and expected resources before loading.
SOURCE_RESOURCE_CENSUS_SQL = RESOURCES_CTE + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT source_file FROM fhir_ndjson_lines WHERE lower(source_file) LIKE '%.ndjson'
                              UNION SELECT source_file FROM fhir_json_files WHERE lower(source_file) LIKE '%.json'))
         AS file_count,
       (SELECT count(*) FROM nd)
       + (SELECT coalesce(sum(CASE WHEN NOT whole_ok THEN 0
                                   WHEN json_type(CAST(file_text AS JSON), '$.resourceType') = 'VARCHAR'
                                        AND json_extract_string(CAST(file_text AS JSON), '$.resourceType') = 'Bundle'
                                        AND json_type(CAST(file_text AS JSON), '$.entry') = 'ARRAY'
                                   THEN json_array_length(CAST(file_text AS JSON), '$.entry') ELSE 1 END), 0)
          FROM jf) AS resource_count
"""
