"""Bronze: raw resources with lineage, the quarantine and ingestion audits.

The internal ``resources`` frame holds one row per unbundled resource with its
parsed Variant value and its source order ``(source_file, position, entry_index)``.
Bronze keeps every parsed resource, repeats included; anything malformed goes to
the quarantine with its text and a reason, and never removes a good line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.config import RunConfig
from clinicflow.functions.dates import timestamp_lit
from clinicflow.functions.hashing import DIGEST_TYPE, canonical_digests, variant_hash
from clinicflow.functions.json import is_object, json_string, node, text
from clinicflow.sources.documents import JSON_FILE, may_hold
from clinicflow.sql import RESOURCES_CTE

BRONZE_COLUMNS = [
    "batch_id",
    "source_file",
    "resource_type",
    "resource_id",
    "raw_resource_json",
    "raw_hash",
    "parse_status",
    "ingested_at",
]
REJECTED_COLUMNS = BRONZE_COLUMNS[:-1] + ["error_message", "ingested_at"]
ORDER = "source_order"

MISSING_TYPE = "Missing resourceType"
NOT_AN_OBJECT = "not a JSON object"
INVALID_JSON = "is not valid JSON"


def source_order(file: Column, position: Column, entry: Column) -> Column:
    """Load order: file path (binary), then line or document index, then entry."""
    return F.struct(file.alias("source_file"), position.alias("position"), entry.alias("entry_index"))


def unbundle(documents: DataFrame, hash_mode: str = "python", keep_invalid: bool = False) -> DataFrame:
    """Valid documents to resources. ``hash_mode`` picks the content hash:
    ``"python"`` (bytes of Python's JSON encoder), ``"variant"`` (JVM only), ``"none"``, or
    ``"untyped"``: none, but the entries of Bundles that hold an untyped one are kept as written. A Bundle with an ``entry`` array gives one row per
    entry whose ``resource`` is a non-empty object (``entry_index`` from 0); a nested
    Bundle stays one row. Any other document is itself one row.

    Columns: ``source_file, position, entry_index, resource (variant), resource_type,
    resource_id, resource_json, doc_text, doc_kind, raw_hash, written_hash, landed_at``; the last hash
    also tells numbers of equal value apart that are written differently.

    With ``keep_invalid``, an invalid document stays as one row whose ``resource`` is
    NULL, so that one pass yields both Bronze and quarantine rows.
    """
    valid = documents if keep_invalid else documents.where(F.col("value").isNotNull())
    entries = F.try_variant_get(F.col("value"), "$.entry", "array<variant>")
    is_bundle = (json_string(F.col("value"), "$.resourceType") == F.lit("Bundle")) & entries.isNotNull()
    # A look at the text spares most documents the look at their value.
    is_bundle = F.when(may_hold(F.col("doc_text"), ["Bundle"]), is_bundle).otherwise(F.lit(False))
    if hash_mode == "python":
        hashes = canonical_digests(F.col("doc_text"))
    elif hash_mode == "untyped":
        typed = lambda entry: json_string(entry, "$.resource.resourceType").isNotNull()
        all_typed = F.coalesce(F.forall(entries, typed), F.lit(True))
        hashes = canonical_digests(F.when(is_bundle & ~all_typed, F.col("doc_text")))
    else:
        hashes = F.lit(None).cast(DIGEST_TYPE)
    staged = valid.select(
        "source_file",
        "position",
        "doc_text",
        "doc_kind",
        "landed_at",
        "first_entry",
        is_bundle.alias("is_bundle"),
        F.when(is_bundle, entries).otherwise(F.array(F.col("value"))).alias("items"),
        hashes.alias("hashes"),
    )
    exploded = staged.select(
        "source_file",
        "position",
        "doc_text",
        "doc_kind",
        "landed_at",
        "first_entry",
        "is_bundle",
        "hashes",
        F.posexplode_outer("items").alias("pos", "item"),
    ).where(F.col("pos").isNotNull())
    resource = F.when(F.col("is_bundle"), node(F.col("item"), "$.resource")).otherwise(F.col("item"))
    rows = exploded.select(
        "source_file",
        "position",
        F.when(F.col("is_bundle"), F.col("pos") + F.coalesce("first_entry", F.lit(0))).cast("int").alias("entry_index"),
        resource.alias("resource"),
        "doc_text",
        "doc_kind",
        "landed_at",
        F.get(F.col("hashes"), F.col("pos")).alias("digest"),
    )
    non_empty = F.size(F.try_variant_get(F.col("resource"), "$", "map<string,variant>")) > 0
    rows = rows.where(F.col("entry_index").isNull() | non_empty)
    if hash_mode == "python":
        raw_hash = F.col("digest.hash")
    elif hash_mode == "variant":
        raw_hash = variant_hash(F.col("resource"))
    else:
        raw_hash = F.lit(None).cast("string")
    return rows.select(
        "source_file",
        "position",
        "entry_index",
        "resource",
        json_string(F.col("resource"), "$.resourceType").alias("resource_type"),
        text(F.col("resource"), "$.id").alias("resource_id"),
        F.coalesce(F.col("digest.json"), F.to_json(F.col("resource"))).alias("resource_json"),
        "doc_text",
        "doc_kind",
        raw_hash.alias("raw_hash"),
        F.coalesce(F.col("digest.written"), raw_hash).alias("written_hash"),
        "landed_at",
    )


def unbundled_resources(resources: DataFrame) -> DataFrame:
    """Public shape of the unbundled resources."""
    return resources.select(
        "source_file",
        "position",
        "entry_index",
        "resource_type",
        "resource_id",
        "resource_json",
    )


def bronze_with_order(resources: DataFrame, config: RunConfig) -> DataFrame:
    """Bronze rows plus the ``source_order`` struct and the parsed ``resource``."""
    return resources.where(F.col("resource_type").isNotNull()).select(
        F.lit(config.batch_id).alias("batch_id"),
        "source_file",
        "resource_type",
        "resource_id",
        F.col("resource_json").alias("raw_resource_json"),
        "raw_hash",
        F.lit("parsed").alias("parse_status"),
        timestamp_lit(config.run_time).alias("ingested_at"),
        source_order(F.col("source_file"), F.col("position"), F.col("entry_index")).alias(ORDER),
        "resource",
    )


def bronze_fhir_resources(resources: DataFrame, config: RunConfig) -> DataFrame:
    """Every parsed resource with lineage, type (case kept), id, compact JSON, content
    hash, batch and ingest time; no de-duplication."""
    return bronze_with_order(resources, config).select(*BRONZE_COLUMNS)


def _line_prefix(kind: Column, position: Column) -> Column:
    return F.when(kind != F.lit(JSON_FILE), F.concat(F.lit("line "), position.cast("string"), F.lit(": ")))


def landing_outcome(documents: DataFrame, config: RunConfig, hash_mode: str = "python") -> DataFrame:
    """Every document's outcome in one pass: a Bronze row for each typed resource and
    a quarantine row for each invalid document or untyped resource. Columns are those
    of both tables plus ``source_order``; ``parse_status`` tells them apart."""
    rows = unbundle(documents, hash_mode=hash_mode, keep_invalid=True)
    invalid = F.col("resource").isNull()
    typed = F.col("resource_type").isNotNull()
    whole_doc = F.col("entry_index").isNull()
    prefix = F.coalesce(F.when(whole_doc, _line_prefix(F.col("doc_kind"), F.col("position"))), F.lit(""))
    error = (
        F.when(typed, F.lit(None).cast("string"))
        .when(invalid, F.concat(prefix, F.lit(INVALID_JSON)))
        .when(is_object(F.col("resource")), F.lit(MISSING_TYPE))
        .otherwise(F.concat(prefix, F.lit(NOT_AN_OBJECT)))
    )
    bad_text = F.when(whole_doc, F.col("doc_text")).otherwise(F.col("resource_json"))
    return rows.select(
        F.lit(config.batch_id).alias("batch_id"),
        "source_file",
        "resource_type",
        # Only an object has a type; asking a value whether it is one goes through all of it.
        F.when(typed | is_object(F.col("resource")), F.col("resource_id")).alias("resource_id"),
        F.when(typed, F.col("resource_json")).otherwise(bad_text).alias("raw_resource_json"),
        F.when(typed, F.col("raw_hash")).otherwise(F.sha2(bad_text, 256)).alias("raw_hash"),
        F.when(typed, F.lit("parsed")).otherwise(F.lit("rejected")).alias("parse_status"),
        error.alias("error_message"),
        timestamp_lit(config.run_time).alias("ingested_at"),
        source_order(F.col("source_file"), F.col("position"), F.col("entry_index")).alias(ORDER),
    )


def bronze_rejected_records(documents: DataFrame, config: RunConfig) -> DataFrame:
    """The quarantine: invalid documents, and resources that are not objects or lack
    a string ``resourceType``. The bad text is kept as read with its SHA-256; the
    reason starts with ``line N: `` for line-delimited text."""
    outcome = landing_outcome(documents, config, hash_mode="untyped")
    return outcome.where(F.col("parse_status") == F.lit("rejected")).select(*REJECTED_COLUMNS)


def bronze_ingestion_audit(bronze: DataFrame, config: RunConfig) -> DataFrame:
    """One row per resource type with its row count, and the batch-wide distinct file
    count and resource count repeated on every row. Both levels are summed from the rows per type and file, which
    Spark computes once, so Bronze is read once."""
    per_file = bronze.groupBy("batch_id", "resource_type", "source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    per_type = per_file.groupBy("batch_id", "resource_type").agg(F.sum("file_rows").alias("resource_type_count"))
    batch = per_file.groupBy("batch_id").agg(
        F.count_distinct("source_file").alias("source_file_count"), F.sum("file_rows").alias("resource_count")
    )
    # One row per batch: a bounded broadcast.
    return per_type.join(F.broadcast(batch), "batch_id").select(
        "batch_id",
        "source_file_count",
        "resource_count",
        "resource_type",
        "resource_type_count",
        timestamp_lit(config.run_time).alias("ingested_at"),
    )


def _audit_input(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    return bronze.select("resource_type", "source_file").unionByName(
        rejected.select(F.lit(None).cast("string").alias("resource_type"), "source_file")
    )


def ingestion_audit_by_type(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows and distinct files per resource type; rejects form the NULL-type group."""
    return (
        _audit_input(bronze, rejected)
        .groupBy("resource_type")
        .agg(F.count_distinct("source_file").alias("file_count"), F.count(F.lit(1)).alias("record_count"))
    )


def approx_ingestion_audit_by_type(bronze: DataFrame, rejected: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``ingestion_audit_by_type`` with an HyperLogLog++ estimate of distinct files:
    no per-group set of file names is ever built."""
    return (
        _audit_input(bronze, rejected)
        .groupBy("resource_type")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.approx_count_distinct("source_file", rsd).cast("double").alias("file_count_estimate"),
        )
    )


def load_outcome(documents: DataFrame) -> DataFrame:
    """Each resource and each invalid document with its place, type and id (null unless a string); ``parse_status`` is
    ``parsed`` for an object with a type, else ``rejected``."""
    rows = unbundle(documents, hash_mode="none", keep_invalid=True)
    status = F.when(F.col("resource_type").isNotNull(), F.lit("parsed")).otherwise(F.lit("rejected"))
    resource_id = json_string(F.col("resource"), "$.id").alias("resource_id")
    return rows.select(
        "source_file", "position", "entry_index", "resource_type", resource_id, status.alias("parse_status")
    )


def resources_of_type(bronze: DataFrame, resource_type: str) -> DataFrame:
    """Bronze rows of exactly one type (case-sensitive)."""
    return bronze.where(F.col("resource_type") == F.lit(resource_type))


# Reference SQL: rows and distinct files per type, rejects as the NULL group.
INGESTION_AUDIT_BY_TYPE_SQL = RESOURCES_CTE + """
SELECT resource_type, count(DISTINCT source_file) AS file_count, count(*) AS record_count
FROM (SELECT resource_type, source_file FROM typed WHERE resource_type IS NOT NULL
      UNION ALL SELECT NULL, source_file FROM rejects)
GROUP BY resource_type
"""
