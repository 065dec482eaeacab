"""Ready-made queries: each applies one operator to a folder's whole tables (Parquet)."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm import centroids, language, line_templates, mixing, nearest, quality, simhash, suffix_tree, warc
from clinicflow.llm.storage import shared_folder, stored

#: When the pages were fetched, as the archives state it.
FETCHED = "2026-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, of: int, number: int) -> Column:
    """Whether a document is in the given fold; one without an id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == number, F.lit(False))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text by the suffix tree and by single words; one fold in seven is
    not learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7, 2)
    scores = suffix_tree.scored(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, rewrites the archives with a member for each record, reads them back
    and reports what they hold."""
    out = shared_folder(spark, "warc")
    archives = warc.write_archives(warc.with_revisits(table(spark, folder, "pages")), f"{out}/streams", FETCHED)
    records = warc.read_records(warc.normalise_archives(archives, f"{out}/records"))
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(.*)>', 1) AS long)")
    digest = F.coalesce(F.sha2("payload", 256), F.regexp_replace("digest", "^sha256:", ""))
    return records.select(page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"), "uri")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read all documents, with small sources weighted up."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mixed(docs, mixing.tempered_weights(docs))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of its near-duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), length=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat a template of an earlier one."""
    return line_templates.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(table(spark, folder, "embeddings"), every=20, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text; one fold in five is not learned from."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5, 0)
    found = language.identified(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def trained_quality(spark: SparkSession, folder: str) -> quality.LineField:
    """The quality model; one fold of the labels in four is not learned from."""
    labels = table(spark, folder, "labels").where(~fold(F.col("doc_id"), 4, 2))
    return quality.train(table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text."""
    scores = quality.quality_scores(table(spark, folder, "documents"), trained_quality(spark, folder))
    return scores.select("doc_id", fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all vectors of 64 finite components, in steps of 1/256. A vector with a
    component of 2^18 or more takes no part: its distances would not fit a long."""
    finite = f"size(embedding) = 64 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {centroids.LARGEST // 256})"
    rows = table(spark, folder, "embeddings").where(finite).selectExpr("vec_id", "transform(embedding, x -> floor(256D * x)) AS vector")
    # Forty rows: the start is spread by a hash of the ids.
    start = rows.orderBy(F.asc_nulls_last(F.expr("sha2('2:' || vec_id, 256)")), "vector").limit(40).collect()
    found, final = centroids.clustered(rows, np.array([r.vector for r in start], np.int64).reshape(-1, 64))
    found = stored(found, "clusters")
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(final.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = sums.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    # At most forty rows.
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
