"""Prepares a corpus for training: good documents, without repeated lines, near-duplicates and
benchmark passages, in an order that mixes their sources.

``STAGES`` lists the steps; each takes ``(spark, docs, folder)``, where ``folder`` holds the tables of
labels and benchmark items, and works on what the step before it has stored. All but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm import decontaminate, line_templates, mixing, quality, queries, simhash
from clinicflow.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.without_bad_documents(docs, queries.trained_quality(spark, folder))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat a template of an earlier one. ``n_chars`` follows the text;
    a document of which nothing is left goes."""
    return line_templates.remaining(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, length=3, radius=3)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.without_contaminated(docs, queries.table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their place in the mix of sources."""
    return mixing.mixed(docs, mixing.tempered_weights(docs))


STAGES = [
    ("good_quality", good_quality),
    ("unrepeated_lines", unrepeated_lines),
    ("distinct_documents", distinct_documents),
    ("clean_of_benchmarks", clean_of_benchmarks),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages, each stored before the next."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
