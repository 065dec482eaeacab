"""Landing data to documents: one JSON text each, with its validity.

A document keeps ``source_file`` and ``position`` (line number for line-delimited
text, 1 for a whole file), which together with the Bundle entry index give the source
order that "loaded last" refers to.

``parsed_documents`` is the internal frame used by the loaders: it carries the
parsed Variant value so that no later step parses the text again. There, a Bundle too large
to parse whole is one document for each entry, with the entry's number in ``first_entry``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.json import is_blank, parse_once, parse_strict, strip_ws
from clinicflow.sources import bundles
from clinicflow.sources.landing import Landing, has_suffix
from clinicflow.sql import RESOURCES_CTE

NDJSON = "ndjson"
JSON_FILE = "json"
JSON_LINE = "json-line"

_LINE_BREAK = r"\r\n|\n|\r"


def may_hold(text, types: list[str] | None):
    """A superset test, cheap and exact: a document can only hold a resource of one of
    ``types`` if its text holds the type name as a whole JSON string (``"Patient"``,
    not the ``"Patient/..."`` of a reference) or uses a ``\\u`` escape."""
    if not types:
        return F.lit(True)
    test = text.contains("\\u")
    for t in types:
        test = test | text.contains(f'"{t}"')
    return test


def parsed_ndjson_documents(lines: DataFrame, types: list[str] | None = None, files: Column | None = None) -> DataFrame:
    """One document per non-blank line. ``files`` picks the files; by default those named ``.ndjson``."""
    chosen = has_suffix(F.col("source_file"), ".ndjson") if files is None else files
    selected = lines.where(chosen).where(~is_blank(F.col("line_text")))
    selected = selected.where(may_hold(F.col("line_text"), types))
    parsed = parse_once(selected, strip_ws(F.col("line_text")))
    return parsed.select(
        "source_file",
        F.col("line_number").cast("int").alias("position"),
        F.col("line_text").alias("doc_text"),
        "value",
        F.lit(NDJSON).alias("doc_kind"),
        "landed_at",
        F.lit(None).cast("int").alias("first_entry"),
    )


def parsed_json_documents(files: DataFrame, types: list[str] | None = None, chosen: Column | None = None) -> DataFrame:
    """Whole-file documents, or line documents for a ``.json`` file that holds
    newline-delimited JSON. The whole text is parsed once; lines are split only for
    files whose whole text is not one JSON value. ``chosen`` picks the files; by default those
    named ``.json``."""
    chosen = has_suffix(F.col("source_file"), ".json") if chosen is None else chosen
    selected = files.where(chosen).where(~is_blank(F.col("file_text")))
    selected = selected.where(may_hold(F.col("file_text"), types))
    cut = F.col("first_entry") if "first_entry" in files.columns else F.lit(None).cast("int").alias("first_entry")
    selected = parse_once(selected.select("source_file", "file_text", "landed_at", cut), strip_ws(F.col("file_text")), "whole")
    lines = F.split(F.col("file_text"), _LINE_BREAK)
    first_line = F.get(F.filter(lines, lambda x: ~is_blank(x)), 0)
    line_mode = F.col("whole").isNull() & parse_strict(strip_ws(first_line)).isNotNull()
    doc_type = "struct<position:int,doc_text:string,value:variant,doc_kind:string>"
    whole_doc = F.array(
        F.struct(
            F.lit(1).alias("position"),
            F.col("file_text").alias("doc_text"),
            F.col("whole").alias("value"),
            F.lit(JSON_FILE).alias("doc_kind"),
        )
    )
    line_docs = F.filter(
        F.transform(
            lines,
            lambda x, i: F.struct(
                (i + 1).cast("int").alias("position"),
                x.alias("doc_text"),
                parse_strict(strip_ws(x)).alias("value"),
                F.lit(JSON_LINE).alias("doc_kind"),
            ),
        ),
        lambda d: ~is_blank(d["doc_text"]),
    )
    docs = F.when(line_mode, line_docs).otherwise(whole_doc).cast(f"array<{doc_type}>")
    return selected.select("source_file", "landed_at", "first_entry", F.inline(docs)).select(
        "source_file", "position", "doc_text", "value", "doc_kind", "landed_at", "first_entry"
    )


def parsed_documents(landing: Landing, types: list[str] | None = None, whole: bool = False) -> DataFrame:
    """All documents of both landing shapes with their parsed values (NULL if invalid).
    With ``types``, only documents that may hold resources of those types (invalid
    documents that do not name them are left out too). ``whole`` keeps the entries of large
    Bundles together, for steps that look at several at once."""
    files = landing.files if whole else landing.cut_files
    chosen = F.lit(True) if landing.named else None
    return parsed_ndjson_documents(landing.lines, types, chosen).unionByName(parsed_json_documents(files, types, chosen))


def named_documents(landing: Landing, source_files: list[str] | None = None) -> DataFrame:
    """The documents of the given files, whatever their suffix; by default of all files that
    the other loads skip for theirs."""
    path = F.col("source_file")
    skipped = ~has_suffix(path, ".json") & ~has_suffix(path, ".ndjson")
    chosen = skipped if source_files is None else path.isin(*source_files)
    return parsed_ndjson_documents(landing.lines, files=chosen).unionByName(
        parsed_json_documents(landing.cut_files, chosen=chosen)
    )


def ndjson_documents(lines: DataFrame) -> DataFrame:
    """One row per non-blank line of a ``.ndjson`` file, repeats kept:
    ``source_file, line_number, doc_text, is_valid``."""
    return parsed_ndjson_documents(lines).select(
        "source_file",
        F.col("position").alias("line_number"),
        "doc_text",
        F.col("value").isNotNull().alias("is_valid"),
    )


def json_documents(files: DataFrame) -> DataFrame:
    """Documents of ``.json`` files: the whole file when it is one JSON value, each
    non-blank line when the file is line-delimited, else one invalid document:
    ``source_file, doc_index, doc_text, is_valid``."""
    large = files.where(bundles.is_large(F.col("file_text")) & has_suffix(F.col("source_file"), ".json"))
    done = None
    if not large.isEmpty():
        # Bundles that could be cut are valid, and need not be parsed whole.
        cut = bundles.cut_files(bundles.bundle_entries(large))
        done = large.join(cut, bundles.same_file(large), "left_semi")
        files = files.join(cut, bundles.same_file(files), "left_anti")
    documents = parsed_json_documents(files).select(
        "source_file",
        F.col("position").alias("doc_index"),
        "doc_text",
        F.col("value").isNotNull().alias("is_valid"),
    )
    return documents if done is None else documents.union(done.select("source_file", F.lit(1), "file_text", F.lit(True)))


# Reference SQL: one row per non-blank .ndjson line with its validity.
NDJSON_DOCUMENTS_SQL = RESOURCES_CTE + """
SELECT source_file, position AS line_number, doc_text, is_valid FROM docs WHERE kind = 'ndjson'
"""

# Reference SQL: documents of .json files (whole, or per line when line-delimited).
JSON_DOCUMENTS_SQL = RESOURCES_CTE + """
SELECT source_file, position AS doc_index, doc_text, is_valid FROM docs WHERE kind <> 'ndjson'
"""
