"""Content hashes of resources that match Python's JSON encoder byte for byte.

The hash is SHA-256 of the resource serialized compactly with sorted keys, as
``json.dumps(resource, sort_keys=True, separators=(",", ":"))`` writes it. Spark's
Variant rendering also sorts keys, but it writes ``1.0`` as ``1`` and leaves
non-ASCII text unescaped, so it cannot reproduce those bytes. This module is the
small Arrow-batched helper that does: one parse for most documents, returning the
hash of the document, or of every Bundle entry in order, together with the
resource's compact JSON text in the source's own key order and number forms.

``variant_hash`` is the JVM-only alternative. It satisfies the same law (equal JSON
values, equal hashes) but its bytes differ from the Python encoder's.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.json import WHITESPACE


def _make_document_digests(whitespace: str):
    """Build ``document_digests`` as a closure, so that Spark ships it to Python
    workers by value: the workers need only the standard library, not this package."""

    marked = re.compile(r'"\\u0000number (-?[0-9][0-9.eE+-]*)"')
    # Parsed JSON holds no circles to look for.
    in_order = json.JSONEncoder(check_circular=False, separators=(",", ":")).encode
    by_key = json.JSONEncoder(check_circular=False, separators=(",", ":"), sort_keys=True).encode

    changed: list[str] = []  # numbers of the present document that a double does not give back as written

    def as_double(number: str) -> float:
        value = float(number)
        if repr(value) != number:
            changed.append(number)
        return value

    # One that gives doubles and one that marks numbers as written. json.loads would make a decoder for each
    # text; these are made once, on first use, as they cannot be sent to a worker.
    decoders: list[json.JSONDecoder] = []

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def digest(value: object, as_written: object, text: str | None = None) -> tuple[str, str, str | None]:
        """``text`` is what ``value`` was parsed from, if it is plain: no escapes, no other than ASCII characters. Each
        way to write such a text less compactly makes it longer, so one of the same length is compact."""
        canonical, written = by_key(value), None
        if as_written is value and text is not None and len(text) == len(canonical):
            return sha256(canonical), text, None
        compact = in_order(as_written)
        if as_written is not value:
            compact = marked.sub(r"\1", compact)
            exact = marked.sub(r"\1", by_key(as_written))
            written = sha256(exact) if exact != canonical else None
        return sha256(canonical), compact, written

    def document_digests(text: str | None) -> list[tuple[str, str, str | None] | None] | None:
        """``(hash, compact JSON, hash with numbers as written, if another)`` for one document: one per Bundle entry (NULL where
        the entry has no non-empty resource object), or one for any other document.
        The compact JSON keeps the source's key order and number forms; non-ASCII
        text is written as escapes, so the text is always valid to ship back."""
        if text is None:
            return None
        stripped = text.strip(whitespace)
        changed.clear()
        if not decoders:
            decoders.append(json.JSONDecoder(parse_float=as_double))
            decoders.append(json.JSONDecoder(parse_float=lambda number: "\0number " + number))
        try:
            doc = exact = decoders[0].decode(stripped)
            if changed:
                exact = decoders[1].decode(stripped)
        except (ValueError, RecursionError):  # the second: nested too deeply
            return None
        if isinstance(doc, dict) and doc.get("resourceType") == "Bundle" and isinstance(doc.get("entry"), list):
            out: list[tuple[str, str, str | None] | None] = []
            for entry, exact_entry in zip(doc["entry"], exact["entry"]):
                resource = entry.get("resource") if isinstance(entry, dict) else None
                usable = isinstance(resource, dict) and resource
                out.append(digest(resource, exact_entry["resource"]) if usable else None)
            return out
        plain = isinstance(doc, dict) and stripped.isascii() and "\\" not in stripped
        return [digest(doc, exact, stripped if plain else None)]

    return document_digests


document_digests = _make_document_digests(WHITESPACE)


def document_hashes(text: str | None) -> list[str | None] | None:
    """The hashes of ``document_digests``."""
    digests = document_digests(text)
    return None if digests is None else [None if d is None else d[0] for d in digests]


DIGEST_TYPE = T.ArrayType(
    T.StructType([T.StructField("hash", T.StringType()), T.StructField("json", T.StringType()), T.StructField("written", T.StringType())])
)


def _make_canonical_digests():
    digests_of = _make_document_digests(WHITESPACE)
    names = DIGEST_TYPE.elementType.names
    some_rows = 256  # their digests are Python objects at one time

    def digests(texts: pa.Array) -> pa.Array:
        found = [digests_of(text) for text in texts.to_pylist()]
        rows = [digest for row in found if row is not None for digest in row]
        columns = [pa.array([None if row is None else row[i] for row in rows], pa.string()) for i in range(len(names))]
        structs = pa.StructArray.from_arrays(columns, names, mask=pa.array([row is None for row in rows], pa.bool_()))
        ends = [0]
        for row in found:
            ends.append(ends[-1] + len(row or ()))
        missing = pa.array([row is None for row in found], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs, mask=missing)

    def canonical_digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([digests(texts.slice(at, some_rows)) for at in range(0, max(1, len(texts)), some_rows)])

    return F.arrow_udf(canonical_digests, DIGEST_TYPE)


# Arrow-batched ``document_digests`` over a column of document texts.
canonical_digests = _make_canonical_digests()


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Within it, queries that start send at most ``rows`` documents to Python at a time. A Python worker holds
    the texts of a batch and their digests, which for Spark's usual batches of whole files are hundreds of megabytes."""
    before = spark.conf.get(BATCH_ROWS)
    # Zero and less stand for no limit.
    spark.conf.set(BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def variant_hash(resource: Column) -> Column:
    """SHA-256 of the Variant rendering (sorted keys, compact), computed in the JVM."""
    return F.sha2(F.to_json(resource), 256)
