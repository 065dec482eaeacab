"""Bundles of any size: large ones are cut into their entries before anything parses them whole.

The text is split at every ``}``, and the pieces are rows. Running sums over a file's pieces tell which
begin inside a string and how deep they lie, and so where the top-level ``entry`` array begins and ends
and where each of its entries starts. The pieces of an entry are put together again by a shuffle, so the
entries of one file are spread over many tasks. No step holds more than one entry and what surrounds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.json import json_string, parse_once, strip_ws
from clinicflow.sinks.scratch import stored

#: Bytes from which a file is cut. Spark's Variant cannot hold a document of 128 MB.
LARGE_FILE = 32 << 20
FILE = ["source_file", "landed_at"]
#: Stands for the beginning of an ``entry`` array; JSON allows no such character outside strings.
MARK = "\x02"
_BEFORE = -1  # the "entry" that takes the text around the entries


def is_large(text: Column) -> Column:
    return F.octet_length(text) >= LARGE_FILE


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _pieces(large: DataFrame) -> DataFrame:
    """The pieces of each file in order, with the nesting depth at which they begin and their brackets
    (``bare``: no strings, no white space)."""
    texts = large.select(*FILE, F.monotonically_increasing_id().alias("file"), F.split("file_text", r"\}").alias("pieces"))
    rows = texts.select("file", *FILE, (F.size("pieces") - 1).alias("last"), F.posexplode("pieces").alias("place", "piece"))
    earlier = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(F.sum(value).over(earlier), F.lit(0))
    rows = rows.withColumn("bare", F.regexp_replace("piece", r"(?s)\\.", "")).withColumn("quotes", _count(F.col("bare"), '"'))
    rows = rows.withColumn("in_string", before("quotes") % 2 == 1)
    outside = F.when(F.col("in_string"), F.regexp_replace("bare", '^[^"]*"?', "")).otherwise(F.col("bare"))
    marked = F.regexp_replace(outside, r'"entry"\s*:\s*\[', MARK)
    rows = rows.withColumn("bare", F.translate(F.regexp_replace(marked, '"[^"]*"?', ""), " \t\r\n", ""))
    closes = (F.col("place") < F.col("last")) & (F.col("in_string") == (F.col("quotes") % 2 == 1))
    rows = rows.withColumn("change", _count(F.col("bare"), "{[" + MARK) - _count(F.col("bare"), "]") - closes.cast("int"))
    return rows.withColumn("depth", before("change"))


def _numbered(pieces: DataFrame) -> DataFrame:
    """``file``, its columns, ``place``, ``entry`` and ``text``: each piece with the number of its entry."""
    in_order = Window.partitionBy("file").orderBy("place")
    ever = lambda test: F.coalesce(F.max(test).over(in_order), F.lit(False))
    inner = F.when(F.col("depth") == 0, F.regexp_replace("bare", r"^\{", "")).otherwise(F.col("bare"))
    ahead = F.substring_index(inner, "{", 1)  # up to the first object that begins here
    level = F.greatest("depth", F.lit(1)) + _count(ahead, "[" + MARK) - _count(ahead, "]")
    rows = pieces.withColumn("opens", inner.contains("{") & ahead.endswith(MARK) & (level == 2)).withColumn("opened", ever("opens"))
    at_end = F.col("opened") & ~F.col("opens") & (F.col("depth") == 2) & F.col("bare").startswith("]")
    rows = rows.withColumn("inside", F.col("opened") & ~ever(at_end))
    starts = F.col("inside") & (F.col("opens") | ((F.col("depth") == 2) & F.col("bare").startswith(",")))
    rows = rows.withColumn("starts", starts).withColumn("number", (F.sum(F.col("starts").cast("int")).over(in_order) - 1).cast("int"))
    text = F.concat("piece", F.when(F.col("place") < F.col("last"), "}").otherwise(""))
    part = lambda entry, text: F.struct(entry.alias("entry"), text.alias("text"))
    until = r'(?s)^(.*?"entry"\s*:\s*\[)(.*)$'
    parts = (
        F.when(~F.col("inside"), F.array(part(F.lit(_BEFORE), text)))
        .when(F.col("opens"), F.array(part(F.lit(_BEFORE), F.regexp_extract(text, until, 1)), part(F.lit(0), F.regexp_extract(text, until, 2))))
        .when(F.col("starts"), F.array(part(F.col("number"), F.regexp_replace(text, r"^\s*,", ""))))
        .otherwise(F.array(part(F.col("number"), text)))
    )
    return rows.select("file", *FILE, "place", F.inline(parts))


def bundle_entries(large: DataFrame) -> DataFrame:
    """The entries of the files in ``large`` (``source_file``, ``file_text``, ``landed_at``) that are valid
    Bundles: ``source_file``, ``landed_at``, ``first_entry`` (the entry's number) and ``file_text``, a Bundle
    of that entry alone.

    A file has no rows if it or any entry is not valid JSON, if it is not a Bundle, or if its entries do
    not begin and end with an object."""
    pieces = F.array_sort(F.collect_list(F.struct("place", "text")))
    # A stated number of partitions stays as it is, so that few bytes are still spread over many tasks.
    tasks = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = _numbered(_pieces(large)).repartition(tasks, "file", *FILE, "entry")
    parts = spread.groupBy("file", *FILE, "entry").agg(F.array_join(pieces["text"], "").alias("text"))
    value = F.col("value")
    valid = F.when(F.col("entry") == _BEFORE, json_string(value, "$.resourceType") == "Bundle").otherwise(value.isNotNull())
    parts = parse_once(parts, strip_ws(F.col("text"))).withColumn("valid", F.coalesce(valid, F.lit(False))).drop("value")
    parts = stored(parts, "entries")
    whole = parts.groupBy("file").agg(F.min("valid").alias("valid"), F.max("entry").alias("most")).where("valid AND most >= 0")
    alone = F.concat(F.lit('{"resourceType":"Bundle","entry":['), "text", F.lit("]}"))
    return parts.where(F.col("entry") != _BEFORE).join(whole.select("file"), "file", "left_semi").select(*FILE, F.col("entry").alias("first_entry"), alone.alias("file_text"))


def cut_files(entries: DataFrame) -> DataFrame:
    """The files that ``entries`` come from, as ``cut_file`` and ``cut_at``."""
    return entries.select(F.col("source_file").alias("cut_file"), F.col("landed_at").alias("cut_at")).distinct()


def same_file(rows: DataFrame) -> Column:
    return (rows["source_file"] == F.col("cut_file")) & rows["landed_at"].eqNullSafe(F.col("cut_at"))


def with_bundles_cut(files: DataFrame, large: DataFrame) -> DataFrame:
    """``files`` with ``first_entry``, the Bundles among ``large`` replaced by their entries. It is null for
    files that stay whole."""
    entries = bundle_entries(large)
    rest = files.join(cut_files(entries), same_file(files), "left_anti").withColumn("first_entry", F.lit(None).cast("int"))
    return rest.unionByName(entries)
