"""Drops lines that repeat a template of an earlier document.

Lines are sorted into a tree of fixed depth, as log parsers do: first by their number of
words, then by their leading words. Words with a digit or an ``@`` are variable fields and
count as equal. Below, two lines follow the same template if they also agree in all but one
quarter of the remaining words, so a changed name or title is a variable field too. All of
it is equality of hashes: Spark groups them without comparing pairs of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import free_name, stored

LEADING = 2
#: Shorter lines are only equal as a whole (but for variable fields).
WILDCARD_WORDS = 8
PARTS = 4


#: SQL: the words of ``line``, variable fields replaced. Few lines need the costlier patterns.
WORDS = r"""transform(array(line), line -> split(trim(CASE WHEN line RLIKE '[\\t\\r\\f\\x0B]|  ' THEN regexp_replace(line, '\\s++', ' ') ELSE line END), ' '))[0]"""
FIELDS = r"""CASE WHEN line RLIKE '[0-9@]' THEN regexp_replace(line, '(?<!\\S)[^\\s0-9@]*+[0-9@]\\S*+', '<*>') ELSE line END"""


def template_keys(min_words: int) -> str:
    """SQL: the templates of ``words`` as hashes; two lines that share one follow the same
    template. A line of many words has one for each quarter left out, a very short one none."""
    tail = f"size(words) - {LEADING}"
    part = lambda i: f"xxhash64(slice(words, {LEADING + 1} + ({tail}) * {i} div {PARTS}, ({tail}) * {i + 1} div {PARTS} - ({tail}) * {i} div {PARTS}))"
    leaf = f"xxhash64(size(words), slice(words, 1, {LEADING}))"
    parts = f"array(named_struct('leaf', {leaf}, {', '.join(f"'p{i}', {part(i)}" for i in range(PARTS))}))"
    without = lambda i: f"xxhash64(p.leaf, {i}, " + ", ".join(f"p.p{j}" for j in range(PARTS) if j != i) + ")"
    many = f"transform({parts}, p -> array({', '.join(map(without, range(PARTS)))}))[0]"
    return f"CASE WHEN size(words) < {min_words} THEN array() WHEN size(words) < {WILDCARD_WORDS} THEN array(xxhash64(size(words), words)) ELSE {many} END"


def line_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """``(row_key, rank, line, keys)`` for each line; ``rank`` orders documents by id, those without
    one last."""
    # Bound as a lambda's argument, the words of a line are split only once.
    keys = f"transform(array({WORDS.replace('array(line)', f'array({FIELDS})')}), words -> {template_keys(min_words)})[0]"
    return (
        docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .selectExpr("row_key", "coalesce(doc_id, shiftrightunsigned(row_key, 2) + 6917529027641081856) AS rank", "place", f"{keys} AS keys")
    )


def repeated_lines(docs: DataFrame, min_words: int = 3) -> DataFrame:
    """``(row_key, lines)``: for each document, the positions of lines whose template also
    occurs in a document with a smaller id."""
    keys = stored(line_keys(docs, min_words), "lines").select("row_key", "rank", "place", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last").drop("last")
    return keys.join(first, "key").where("first < rank").groupBy("row_key").agg(F.collect_set("place").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = 3) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any other columns) with repeated lines taken out of
    ``text``, and two new columns, ``line_count`` and ``dropped_lines``; a new column whose
    name is taken gets underscores.

    A template stays where it first occurs (smallest ``doc_id``), repeats within that document
    included, and goes everywhere else. Lines below ``min_words`` words always stay. Null and
    empty texts stay as they are; a document whose lines all repeat others is left with an
    empty text. Rows that repeat both id and text are one document; those without an id come
    after all others."""
    total, dropped = free_name(docs, "line_count"), free_name(docs, "dropped_lines")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    # The side with the texts is not sorted: the other, a few numbers a document, is the hashed one.
    found = rows.join(repeated_lines(docs, min_words).hint("shuffle_hash"), "row_key", "left")
    lines = F.split("doc.text", "\n")
    kept = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("lines", i)), "\n"))
    columns = [kept.alias(c) if c.lower() == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return found.select(*columns, F.coalesce(F.size(lines), F.lit(0)).alias(total), F.coalesce(F.size("lines"), F.lit(0)).alias(dropped))


def remaining(docs: DataFrame, min_words: int = 3) -> DataFrame:
    """:func:`without_repeated_lines` with the columns of ``docs`` only. Documents of which no text is
    left go; those that had none stay. A column ``n_chars``, if there is one, follows the text."""
    found = without_repeated_lines(docs, min_words)
    total, dropped = found.columns[-2:]
    kept = found.where((F.col(dropped) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.when(F.col(dropped) == 0, F.col("n_chars")).otherwise(F.length("text"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.drop(total, dropped)
