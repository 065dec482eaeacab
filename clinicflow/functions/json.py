"""Strict JSON parsing and typed access to Variant values.

``try_parse_json`` stops at the end of the first JSON value and ignores whatever
follows, so ``{"a":1} junk`` or two documents on one line would be accepted. A
document is therefore parsed inside a two-element array whose second element is a
sentinel string: the text is exactly one JSON value only when the array parses, its
second element is the sentinel and there is no third element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the white space around a document.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The sentinels, written as JSON text (an escaped NUL keeps them out of real data).
_SENTINEL_JSON = '"\\u0000end-of-document"'
_SENTINEL_VALUE = "\u0000end-of-document"
_SECOND_JSON = '"\\u0000second-end"'
_SECOND_VALUE = "\u0000second-end"
_MARK = "end-of-document"

# A JSON string that holds a plain decimal number, such as "7.1" or "-12".
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Texts from this length on are parsed with a higher limit for single strings.
LONG_TEXT = 20_000_000
LONG_STRINGS = {"maxStringLen": "2147483647", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strip_ws(text: Column) -> Column:
    """``text`` without leading and trailing white space. Looking for it takes time in proportion to the
    text, so a text with braces at both ends, as most documents are, is left as it is."""
    bare = text.startswith("{") & text.endswith("}")
    return F.when(bare, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def is_blank(text: Column) -> Column:
    """True when ``text`` is empty or only white space. Looks no further than the first other
    character, where stripping both ends takes several times the memory of a long text."""
    return F.ltrim(text, F.lit(WHITESPACE)) == F.lit("")


def try_variant(text: Column) -> Column:
    """``text`` parsed as JSON, NULL if it is not. ``try_parse_json`` refuses strings of
    20 million characters, so texts that may hold one go through ``from_json``, which
    takes a higher limit and is told to be as strict."""
    long_text = F.from_json(text, "variant", LONG_STRINGS)
    # Bytes are known, characters must be counted; there are never fewer bytes.
    may_be_long = (F.octet_length(text) >= LONG_TEXT) & (F.length(text) >= LONG_TEXT)
    return F.when(may_be_long, long_text).otherwise(F.try_parse_json(text))


def wrap_for_parse(text: Column, sentinel: str = _SENTINEL_JSON) -> Column:
    """``text`` parsed inside ``[text, sentinel]``; pass the result to ``unwrap``."""
    return try_variant(F.concat(F.lit("["), text, F.lit("," + sentinel + "]")))


def _closed_by(wrapped: Column, sentinel_value: str) -> Column:
    return (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(sentinel_value)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()


def _second_wrap(text: Column) -> Column:
    """A second parse, needed only for text that spells out the first sentinel: text
    that closes the array early would close it in both wraps at the same place, and
    there the second sentinel is missing."""
    return F.when(text.contains(_MARK), wrap_for_parse(text, _SECOND_JSON))


def unwrap(wrapped: Column, second: Column | None = None) -> Column:
    """The document's value when the wrapped parse consumed exactly one JSON value."""
    complete = _closed_by(wrapped, _SENTINEL_VALUE)
    if second is not None:
        complete = complete & (second.isNull() | _closed_by(second, _SECOND_VALUE))
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_strict(text: Column) -> Column:
    """The Variant value of ``text`` when it is exactly one JSON value, else NULL.

    Rejected: trailing text, several values, a byte-order mark, duplicate object keys,
    single-quoted strings, NaN and other non-standard tokens.
    """
    second = _second_wrap(text)
    return unwrap(wrap_for_parse(text), F.when(text.contains(_MARK), F.coalesce(second, F.parse_json(F.lit("0")))))


def parse_once(df: DataFrame, text: Column, name: str = "value") -> DataFrame:
    """``df`` with column ``name`` = ``parse_strict(text)``, the parse evaluated once
    per row. The parse runs inside a one-element generator: the optimizer cannot push
    a filter on the parsed value below it and so cannot repeat the parse there."""
    parts = F.struct(
        wrap_for_parse(text).alias("_wrapped"),
        F.when(text.contains(_MARK), F.coalesce(_second_wrap(text), F.parse_json(F.lit("0")))).alias("_second"),
    )
    wrapped = df.select("*", F.inline(F.array(parts)))
    return wrapped.withColumn(name, unwrap(F.col("_wrapped"), F.col("_second"))).drop("_wrapped", "_second")


def node(v: Column, path: str) -> Column:
    """The Variant value at ``path``, NULL when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str) -> Column:
    """The value at ``path`` as text; scalars are rendered, absent paths are NULL."""
    return F.try_variant_get(v, path, "string")


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` only when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(node(v, path)) == F.lit("STRING"), text(v, path))


def is_object(v: Column) -> Column:
    """True when the Variant value is a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def number(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number or a string holding a
    plain decimal number; NULL for anything else (``"<5"``, ``"n/a"``, booleans)."""
    n = node(v, path)
    kind = F.schema_of_variant(n)
    as_text = F.try_variant_get(n, "$", "string")
    return F.when(
        kind == F.lit("STRING"), F.when(as_text.rlike(PLAIN_DECIMAL), as_text.try_cast("double"))
    ).when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(n, "$", "double"))


def row_json(*cols: Column | str) -> Column:
    """A row as a JSON object, NULL fields written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
