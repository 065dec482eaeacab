"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_present(sep: str, *parts: Column) -> Column:
    """Join the parts that are neither NULL nor empty; ``''`` when none remain."""
    return F.concat_ws(sep, *[F.nullif(p, F.lit("")) for p in parts])


def join_present_array(sep: str, parts: Column) -> Column:
    """Join the non-empty items of an array of strings."""
    return F.array_join(F.filter(parts, lambda x: x.isNotNull() & (x != F.lit(""))), sep)
