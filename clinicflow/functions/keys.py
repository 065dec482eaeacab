"""Surrogate keys for the OMOP-style tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys are the first 12 hex digits of SHA-256 modulo this prime (31 bits).
KEY_MODULUS = 2147483647


def stable_key(value: Column, modulus: int = KEY_MODULUS) -> Column:
    """Deterministic integer key of a source id; NULL for NULL or empty ids."""
    digest = F.sha2(value, 256)
    raw = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
    return F.when(F.nullif(value, F.lit("")).isNotNull(), raw % F.lit(modulus))


def wide_key(value: Column) -> Column:
    """A 60-bit key (15 hex digits, no modulus) for data too large for 31-bit keys."""
    digest = F.sha2(value, 256)
    return F.when(
        F.nullif(value, F.lit("")).isNotNull(), F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    )
