"""Exact money arithmetic.

Amounts arrive as doubles. Sums are taken over exact decimals and rounded half-up to
cents, so the result does not depend on summation order or partitioning; means are
taken in integer cents.

A decimal cannot hold every double, so amounts of ``LARGE`` or more (in bad data, up to
infinity) are summed beside the others as doubles and added at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,12)"
LARGE = 1e12
# Totals below this stay within a long when doubled and counted in cents.
_CENTS_FIT = 4e16


def as_money(amount: Column) -> Column:
    """``amount`` as an exact decimal; NULL for those of ``LARGE`` or more."""
    return F.when(F.abs(amount) < LARGE, amount.cast(MONEY))


def large_amount(amount: Column) -> Column:
    """``amount`` if it is ``LARGE`` or more, else NULL: what ``as_money`` leaves out."""
    return F.when(F.abs(amount) >= LARGE, amount)


def cents(total: Column) -> Column:
    """A decimal total rounded half-up to whole cents, as a long."""
    return (F.round(total, 2) * 100).cast("bigint")


def money_double(total: Column) -> Column:
    """A decimal total rounded half-up to 2 places, returned as a double."""
    return F.round(total, 2).cast("double")


def mean_of_cents(total_cents: Column, count: Column) -> Column:
    """``total_cents / count`` rounded half-up to a cent, in currency units
    (non-negative totals): ``(2 * cents + n) div (2 * n)``."""
    numerator = total_cents * 2 + count
    denominator = count * 2
    whole_cents = (numerator - F.pmod(numerator, denominator)) / denominator
    return whole_cents.cast("bigint").cast("double") / F.lit(100.0)


def full_total(total: Column, large: Column) -> Column:
    """The sums of both parts together, as a double; exact to the cent without large amounts."""
    exact = F.coalesce(money_double(total), F.lit(0.0))
    return F.when(large.isNull(), money_double(total)).otherwise(exact + large)


def full_mean(total: Column, large: Column, count: Column) -> Column:
    """``full_total`` over ``count``: in integer cents where they fit, else as a double."""
    in_cents = large.isNull() & (total.cast("double") < _CENTS_FIT)
    return F.when(in_cents, mean_of_cents(cents(total), count)).otherwise(full_total(total, large) / count)
