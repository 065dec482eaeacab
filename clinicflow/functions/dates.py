"""Date rules: strict calendar dates, age bands and month buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands by whole calendar years: (upper bound exclusive, label).
AGE_BANDS = [(18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64")]
OLDEST_BAND = "65+"
UNKNOWN = "unknown"


def calendar_date(value: Column) -> Column:
    """The date written in the first 10 characters as ``yyyy-mm-dd``, NULL unless it is
    a real calendar day of year 1 or later (``1980``, ``1980-02-30`` give NULL)."""
    head = F.substring(value, 1, 10)
    well_formed = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(head, 1, 4) != F.lit("0000"))
    return F.when(well_formed, F.try_to_date(head, "yyyy-MM-dd"))


def birth_year(value: Column) -> Column:
    return F.year(calendar_date(value))


def age_group(birth_date: Column, as_of: dt.date) -> Column:
    """Band of ``year(as_of) - birth year``; future births fall in ``0-17`` and an
    unreadable or missing date is ``unknown``."""
    years = F.lit(as_of.year) - birth_year(birth_date)
    banded = F.when(years.isNull(), F.lit(UNKNOWN))
    for upper, label in AGE_BANDS:
        banded = banded.when(years < upper, F.lit(label))
    return banded.otherwise(F.lit(OLDEST_BAND))


def month_bucket(start: Column) -> Column:
    """First 7 characters of the start text as written (no time-zone shift), or
    ``unknown`` when it is missing or empty."""
    return F.substring(F.coalesce(F.nullif(start, F.lit("")), F.lit(UNKNOWN)), 1, 7)


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def timestamp_lit(moment: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session time zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    since = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)).cast("bigint"))
