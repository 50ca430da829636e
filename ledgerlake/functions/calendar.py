"""Calendar expressions shared by the date dimension and the period reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer yyyyMMdd of a date or timestamp (UTC session time zone)."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def iso_day_of_week(c: Column | str) -> Column:
    """ISO day of week: Monday 1 .. Sunday 7."""
    return F.weekday(_col(c)) + 1


def iso_week(c: Column | str) -> Column:
    return F.weekofyear(_col(c))


def iso_year(c: Column | str) -> Column:
    """ISO-8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c))


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week holding the day."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.weekday(d))


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(_col(c)), "month")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month start to another."""
    return F.months_between(month_start(later), month_start(earlier)).cast("int")
