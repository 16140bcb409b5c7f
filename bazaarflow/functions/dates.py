"""Lenient sale-date parsing.

Sale dates arrive in several spellings.  A date is read by the first
format of an ordered list whose shape fits; a shape that fits but names no
real day (``02-30-24``) gives NULL.  Two-digit years follow the usual
spreadsheet pivot: 69-99 are 19xx, 00-68 are 20xx.  Spark's ``yy`` always
means 20xx, so the century is corrected afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col


@dataclass(frozen=True)
class DateFormat:
    """One accepted spelling: a shape pattern, the Spark pattern, and its kind."""

    shape: str
    pattern: str
    two_digit_year: bool = False
    with_time: bool = False


MONTH_DAY_SHORT_YEAR = DateFormat(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$", "M-d-yy", two_digit_year=True)
MONTH_DAY_YEAR = DateFormat(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy")
ISO_DATE = DateFormat(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")
ISO_DATE_TIME = DateFormat(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss", with_time=True
)

# The marketplace report's spellings, in the order they are tried.
FEED_DATE_FORMATS: tuple[DateFormat, ...] = (MONTH_DAY_SHORT_YEAR, MONTH_DAY_YEAR, ISO_DATE, ISO_DATE_TIME)
# The wholesale export only ever writes month-day-year with two year digits.
SHORT_DATE_FORMATS: tuple[DateFormat, ...] = (MONTH_DAY_SHORT_YEAR,)

# Two-digit years at or above this value belong to the 1900s.
CENTURY_PIVOT = 69


def _fix_century(d: Column) -> Column:
    return F.when(F.year(d) >= 2000 + CENTURY_PIVOT, F.add_months(d, -1200)).otherwise(d)


def _parse_one(c: Column, fmt: DateFormat) -> Column:
    if fmt.with_time:
        parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt.pattern)))
    else:
        parsed = F.try_to_date(c, fmt.pattern)
    if fmt.two_digit_year:
        parsed = _fix_century(parsed)
    return F.when(c.rlike(fmt.shape), parsed)


def parse_date(c: Column | str, formats: tuple[DateFormat, ...] = FEED_DATE_FORMATS) -> Column:
    """Sale date of a raw cell, NULL when missing, unrecognised or not a real day.

    No missing-value token has the shape of a date, so the shape patterns
    alone also turn every token into NULL.
    """
    c = as_col(c)
    return F.coalesce(*[_parse_one(c, f) for f in formats])


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))
