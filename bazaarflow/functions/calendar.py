"""Calendar attributes of a date, defined once for every calendar table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, StringType

from .text import as_col

# The four attributes of the base date dimension, in table order.
BASE_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("weekday", IntegerType()),
    ("is_weekend", BooleanType()),
)

# The ten extended attributes, in table order.
EXTENDED_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("day", IntegerType()),
    ("year_month", StringType()),
    ("quarter", IntegerType()),
    ("quarter_label", StringType()),
    ("iso_year", IntegerType()),
    ("iso_week", IntegerType()),
    ("iso_dow", IntegerType()),
    ("dow_name", StringType()),
    ("is_month_start", BooleanType()),
    ("is_month_end", BooleanType()),
)


def weekday(d: Column | str) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(as_col(d)).cast("int")


def iso_dow(d: Column | str) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(as_col(d)) + 1).cast("int")


def dow_name(d: Column | str) -> Column:
    """English three-letter day name, 'Mon' ... 'Sun'."""
    return F.date_format(as_col(d), "EEE")


def year_month(d: Column | str) -> Column:
    """Month label such as '2024-06'."""
    return F.date_format(as_col(d), "yyyy-MM")


def iso_year(d: Column | str) -> Column:
    """Year of the ISO-8601 week date (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), as_col(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(as_col(d)).cast("int")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    d = as_col(d)
    return F.date_sub(d, F.weekday(d))


def base_attributes(d: Column | str) -> dict[str, Column]:
    d = as_col(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "weekday": weekday(d),
        "is_weekend": F.weekday(d) >= 5,
    }


def extended_attributes(d: Column | str) -> dict[str, Column]:
    d = as_col(d)
    q = F.quarter(d).cast("int")
    return {
        "day": F.dayofmonth(d).cast("int"),
        "year_month": year_month(d),
        "quarter": q,
        "quarter_label": F.concat(F.lit("Q"), q.cast("string")),
        "iso_year": iso_year(d),
        "iso_week": iso_week(d),
        "iso_dow": iso_dow(d),
        "dow_name": dow_name(d),
        "is_month_start": d == F.trunc(d, "month"),
        "is_month_end": d == F.last_day(d),
    }
