"""Column expressions shared by the operators: text cleanup, lenient parsing, calendar attributes."""

from .calendar import base_attributes, extended_attributes
from .dates import FEED_DATE_FORMATS, SHORT_DATE_FORMATS, parse_date, utc_date
from .numbers import (
    MONEY,
    money_sum,
    parse_double,
    parse_money,
    parse_quantity,
    ratio_or_infinity,
    ratio_or_null,
)
from .text import MISSING_TOKENS, clean_code, is_missing, is_token, normalise_code, null_if_missing

__all__ = [
    "FEED_DATE_FORMATS",
    "MISSING_TOKENS",
    "MONEY",
    "SHORT_DATE_FORMATS",
    "base_attributes",
    "clean_code",
    "extended_attributes",
    "is_missing",
    "is_token",
    "money_sum",
    "normalise_code",
    "null_if_missing",
    "parse_date",
    "parse_double",
    "parse_money",
    "parse_quantity",
    "ratio_or_infinity",
    "ratio_or_null",
    "utc_date",
]
