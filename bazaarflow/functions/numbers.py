"""Lenient number parsing for text cells.

A cell counts as a number only when it is a plain decimal numeral: an
optional sign, digits and an optional fraction.  Spark's casts alone are
too forgiving for that (they accept ``1e3``, `` 5`` and ``.5``), so each
parse is guarded by a pattern and then cast, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from .text import as_col, strip_commas

NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Money is carried as exact cents.  18 digits hold amounts far beyond any
# sales line; sums widen to 28 digits automatically.
MONEY = DecimalType(18, 2)


def is_numeral(c: Column | str) -> Column:
    return as_col(c).rlike(NUMERAL)


def numeral_or_null(c: Column | str, remove_commas: bool) -> Column:
    """The cell as numeral text (commas removed on request), or NULL.

    No missing-value token is a numeral, so the pattern alone also turns
    every token into NULL.
    """
    c = as_col(c)
    if remove_commas:
        c = strip_commas(c)
    return F.when(c.rlike(NUMERAL), c)


def truncated_integer(numeral: Column) -> Column:
    """Integer part of a numeral, i.e. the number truncated toward zero, as BIGINT.

    Taking the digits before the point avoids any rounding that a cast
    through a fixed-scale decimal could introduce.
    """
    return F.substring_index(numeral, ".", 1).try_cast("bigint")


def parse_quantity(c: Column | str, remove_commas: bool = True) -> Column:
    """Units: the number truncated toward zero, 0 when missing or not a number."""
    return F.coalesce(truncated_integer(numeral_or_null(c, remove_commas)), F.lit(0).cast("bigint"))


def parse_money(c: Column | str, remove_commas: bool = True) -> Column:
    """Money rounded half-up to cents as DECIMAL(18,2); NULL when missing or not a number."""
    return numeral_or_null(c, remove_commas).try_cast(MONEY)


def parse_double(c: Column | str, remove_commas: bool = True) -> Column:
    """A numeral as DOUBLE, NULL otherwise."""
    return numeral_or_null(c, remove_commas).try_cast("double")


def parse_decimal(c: Column | str, remove_commas: bool = True, scale: int = 6) -> Column:
    """A numeral as an exact DECIMAL(38, scale), NULL otherwise."""
    return numeral_or_null(c, remove_commas).try_cast(DecimalType(38, scale))


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, whether it is held as decimal or as cent-exact double."""
    return F.sum(as_col(c).cast(MONEY))


def ratio_or_infinity(numerator: Column, denominator: Column) -> Column:
    """n / d as DOUBLE, where 0/0 is 0 and x/0 is +/-infinity by the sign of x."""
    n = numerator.cast("double")
    d = denominator.cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n == 0, F.lit(0.0))
        .otherwise(F.signum(n) * F.lit(float("inf")))
    )


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """n / d as DOUBLE, NULL when d is 0 (SQL's NULLIF on the denominator)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
