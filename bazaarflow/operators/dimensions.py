"""Product and date dimensions and calendar maintenance.

The date dimension is derived from the fact's distinct sale dates, so it
has gaps on days without sales.  The calendar jobs extend it with ten
attributes and fill the gaps, giving a dense calendar from the first to
the last sale date.

Size: a calendar has one row per day of its span, so it stays small (a
few thousand rows for decades of history) however many sales there are.
Joins against it are left to Spark's size-checked broadcast choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import BASE_COLUMNS, EXTENDED_COLUMNS, base_attributes, extended_attributes, weekday

DATE_COLUMNS: tuple[str, ...] = ("sale_date", *(n for n, _ in BASE_COLUMNS))
EXTENDED_DATE_COLUMNS: tuple[str, ...] = (*DATE_COLUMNS, *(n for n, _ in EXTENDED_COLUMNS))


def build_dim_product(fact: DataFrame) -> DataFrame:
    """Every distinct SKU of the fact."""
    return fact.select("sku").distinct()


def build_dim_date(fact: DataFrame) -> DataFrame:
    """Distinct fact dates with year, month, weekday (Monday 0) and weekend flag.

    Dates are deduplicated before the attributes are derived.
    """
    dates = fact.select("sale_date").distinct()
    return dates.select("sale_date", *[c.alias(n) for n, c in base_attributes("sale_date").items()])


def date_bounds(dim_date: DataFrame) -> DataFrame:
    """One row: the first and last calendar date (both NULL for an empty calendar)."""
    return dim_date.agg(F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"))


def date_spine(dim_date: DataFrame) -> DataFrame:
    """Every day from the first to the last calendar date, inclusive; no rows when empty.

    Built from the one-row bounds with ``sequence``/``explode``; nothing is
    collected to the driver.
    """
    return (
        date_bounds(dim_date)
        .where(F.col("min_date").isNotNull())
        .select(F.explode(F.sequence("min_date", "max_date", F.expr("INTERVAL 1 DAY"))).alias("sale_date"))
    )


def _gap_days(dim_date: DataFrame) -> DataFrame:
    """Days of the spine that the calendar lacks, unordered."""
    return date_spine(dim_date).join(dim_date.select("sale_date"), "sale_date", "left_anti")


def missing_dates(dim_date: DataFrame) -> DataFrame:
    """Days of the spine that the calendar lacks, oldest first."""
    return _gap_days(dim_date).select(F.col("sale_date").alias("missing_date")).orderBy("missing_date")


def calendar_gap_fill(dim_date: DataFrame) -> DataFrame:
    """Append the missing days with NULL attributes; a second pass adds nothing."""
    return dim_date.unionByName(_gap_days(dim_date), allowMissingColumns=True)


def calendar_add_columns(dim_date: DataFrame) -> DataFrame:
    """Add the ten extended attribute columns, typed and NULL, where absent."""
    present = set(dim_date.columns)
    added = {n: F.lit(None).cast(t) for n, t in EXTENDED_COLUMNS if n not in present}
    return dim_date.withColumns(added) if added else dim_date


def calendar_enrich(dim_date: DataFrame) -> DataFrame:
    """Compute the ten extended attributes for every row; base columns and gaps unchanged."""
    attrs = extended_attributes("sale_date")
    return calendar_add_columns(dim_date).withColumns(attrs).select(*EXTENDED_DATE_COLUMNS)


def calendar_backfill(calendar: DataFrame) -> DataFrame:
    """Recompute all base and extended attributes of every row from its date."""
    return calendar.withColumns({**base_attributes("sale_date"), **extended_attributes("sale_date")}).select(
        *EXTENDED_DATE_COLUMNS
    )


def extend_calendar(dim_date: DataFrame) -> DataFrame:
    """The dense calendar: add the ten columns, append missing days, fill every attribute.

    Running it on its own output changes nothing.
    """
    return calendar_backfill(calendar_gap_fill(calendar_add_columns(dim_date)))


def check_weekday(dim_date: DataFrame) -> DataFrame:
    """Rows whose stored weekday differs from the one computed from the date (NULLs not reported)."""
    return (
        dim_date.select("sale_date", F.col("weekday").cast("int").alias("weekday"), weekday("sale_date").alias("computed_weekday"))
        .where(F.col("weekday") != F.col("computed_weekday"))
    )
