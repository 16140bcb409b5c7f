"""Column expressions for the text cells of raw sales feeds.

Feeds arrive as exported spreadsheets: every cell is text, blanks and
spreadsheet error markers stand for "no value", and codes carry stray
white space and mixed case.  These helpers are plain Spark expressions, so
they run inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value", matched exactly and case-sensitively.
# These are the default missing-value markers of the common CSV readers
# (pandas' read_csv defaults), which is how the feeds were first consumed.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every Unicode White_Space character: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad through hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or exactly one of MISSING_TOKENS."""
    c = as_col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_token(c: Column | str) -> Column:
    """True for a non-NULL cell that is a missing-value token (NULL stays NULL -> false)."""
    c = as_col(c)
    return F.coalesce(c.isin(*MISSING_TOKENS), F.lit(False))


def null_if_missing(c: Column | str) -> Column:
    """The cell, or NULL when it is a missing-value token."""
    c = as_col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind.

    Plain ``trim`` only removes the ASCII space, so tabs and no-break
    spaces would survive it; trimming the whole White_Space set is a
    character-set trim, far cheaper than a regular expression.
    """
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def normalise_code(c: Column | str) -> Column:
    """Strip outer white space and upper-case: the canonical SKU or currency code."""
    return F.upper(strip_outer_space(c))


def clean_code(c: Column | str) -> Column:
    """Canonical code of a raw cell; NULL when the cell is missing."""
    return normalise_code(null_if_missing(c))


def strip_commas(c: Column | str) -> Column:
    return F.translate(as_col(c), ",", "")
