"""Built-in column expressions for ratios, text parsing and normalisation.

Everything here compiles to Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def yyyymmdd(day: dt.date | str) -> str:
    """A run date as the ``yyyyMMdd`` text used in partition and file names."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


# Text forms accepted by the feed parser.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Flag spellings, compared in lower case.
TRUE_WORDS = ["1", "true", "t", "yes", "y"]
FALSE_WORDS = ["0", "false", "f", "no", "n"]


def parse_integer(c: ColumnOrName) -> Column:
    """A whole number written in decimal digits, else NULL."""
    v = _col(c)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint"))


def parse_decimal(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """A signed decimal number rounded half-up to ``scale`` places, else NULL."""
    v = _col(c)
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: ColumnOrName) -> Column:
    """A valid ``yyyy-MM-dd`` date, else NULL."""
    v = _col(c)
    return F.when(v.rlike(ISO_DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))


def parse_flag(c: ColumnOrName) -> Column:
    """A yes/no flag in any of its usual spellings, else NULL."""
    v = F.lower(_col(c))
    return (F.when(v.isin(*TRUE_WORDS), F.lit(True))
            .when(v.isin(*FALSE_WORDS), F.lit(False)))


def normalize_brand(c: ColumnOrName) -> Column:
    """One spelling per brand: white space around it dropped, lower case; blank becomes NULL."""
    return F.lower(blank_to_null(F.regexp_replace(_col(c), r"^\s+|\s+$", "")))
