"""Scalar column functions shared by the staging models, marts and checks.

All of them build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType

# Precision used when a double is taken to decimal before rounding: 15
# significant digits for values from 1 to 10, which absorbs binary float error
# (the mean of 4.1 and 5.8 is 4.949999999999999 as a double but 4.95 here).
MEAN_DECIMAL = "decimal(18,14)"
# What a whole number written as text can't hold.
NOT_OF_A_NUMBER = "[^0-9+-]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Text in lower case with leading and trailing spaces removed.

    Only the space character is trimmed: tabs and inner spaces survive.
    """
    return F.trim(F.lower(col_of(c).cast("string")))


def hex_id(c: str | Column) -> Column:
    """16-byte binary id as 32 lower-case hex digits; NULL stays NULL."""
    return F.lower(F.hex(col_of(c)))


def student_id(c: str | Column, data_type: DataType) -> Column:
    """Student id as normalised hex text, whether it arrives as bytes or text."""
    if isinstance(data_type, BinaryType):
        return hex_id(c)
    return normalize_text(c)


def lenient_int(c: str | Column, type_name: str = "int") -> Column:
    """Whole number read from text after trimming spaces; anything else NULL."""
    text = F.trim(col_of(c).cast("string"))
    return F.when(~text.rlike(NOT_OF_A_NUMBER), text.try_cast(type_name))


def recode_strict(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Code lookup where an unknown code becomes NULL."""
    c = col_of(c)
    expr = None
    for code, name in mapping.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def recode_keep(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Code lookup where an unknown code is kept verbatim."""
    return recode_strict(c, mapping).otherwise(col_of(c))


def round_decimal(c: str | Column, scale: int, precision_type: str = MEAN_DECIMAL) -> Column:
    """Double taken to decimal at 15 significant digits, then rounded half away from zero.

    Values too large for that type keep fewer decimals instead of overflowing.
    """
    usual, large = col_of(c).try_cast(precision_type), col_of(c).try_cast("decimal(38,6)")
    return F.round(F.coalesce(usual, large), scale)


def safe_percent(k: str | Column, n: str | Column, scale: int = 2, out_type: str = "decimal(5,2)") -> Column:
    """Exact 100 * k / n rounded half away from zero at ``scale`` decimals; NULL when n is 0.

    Computed in integers, floor((2 * 10^scale * 100 * k + n) / (2 * n)), so no
    float or intermediate decimal rounding can move a tie.  Counts are
    non-negative, which makes the floor a half-up rounding.
    """
    k, n = col_of(k).cast("bigint"), col_of(n).cast("bigint")
    unit = 10**scale
    whole = F.call_function("div", k * F.lit(200 * unit) + n, F.nullif(n, F.lit(0)) * F.lit(2))
    return (whole.cast("decimal(38,0)") / F.lit(unit)).cast(out_type)


def flag(condition: Column) -> Column:
    """A condition as 1 or 0, with NULL giving 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def date_between(c: str | Column, lo: str, hi: str) -> Column:
    """Inclusive test against two ISO date literals."""
    return col_of(c).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(c), "month")


def in_range_or_null(c: str | Column, lo: float, hi: float) -> Column:
    """Value if it lies within the inclusive bounds, else NULL (for filtered means)."""
    c = col_of(c)
    return F.when(c.between(lo, hi), c)


def default_if_null(c: str | Column, value) -> Column:
    """The value, or ``value`` where it is NULL."""
    return F.coalesce(col_of(c), F.lit(value))
