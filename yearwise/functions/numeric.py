"""Rounding, percentage change and number formatting as Spark column expressions.

Results are rounded the way Python's ``round(x, 2)`` rounds: on the exact binary
value of the double, ties to even.  Spark's ``round`` rounds half up on the
decimal text and ``bround`` rounds the decimal text half even; both disagree
with Python on values such as 2.675 (binary 2.67499...).  ``format_number``
goes through ``java.text.DecimalFormat`` with HALF_EVEN on the exact binary
value, so parsing its text back gives Python's result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_exact(c: ColumnOrName, digits: int | None = 2) -> Column:
    """Round a double like Python's ``round(x, digits)``; null stays null.

    NaN and infinities pass through.  ``digits=None`` returns the value as is.
    Adding 0.0 turns -0.0 into 0.0.
    """
    c = _col(c).cast("double")
    if digits is None:
        return c
    text = F.regexp_replace(F.format_number(c, digits), ",", "")
    return F.when(_is_finite(c), text.cast("double") + F.lit(0.0)).otherwise(c)


def pct_change_ratio(old: ColumnOrName, new: ColumnOrName) -> Column:
    """``(new / old - 1) * 100``; null when either is null or ``old`` is 0."""
    return (F.try_divide(_col(new), _col(old)) - F.lit(1.0)) * F.lit(100.0)


def pct_change_diff(old: ColumnOrName, new: ColumnOrName) -> Column:
    """``(new - old) / old * 100``; null when either is null or ``old`` is 0."""
    return F.try_divide(_col(new) - _col(old), _col(old)) * F.lit(100.0)


def format_fixed(c: ColumnOrName, digits: int = 2) -> Column:
    """Text with exactly ``digits`` decimals (``5.20``), no grouping; null prints ``n/a``."""
    c = _col(c).cast("double")
    text = F.regexp_replace(F.format_number(c, digits), ",", "")
    return (
        F.when(c.isNull(), F.lit("n/a"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.regexp_replace(text, r"^-(0\.0*)$", "$1"))
    )


def format_short(c: ColumnOrName, digits: int = 2) -> Column:
    """Text of the rounded value as Python prints a float (``47.9``, ``9.8``, ``3.0``)."""
    fixed = format_fixed(c, digits)
    no_trailing_zeros = F.regexp_replace(fixed, r"0+$", "")
    keep_one_digit = F.regexp_replace(no_trailing_zeros, r"\.$", ".0")
    return F.when(fixed.rlike(r"^-?\d+\.\d+$"), keep_one_digit).otherwise(fixed)
