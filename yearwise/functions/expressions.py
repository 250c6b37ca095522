"""Column expressions shared by the analyses: weighted sums, periods, text cleanup."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it, including no-break and other
# Unicode spaces, for Java regular expressions.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and parentheses resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col(quote(name))


def weighted_sum(weights: Sequence[tuple[str, float]] | dict[str, float]) -> Column:
    """Sum of ``column * weight`` in the given order, null if any term is null or no number.

    The sum is built left to right, so the floating-point result does not depend
    on how the plan is rewritten.
    """
    items = list(weights.items()) if isinstance(weights, dict) else list(weights)
    if not items:
        raise ValueError("weighted_sum needs at least one column")
    terms = [col(name).try_cast("double") * F.lit(float(w)) for name, w in items]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def exact_mean(value: Column) -> Column:
    """Mean whose value does not depend on the order of rows; null for no values.

    Values are summed as decimals with ten places, so equal rows give equal means
    in any order and split.  Text that is no number is skipped.  A group with a
    NaN, an infinity or a value beyond the decimals' range has its plain average.
    """
    v = value.try_cast("double")
    exact = F.abs(v) < F.lit(1e17)
    total = F.sum(F.when(exact, v.try_cast("decimal(28,10)"))).cast("double")
    return F.when(F.count(F.when(exact, v)) == F.count(v), F.try_divide(total, F.count(v))).otherwise(F.avg(v))


# The same characters as a plain string, for btrim (no regular expression).
_WS_CHARS = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
             + "".join(chr(c) for c in range(0x2000, 0x200B))
             + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(c, F.lit(_WS_CHARS))


def squeeze_ws(c: Column) -> Column:
    """Make every run of white space one space and trim the ends."""
    return strip_ws(F.regexp_replace(c, rf"{_WS}+", " "))


def in_range(c: Column, bounds: tuple[int, int]) -> Column:
    """``lo <= c <= hi``; null periods never match."""
    lo, hi = bounds
    return c.between(F.lit(lo), F.lit(hi))


def all_present(columns: Iterable[str], finite: bool = False) -> Column:
    """True when every column is non-null (and not NaN when ``finite``)."""
    conds = []
    for name in columns:
        c = col(name)
        conds.append(c.isNotNull() & ~F.isnan(c) if finite else c.isNotNull())
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
