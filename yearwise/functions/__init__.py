"""Column-level building blocks: rounding, percentage change, formatting, weighted sums."""

from yearwise.functions.expressions import (
    all_present,
    col,
    in_range,
    quote,
    squeeze_ws,
    strip_ws,
    weighted_sum,
)
from yearwise.functions.numeric import (
    format_fixed,
    format_short,
    pct_change_diff,
    pct_change_ratio,
    round_exact,
)

__all__ = [
    "all_present",
    "col",
    "format_fixed",
    "format_short",
    "in_range",
    "pct_change_diff",
    "pct_change_ratio",
    "quote",
    "round_exact",
    "squeeze_ws",
    "strip_ws",
    "weighted_sum",
]
