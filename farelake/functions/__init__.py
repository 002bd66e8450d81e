"""Column expressions shared by the operators and queries."""

from farelake.functions.columns import (
    exact,
    exact_mean,
    exact_sum,
    in_source_month,
    month_bounds,
    pct,
    round_double,
    round_exact,
    source_month,
    suspect_flag,
)

__all__ = [
    "exact",
    "exact_mean",
    "exact_sum",
    "in_source_month",
    "month_bounds",
    "pct",
    "round_double",
    "round_exact",
    "source_month",
    "suspect_flag",
]
