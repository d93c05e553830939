"""Column expressions shared by the analyses."""

from climetrics.functions.dates import (
    date_reject_reason,
    season,
    usable_date,
    week_of_month,
)
from climetrics.functions.measures import is_missing, nan_to_null
from climetrics.functions.rounding import exact_mean_rounded, exact_share_rounded, rounded_mean

__all__ = [
    "date_reject_reason",
    "exact_mean_rounded",
    "exact_share_rounded",
    "is_missing",
    "nan_to_null",
    "season",
    "usable_date",
    "week_of_month",
]
