"""Column expressions shared by the operators."""

from strata.functions.columns import (
    cents,
    half_up_mean_cents,
    is_blank,
    is_positive_finite,
    money_from_cents,
    normalize_code,
    timestamp_utc,
    trim_spaces,
    utc_date,
)

__all__ = [
    "cents",
    "half_up_mean_cents",
    "is_blank",
    "is_positive_finite",
    "money_from_cents",
    "normalize_code",
    "timestamp_utc",
    "trim_spaces",
    "utc_date",
]
