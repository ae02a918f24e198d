"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from sparkfold.functions.expressions import (
    adjusted_price,
    ci_in,
    ci_key,
    date_key,
    null_default,
    relative_change,
    round_half_away,
    squared_distance,
    to_decimal,
    weighted_mean,
    year_of,
)
from sparkfold.functions.text import normalize_label, narrow_text, parse_flag, flag_rejected

__all__ = [
    "adjusted_price", "ci_in", "ci_key", "date_key", "null_default", "relative_change",
    "round_half_away", "squared_distance", "to_decimal", "weighted_mean", "year_of",
    "normalize_label", "narrow_text", "parse_flag", "flag_rejected",
]
