"""Column expressions shared by the jobs: safe ratios, rounding, JSON fields, pattern tags."""

from tutorpulse.functions.expressions import (
    exact_ratio,
    json_bool,
    json_present,
    json_raw,
    json_string,
    like_any,
    map_exact,
    parse_json,
    round_money,
    spread_nulls,
)

__all__ = [
    "exact_ratio",
    "json_bool",
    "json_present",
    "json_raw",
    "json_string",
    "like_any",
    "map_exact",
    "parse_json",
    "round_money",
    "spread_nulls",
]
