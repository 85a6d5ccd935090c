"""Column expressions shared by the jobs; all are Spark built-ins."""

from crashframe.functions.predicates import (
    any_contains,
    charge_category,
    count_matching,
    is_integer_literal,
    is_no_damage,
    is_severe_damage,
    is_valid_vin,
    mentions_alcohol,
    strip_space,
    utc_date,
)

__all__ = [
    "any_contains", "charge_category", "count_matching", "is_integer_literal",
    "is_no_damage", "is_severe_damage", "is_valid_vin", "mentions_alcohol", "strip_space",
    "utc_date",
]
