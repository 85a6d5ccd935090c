"""Reusable DataFrame operators that know nothing about crashes."""

from crashframe.operators.graph import connected_components
from crashframe.operators.keyed import (
    flag_any,
    keys_without_match,
    smallest_per_key,
)
from crashframe.operators.ranking import (
    most_frequent,
    rank_slice,
    top_frequent,
    top_k,
    top_per_group,
    top_values,
)

from crashframe.operators.sketch import approx_distinct_per_group

__all__ = [
    "approx_distinct_per_group", "connected_components", "flag_any", "keys_without_match",
    "smallest_per_key", "most_frequent", "rank_slice", "top_frequent", "top_k", "top_per_group",
    "top_values",
]
