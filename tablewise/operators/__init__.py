"""Reusable DataFrame operators."""

from tablewise.operators.aggregates import cohort_gap, conditional_share
from tablewise.operators.groups import (
    attach_group_aggregates,
    gap_expression,
    join_back,
    join_null_safe,
    keep_group_first,
    keep_group_max,
    rank_by_value,
    value_steps,
    with_gap_to_next,
)
from tablewise.operators.joins import join_many_to_one_side, join_on
from tablewise.operators.lines import drop_header, first_value, header_value, parse_delimited
from tablewise.operators.nearby import sum_within
from tablewise.operators.ordering import first_and_last, preview, top_k
from tablewise.operators.reshape import unpivot_pairs
from tablewise.operators.running import running_sum

__all__ = [
    "attach_group_aggregates",
    "cohort_gap",
    "conditional_share",
    "drop_header",
    "first_and_last",
    "first_value",
    "gap_expression",
    "header_value",
    "join_back",
    "join_on",
    "join_null_safe",
    "join_many_to_one_side",
    "keep_group_first",
    "keep_group_max",
    "parse_delimited",
    "preview",
    "rank_by_value",
    "running_sum",
    "sum_within",
    "top_k",
    "unpivot_pairs",
    "value_steps",
    "with_gap_to_next",
]
