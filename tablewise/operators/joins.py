"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition for inner joins and for the preserved side of
an outer join, but not for the other side.  :func:`join_many_to_one_side` therefore never
preserves the side with few rows in the same join that the skewed side takes part in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner"
) -> DataFrame:
    """Join on differently named keys, keeping both key columns."""
    return left.join(right, left[left_key] == right[right_key], how)


def join_many_to_one_side(one: DataFrame, many: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``one.join(many, key, how)`` where a key may have very many rows in ``many``.

    ``how`` is inner, left, right or full.  The rows of ``one`` that match nothing come from
    an anti join with the distinct keys of ``many``, which are combined before any shuffle.
    """
    if how in ("inner", "right"):
        return one.join(many, key, how)
    alone = one.join(many.select(key).distinct(), key, "left_anti").select(
        *one.columns,
        *[F.lit(None).cast(many.schema[c].dataType).alias(c) for c in many.columns if c != key],
    )
    matched = one.join(many, key, "inner" if how == "left" else "right")
    return matched.unionByName(alone)
