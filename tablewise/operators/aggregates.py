"""Conditional aggregates computed in one grouped pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_share(
    df: DataFrame,
    keys: Sequence[str],
    cond: Column,
    total_name: str = "total",
    match_name: str = "matched",
    pct_name: str = "pct",
    more_than: int | None = None,
) -> DataFrame:
    """Per group: row count, rows meeting ``cond`` and their percentage.

    The percentage is ``(matched / total) * 100`` in double precision, dividing
    first.  A null condition does not count as met.  With ``more_than``, only groups
    with strictly more rows are kept.
    """
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(F.coalesce(cond, F.lit(False))).alias(match_name),
    )
    if more_than is not None:
        out = out.filter(F.col(total_name) > more_than)
    return out.withColumn(
        pct_name, F.col(match_name).cast("double") / F.col(total_name).cast("double") * 100.0
    )


def cohort_gap(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    cohort: Column,
    a: str,
    b: str,
    names: tuple[str, str, str] = ("a_avg", "b_avg", "gap"),
    presence: bool = False,
) -> DataFrame:
    """Per group: mean of ``value`` for cohort ``a``, for cohort ``b``, and a - b.

    Cohorts are exact matches of the ``cohort`` expression; rows of neither cohort
    only create the group.  Means skip null values and are null when empty.  With
    ``presence``, ``_a_rows`` and ``_b_rows`` (row counts per cohort) are added.
    """
    a_avg, b_avg, gap = names
    aggs = [
        F.avg(F.when(cohort == a, F.col(value))).alias(a_avg),
        F.avg(F.when(cohort == b, F.col(value))).alias(b_avg),
    ]
    if presence:
        aggs += [
            F.count_if(F.coalesce(cohort == a, F.lit(False))).alias("_a_rows"),
            F.count_if(F.coalesce(cohort == b, F.lit(False))).alias("_b_rows"),
        ]
    return df.groupBy(*keys).agg(*aggs).withColumn(gap, F.col(a_avg) - F.col(b_avg))
