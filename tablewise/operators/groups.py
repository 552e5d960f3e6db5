"""Per-group operators: winners with ties, one winner, ranks and group aggregates.

Several analyses partition raw rows by a key with few values (a sector, a city
category) in which one value may hold a large share of all rows.  A window over raw
rows would put that whole key in one task, so these operators work on aggregates
first -- one row per distinct (group, value) -- and join the small result back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.sources.sinks import stored

def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null equals null; key columns appear once, from left.

    Grouping keeps null keys as groups of their own, so joining a group aggregate
    back to its rows must match nulls too.  The join strategy is left to adaptive
    execution: a small aggregate side is broadcast once its size is known.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def join_back(df: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join an aggregate of ``df`` back to ``df`` on ``keys`` (null-safe).

    The aggregate is written to the shared folder and read back, so Spark knows its bytes:
    it broadcasts a small one, which leaves the large side where it is, and shuffles a
    large one, splitting skewed partitions.
    """
    return join_null_safe(df, stored(small, "aggregate"), keys, how)


def attach_group_aggregates(
    df: DataFrame, by: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Add per-group aggregates to every row, like an unordered window over ``by``.

    Computed as a grouped aggregate (partial aggregation before the shuffle) joined
    back with :func:`join_back`, so a hot group is never gathered into one task.
    """
    return join_back(df, df.groupBy(*by).agg(*aggs), by, "left")


def keep_group_max(
    df: DataFrame, by: Sequence[str], value: str, few_groups: bool = False
) -> DataFrame:
    """Keep every row whose ``value`` equals the largest ``value`` of its group.

    Ties all survive.  Rows with a null ``value`` never win.  By default planned as
    ``rank() == 1``, which Spark turns into a per-task group limit before the
    shuffle, so each task sends only its own leaders; suited to inputs that are
    already aggregated.  With ``few_groups`` (raw rows, few groups, possibly many
    ties at the top) the per-group maxima are aggregated and joined back with
    :func:`join_back`, and every row is filtered where it lies.
    """
    rows = df.filter(F.col(value).isNotNull())
    if few_groups:
        best = rows.groupBy(*by).agg(F.max(value).alias("_group_max"))
        return (
            join_back(rows, best, by, "inner")
            .filter(F.col(value) == F.col("_group_max"))
            .drop("_group_max")
        )
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return (
        rows.withColumn("_group_rank", F.rank().over(w))
        .filter(F.col("_group_rank") == 1)
        .drop("_group_rank")
    )


def keep_group_first(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tiebreak: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Exactly one row per group: the largest ``value``, ties to the smallest ``tiebreak``.

    A null ``tiebreak`` ranks after every non-null one; rows with a null ``value``
    only win when the whole group is null.  Planned as one grouped ``min`` over a
    struct, so it aggregates partially before the shuffle and tolerates skew.
    ``columns`` (default: all others) are carried from the winning row.
    """
    carry = [c for c in (columns or df.columns) if c not in (*by, value, tiebreak)]
    best = F.min(
        F.struct(
            F.col(value).isNull().alias("_v_null"),
            (-F.col(value)).alias("_neg_v"),
            F.col(tiebreak).isNull().alias("_t_null"),
            F.col(tiebreak).alias(tiebreak),
            F.col(value).alias(value),
            *[F.col(c).alias(c) for c in carry],
        )
    ).alias("_best")
    return df.groupBy(*by).agg(best).select(
        *by, "_best." + tiebreak, "_best." + value, *["_best." + c for c in carry]
    )


def _neighbours(hist: DataFrame, by: Sequence[str], value: str, descending: bool) -> DataFrame:
    """Add ``_before`` and ``_previous`` to a table of distinct ``(by, value)`` with counts
    ``_n``: the rows of the group that come earlier in value order, nulls last, and the value
    that comes right before.

    The table is range-partitioned by group and value and stored with its partition
    numbers.  Each part is then counted by itself, and what the group's earlier parts hold is
    added, so a group of any width is spread over as many tasks as it needs.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    parts = stored(
        hist.repartitionByRange(*[F.col(k).asc() for k in by], order).withColumn(
            "_part", F.spark_partition_id()
        ),
        "histogram",
    )
    last = F.min(value) if descending else F.max(value)
    per_part = parts.groupBy(*by, "_part").agg(F.sum("_n").alias("_rows"), last.alias("_last_value"))
    earlier = Window.partitionBy(*by).orderBy("_part")
    offsets = per_part.select(
        *by,
        "_part",
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_offset"),
        F.lag("_last_value").over(earlier).alias("_last_value"),
    )
    inside = Window.partitionBy(*by, "_part").orderBy(order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.withColumn("_local", F.sum("_n").over(upto) - F.col("_n")).withColumn(
        "_lag", F.lag(value).over(inside)
    )
    return join_null_safe(local, offsets, [*by, "_part"]).select(
        *hist.columns,
        (F.col("_offset") + F.col("_local")).alias("_before"),
        F.coalesce("_lag", "_last_value").alias("_previous"),
    )


def value_steps(
    df: DataFrame, by: Sequence[str], value: str, tiebreak: Sequence[str]
) -> DataFrame:
    """One row per distinct ``(by, value)``: the neighbours a row of that value needs.

    Columns: ``by``, ``value``, ``_n`` (rows), ``_last`` (the largest ``tiebreak``
    struct, i.e. the last row of the tie in ``(value, *tiebreak)`` order), ``_next``
    (the next larger value of the group) and ``_rank_desc`` (1 + rows of the group
    with a larger value).  Computed over distinct values, not raw rows.
    """
    if len(tiebreak) > 1:
        # Raw rows go through hash aggregation only: the largest last tiebreak per
        # (group, value, other tiebreaks), then the struct maximum over those rows.
        *first, last = tiebreak
        pre = df.groupBy(*by, value, *first).agg(
            F.count(F.lit(1)).alias("_k"), F.max(last).alias(last)
        )
        hist = pre.groupBy(*by, value).agg(
            F.sum("_k").alias("_n"), F.max(F.struct(*tiebreak)).alias("_last")
        )
    else:
        hist = df.groupBy(*by, value).agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(F.struct(*tiebreak)).alias("_last"),
        )
    return _neighbours(hist, by, value, True).select(
        *by,
        value,
        "_n",
        "_last",
        F.col("_previous").alias("_next"),
        (F.col("_before") + 1).cast("int").alias("_rank_desc"),
    )


def gap_expression(value: str, tiebreak: Sequence[str], default: float = 0.0) -> Column:
    """Next value minus own value for a row joined to :func:`value_steps`.

    Only the last row of a tie has a different next value; every other row's next
    row has the same value, so its gap is 0.  The group's top value gets ``default``.
    """
    return F.when(
        F.struct(*tiebreak) == F.col("_last"),
        F.coalesce(F.col("_next") - F.col(value), F.lit(default)),
    ).otherwise(F.lit(0.0))


def with_gap_to_next(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    name: str = "gap",
    default: float = 0.0,
) -> DataFrame:
    """Add ``name`` = value of the next row in ``(value, *tiebreak)`` order within the
    group, minus this row's value; ``default`` for the last row of the group.

    Equivalent to ``lead(value)`` over a window ordered by value and tiebreak, but
    computed from :func:`value_steps` and joined back, so a large group is never
    sorted in one task.  ``tiebreak`` must make the order total.
    """
    steps = value_steps(df, by, value, tiebreak).drop("_n", "_rank_desc")
    return join_back(df, steps, [*by, value], "left").select(
        *df.columns, gap_expression(value, tiebreak, default).alias(name)
    )


def rank_by_value(
    df: DataFrame, by: Sequence[str], value: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows of the same group with a better ``value``.

    "Better" is larger when ``descending``.  Equal values share a rank and the next
    rank is skipped (1, 1, 3); null values rank after all others and share one rank.
    Null group keys form groups of their own.

    Ranks are computed on the histogram of distinct ``(group, value)`` pairs, not on
    raw rows, in parallel ranges of values, and joined back with :func:`join_back`.
    """
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = _neighbours(hist, by, value, descending).select(
        *by, value, (F.col("_before") + 1).cast("int").alias(name)
    )
    return join_back(df, ranks, [*by, value], "left")
