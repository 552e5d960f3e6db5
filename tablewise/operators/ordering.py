"""Ordering operators: top-k, bounded previews and first/last rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``k`` rows
    and only those reach the final merge, so no full sort or shuffle of the input.
    """
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """A bounded, ordered preview of ``df``: the first ``n`` rows under ``order``."""
    return top_k(df, order, n)


def first_and_last(
    df: DataFrame,
    sort_key: Sequence[Column],
    columns: Sequence[str],
    labels: tuple[str, str] = ("first", "last"),
    label_name: str = "extreme",
) -> DataFrame:
    """The first and the last row of ``df`` under an ascending struct ``sort_key``.

    ``sort_key`` lists ascending, null-free expressions whose lexicographic order is
    the wanted order (encode descending numbers by negating and null placement with
    ``isNull``/``isNotNull`` flags).  Both rows come from one global aggregate (``min``
    and ``max`` of a struct), a single pass with partial aggregation.  Two rows,
    labelled; none when ``df`` is empty.
    """
    key = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(sort_key)],
        *[F.col(c).alias(c) for c in columns],
    )
    both = df.agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"), F.count(F.lit(1)).alias("_rows"))
    return both.filter(F.col("_rows") > 0).select(
        F.inline(
            F.array(
                F.struct(F.lit(labels[0]).alias(label_name), *[F.col("_lo." + c).alias(c) for c in columns]),
                F.struct(F.lit(labels[1]).alias(label_name), *[F.col("_hi." + c).alias(c) for c in columns]),
            )
        )
    )
