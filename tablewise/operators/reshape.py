"""Reshaping operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_pairs(
    df: DataFrame,
    pairs: Sequence[Sequence[str]],
    names: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each row into one row per group of columns.

    ``pairs`` lists column groups of equal length, e.g. ``[("home_team",
    "home_score"), ("away_team", "away_score")]``; each output row holds one group
    under ``names`` plus the ``keep`` columns.  Runs as a generator inside the scan
    stage, with no shuffle.
    """
    structs = [
        F.struct(*[F.col(c).alias(n) for c, n in zip(group, names, strict=True)])
        for group in pairs
    ]
    return df.select(*keep, F.inline(F.array(*structs)))
