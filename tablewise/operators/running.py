"""Running totals over ordered rows, in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.groups import join_null_safe
from tablewise.sources.sinks import stored


def running_sum(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str = "running"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row's group, up to and including the row.

    Rows are taken in ascending order of ``order``, nulls first, which must leave no ties.
    Without ``by`` the whole table is one group.

    The rows are dealt out by ranges of group and order.  Each range is summed by itself, and
    what the group's earlier ranges add up to is put on top, so that no task sees a whole
    group, only one row for each of its ranges.
    """
    ranges = stored(
        df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ordered"
    )
    totals = ranges.groupBy(*by, "_part").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_part")
    before = totals.select(
        *by, "_part", (F.sum("_total").over(earlier) - F.col("_total")).alias("_before")
    )
    inside = Window.partitionBy(*by, "_part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.withColumn("_inside", F.sum(value).over(upto))
    return join_null_safe(summed, before, [*by, "_part"]).select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias(name)
    )
