"""Totals over everything within a distance, for places on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.sources.sinks import stored

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
# Each level's cells have a quarter of the side of those above.
LEVELS, FINER = 4, 4


def _cell(level: int) -> Column:
    """The cell of a place, from its cell at the finest level."""
    scale = FINER ** (LEVELS - 1 - level)
    return F.struct(*[F.floor(F.col(a + "_cell") / scale).alias(a) for a in AXES])


def sum_within(places: DataFrame, key: str, value: str, km: float) -> DataFrame:
    """Per place, the sum of ``value`` over all places at most ``km`` away, itself included.

    ``places`` has one row per ``key``, with degrees ``lon`` and ``lat``, none of them null.
    Returns ``key`` and ``value``.  Distances are great circles.

    Places become points in space, so neither the poles nor the 180th meridian are special, and
    are grouped into cubes.  A pair of cubes that is near enough as a whole adds one total, one
    too far apart adds nothing; only the others are looked at again in smaller cubes, and at
    last place by place.  So crowded areas don't compare all their places with each other.
    """
    reach = 2 * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))
    side = max(reach, 1e-6) * 1.001
    lon, lat = F.radians("lon"), F.radians("lat")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.select(key, F.col(value).alias("_value"), *[space[a].alias(a) for a in AXES])
    finest = side / FINER ** (LEVELS - 1)
    points = points.select("*", *[F.floor(F.col(a) / finest).alias(a + "_cell") for a in AXES])
    points = stored(points.select("*", *[_cell(i).alias(f"_cell{i}") for i in range(LEVELS)]), "points")

    def cells(level: int, name: str) -> DataFrame:
        own = points.groupBy(F.col(f"_cell{level}").alias(name)).agg(F.sum("_value").alias(f"{name}_sum"))
        if level == 0:
            return own
        above = F.struct(*[F.floor(F.col(f"{name}.{a}") / FINER).alias(a) for a in AXES])
        return own.withColumn(f"{name}_above", above)

    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = cells(0, "a").drop("a_sum")
    for a in AXES:
        around = around.withColumn(f"_{a}", F.explode(steps))
    beside = F.struct(*[(F.col(f"a.{a}") + F.col(f"_{a}")).alias(a) for a in AXES])
    pairs = around.select("a", beside.alias("b")).join(cells(0, "b"), "b")
    found = []
    for level in range(LEVELS):
        if level:
            pairs = (
                pairs.select(F.col("a").alias("a_above"), F.col("b").alias("b_above"))
                .join(cells(level, "a").drop("a_sum"), "a_above")
                .join(cells(level, "b"), "b_above")
            )
        width = side / FINER**level
        apart = [F.abs(F.col(f"a.{a}") - F.col(f"b.{a}")) for a in AXES]
        nearest = sum(F.pow(F.greatest(d - 1, F.lit(0)) * width, F.lit(2)) for d in apart)
        farthest = sum(F.pow((d + 1) * width, F.lit(2)) for d in apart)
        near = pairs.filter(nearest <= reach**2 * (1 + 1e-9) + 1e-24)
        near = stored(near.select("a", "b", "b_sum", (farthest <= reach**2 * (1 - 1e-9)).alias("whole")), "pairs")
        totals = near.filter("whole").groupBy("a").agg(F.sum("b_sum").alias("_sum"))
        found.append(points.join(totals, F.col(f"_cell{level}") == F.col("a")).select(key, "_sum"))
        pairs = near.filter("NOT whole")
    last = f"_cell{LEVELS - 1}"
    one = points.select(key, *AXES, F.col(last).alias("a"))
    other = points.select(*[F.col(a).alias(f"{a}2") for a in AXES], "_value", F.col(last).alias("b"))
    distance = sum(F.pow(F.col(a) - F.col(f"{a}2"), F.lit(2)) for a in AXES)
    single = pairs.select("a", "b").join(one, "a").join(other, "b").filter(distance <= reach**2 + 1e-24)
    total = single.groupBy(key).agg(F.sum("_value").alias("_sum"))
    for part in found:
        total = total.unionByName(part)
    return total.groupBy(key).agg(F.sum("_sum").alias(value))
