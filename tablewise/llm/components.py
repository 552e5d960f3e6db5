"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.sources.sinks import Run, write_table


def _smallest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with the smallest of ``a`` and its neighbours ``b`` as ``low``.

    The minimum is aggregated before it is joined back, so a node with very many links
    is not gathered in one task.
    """
    low = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return links.join(low, "a")


def with_own_nodes(nodes: DataFrame, path: str) -> tuple[DataFrame, int | None]:
    """``nodes`` with a number of its own for every row whose ``node`` is null.

    These numbers follow the largest one given, so that they never name a component which
    another node is in.  Also returns that largest one, or none if no ``node`` is null.
    ``nodes`` is a written table; the result is written to ``path`` if it differs.
    """
    last, unnamed = nodes.agg(F.max("node"), F.count_if(F.col("node").isNull())).first()
    if not unnamed:
        return nodes, None
    last, at = -1 if last is None else last, nodes.columns.index("node")
    numbered = nodes.filter("node IS NULL").rdd.zipWithIndex().map(
        lambda found: (*found[0][:at], last + 1 + found[1], *found[0][at + 1 :])
    )
    own = nodes.sparkSession.createDataFrame(numbered, nodes.schema)
    return write_table(nodes.filter("node IS NOT NULL").union(own), path), last


def named(component: Column, last: int | None) -> Column:
    """``component``, or null where it is a number that :func:`with_own_nodes` gave."""
    return component if last is None else F.when(component <= last, component)


def connected(links: DataFrame, run: Run) -> DataFrame:
    """``(id, component)`` for every node of ``links`` (``a``, ``b``, both bigint) except the
    smallest of its component; ``component`` is that smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour.  The number of links never grows
    and shrinks to one for each node; the steps needed grow with the logarithm of the
    number of nodes.  Each round is written to the shared folder, which cuts the lineage.
    """
    links = write_table(links.filter("a <> b").distinct(), run.path("links-0"))
    before, n = None, 1
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _smallest(large.distinct())
        linked = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = write_table(linked.filter("a <> b").distinct(), run.path(f"links-{n}"))
        run.drop(f"links-{n - 1}")
        state = links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, n = state, n + 1
