"""Conversations as a prefix trie: which openings they share, and what sharing them saves.

Long conversations would make a trie that is built turn by turn take one step per turn.
Here sequences are cut at half their depth, as in a van Emde Boas layout: the upper half is
named by what it holds, and the upper trie and the forests below the cuts are the same
problem at half the depth.  All problems of one size are solved together by one join and one
grouping, so the steps grow with the logarithm of the longest conversation.  On the way
back, what lies below each cut is grafted onto the path above it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import workspace
from tablewise.operators.groups import join_back
from tablewise.operators.running import running_sum
from tablewise.sources.sinks import Run, write_table


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn.

    Turns follow each other by ``turn``, nulls first; turns that tie are ordered by role and
    text.  Null roles and texts become empty.  Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).alias("one"),
    )
    numbered = running_sum(turns, ["conv_id"], ["turn", "role", "text"], "one", "position")
    return numbered.select("conv_id", "position", "role", "text")


@dataclass
class Trie:
    """A node is named by its smallest member and its depth.

    ``nodes`` has a row per node, with ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree,
    itself included) and ``saved`` (code points that its subtree stores once instead of once
    per conversation).  ``ends`` says for every conversation, as ``member``, in which node
    (``conv_id``, ``depth``) it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def _prints(*columns: str | Column) -> list[Column]:
    """128 bits that stand for the values of ``columns``."""
    return [F.xxhash64(F.lit(salt), *columns).alias(f"print_{salt}") for salt in (1, 2)]


_PRINTS = ["print_1", "print_2"]


def _blocks(turns: DataFrame, run: Run) -> list[DataFrame]:
    """For every power of two up to the longest conversation: what each whole block of so
    many turns holds.  ``block`` counts a conversation's blocks from 1."""
    level = write_table(
        turns.select("conv_id", F.col("position").alias("block"), *_prints("role", "text")),
        run.path("blocks-0"),
    )
    found = []
    while not level.isEmpty():
        found.append(level)
        left = F.col("block") % 2 == 1
        halves = [F.max(F.when(side, F.col(p))).alias(f"{name}_{p}")
                  for name, side in (("left", left), ("right", ~left)) for p in _PRINTS]
        above = level.groupBy("conv_id", F.expr("(block + 1) div 2").alias("block")).agg(*halves)
        whole = above.filter(f"left_{_PRINTS[0]} IS NOT NULL AND right_{_PRINTS[0]} IS NOT NULL")
        both = [f"{side}_{p}" for side in ("left", "right") for p in _PRINTS]
        level = write_table(whole.select("conv_id", "block", *_prints(*both)), run.path(f"blocks-{len(found)}"))
    return found


def _paths(blocks: list[DataFrame], members: DataFrame, run: Run) -> DataFrame:
    """The node of every conversation at every depth it reaches, as ``node``.

    The largest blocks come first: they name the prefixes at their ends, from which the next
    smaller blocks go on, until every depth is named.
    """
    first = members.agg(F.min("conv_id")).first()[0]
    root = members.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(first).cast("long").alias("node"))
    named = [write_table(root, run.path("paths-root"))]
    for level in reversed(range(len(blocks))):
        size = 1 << level
        before = reduce(DataFrame.union, named)
        reached = blocks[level].filter("block % 2 = 1").select(
            "conv_id",
            (F.col("block") * size).alias("cut"),
            ((F.col("block") - 1) * size).alias("depth"),
            *_PRINTS,
        )
        reached = reached.join(before, ["conv_id", "depth"]).select(
            "conv_id", F.col("cut").alias("depth"), F.col("node").alias("above"), *_PRINTS
        )
        keys = ["depth", "above", *_PRINTS]
        names = reached.groupBy(*keys).agg(F.min("conv_id").alias("node"))
        cut = join_back(reached, names, keys, "inner").select("conv_id", "depth", "node")
        named.append(write_table(cut, run.path(f"paths-{level}")))
    return reduce(DataFrame.union, named)


_SUMS = ["n_leaves", "saved"]


def _graft(nodes: DataFrame, paths: DataFrame, levels: int, run: Run) -> DataFrame:
    """``nodes`` with ``_SUMS`` added up over their subtrees, for every depth from 1.

    At first each node knows its own values.  With every level, blocks of depths double: what
    the lower of two blocks holds below a cut is added to the path that leads there through
    the upper one, which is the path of the cut node's smallest member.
    """
    for level in range(levels):
        size = 1 << level
        below = nodes.filter((F.col("depth") - 1) % (2 * size) == size)
        cuts = below.groupBy(
            F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("cut")
        ).agg(*[F.sum(s).alias(s) for s in _SUMS])
        upper = paths.filter("depth > 0").withColumn("cut", F.expr(f"((depth - 1) div {size} + 1) * {size}"))
        grafts = cuts.join(upper, ["conv_id", "cut"]).groupBy(F.col("node").alias("conv_id"), "depth").agg(
            *[F.sum(s).alias(f"more_{s}") for s in _SUMS]
        )
        grown = nodes.join(grafts, ["conv_id", "depth"], "left")
        for s in _SUMS:
            grown = grown.withColumn(s, F.col(s) + F.coalesce(f"more_{s}", F.lit(0)))
        nodes = write_table(grown.select(nodes.columns), run.path(f"nodes-{level}"))
    return nodes


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> Trie:
    """The trie of all conversations' sequences of turns, compared by role and text.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps), ``role`` and ``text``, none of them
    null, as :func:`number_turns` gives them.  ``members`` lists the ``conv_id`` of all
    conversations, if some have no turns; those end at the root.  Without any conversation
    there are no nodes.  Turns are compared by 128 bits of hash.
    """
    spark = turns.sparkSession
    run = workspace(spark, "trie")
    turns = turns.select("conv_id", "position", "role", "text")
    blocks = _blocks(turns, run)
    members = turns.select("conv_id") if members is None else members.select("conv_id")
    members = write_table(members.distinct(), run.path("members"))
    paths = _paths(blocks, members, run)

    lengths = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = lengths.select(F.col("conv_id").alias("member"), F.col("last.node").alias("conv_id"), "last.depth")
    nodes = paths.groupBy(F.col("node").alias("conv_id"), "depth").agg(F.count(F.lit(1)).alias("n_convs"))
    # The smallest member of a node leads to its parent and has its last text.
    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    texts = turns.select(
        "conv_id", F.col("position").alias("depth"), F.char_length("text").cast("long").alias("length")
    )
    nodes = write_table(
        nodes.join(parents, ["conv_id", "depth"], "left").join(texts, ["conv_id", "depth"], "left"),
        run.path("nodes"),
    )
    children = nodes.filter("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("length", F.lit(0))).alias("saved"),
    )
    own = write_table(own, run.path("own"))
    grown = _graft(own.filter("depth > 0"), paths, len(blocks), run)
    top = grown.filter("depth = 1").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(f"more_{s}") for s in _SUMS])
    root = own.filter("depth = 0").crossJoin(F.broadcast(top))
    root = root.select(*own.columns[:-2], *[(F.col(s) + F.col(f"more_{s}")).alias(s) for s in _SUMS])
    return Trie(root.unionByName(grown), ends)
