"""Comparing the rows that share a key, however many they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, keys: list[str], spread: str, cell: int = 4096) -> DataFrame:
    """Deal ``rows`` out so that any two rows of a key meet in one task of bounded size.

    A key with more than ``cell`` rows is cut into parts by a hash of column ``spread``, and
    each pair of parts forms a cell of its own.  Adds ``part``, ``low`` and ``high``; rows of
    one key, ``low`` and ``high`` are adjacent in a partition.  Two rows of a cell are to be
    compared if ``low = high`` or their parts differ, which holds once for every two rows.
    """
    parts = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("parts"))
        .filter("parts > 1")
    )
    dealt = rows.join(parts, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(spread), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn(
        "high", F.greatest("part", "other")
    )
    by = [*keys, "low", "high"]
    return dealt.drop("parts", "other").repartition(*by).sortWithinPartitions(*by)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of two or more rows with equal ``keys`` (integers) in a sorted stream."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero(np.any(np.diff(table, axis=0), axis=1)) + 1
        edges = [0, *starts.tolist(), batch.num_rows]
        if last is not None and (table[0] != last).any():
            yield from _several(held)
            held = []
        last = table[-1]
        if len(edges) == 2:
            held.append(batch)
            continue
        yield from _several([*held, batch.slice(0, edges[1])])
        inner = np.array(edges[1:-1])
        for at in np.flatnonzero(np.diff(inner) > 1).tolist():
            yield pa.Table.from_batches([batch.slice(inner[at], inner[at + 1] - inner[at])])
        held = [batch.slice(edges[-2])]
    yield from _several(held)


def _several(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``a[i] - b[i]``, at most one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        x, y = label[left], label[right]
        apart = x != y
        if not apart.any():
            break
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]
