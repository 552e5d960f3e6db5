"""Near-duplicate vectors through spherical-cap filters.

Filters are directions in space; each vector falls into the filters whose direction it
exceeds a threshold with, and close vectors share filters with high probability.  The
directions are all combinations of two sets of random codes, one for each half of the
dimensions, so a vector finds its filters among about a million from two thousand inner
products.  Vectors are joined on shared filters and every pair is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tablewise.llm.common import packed, unpacked, workspace
from tablewise.llm.components import connected, named, with_own_nodes
from tablewise.llm.pairs import forest, groups, in_cells
from tablewise.sources.sinks import write_table
from tablewise.sources.tables import read_table

# Codes for either half of the dimensions; every pair of them is a filter.
CODES = 1024
# Filters that a vector exceeds the threshold with: on average, and at least.
EXPECTED, LEAST = 24, 32
# Rows of a matrix of similarities worked on at a time.
STRIPE = 256


def _largest_sums(front: np.ndarray, back: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest sums of a number of ``front`` and one of ``back``, which only the
    ``n`` largest numbers of either can form."""
    sums = np.partition(front, -n)[-n:, None] + np.partition(back, -n)[-n:]
    return np.partition(sums.ravel(), -n)[-n:].copy()


class CapFilters:
    """The random product code for vectors of ``size`` dimensions.

    Vectors are turned by a random rotation first (and short ones lifted to more
    dimensions), so that both halves hold a like share of every vector.
    """

    def __init__(self, size: int) -> None:
        rng = np.random.default_rng(size)
        half = max(16, -(-size // 2))
        self.rotation = np.linalg.qr(rng.normal(size=(2 * half, size)))[0].T
        codes = rng.normal(size=(2, CODES, half))
        self.codes = codes / np.linalg.norm(codes, axis=2, keepdims=True)
        probes = rng.normal(size=(200, size))
        best = [
            _largest_sums(front, back, 8 * EXPECTED)
            for front, back in self._scores(probes / np.linalg.norm(probes, axis=1, keepdims=True))
        ]
        least = len(probes) * EXPECTED
        self.threshold = float(np.partition(np.concatenate(best), -least)[-least])

    def _scores(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every vector's inner products with the codes of both halves."""
        first, last = np.split(vectors @ self.rotation, 2, axis=1)
        return zip(first @ self.codes[0].T, last @ self.codes[1].T, strict=True)

    def filters(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each unit vector exceeds the threshold with.

        The threshold gives way for a vector that lies far from most filters, until it has
        ``LEAST`` of them.
        """
        found = []
        for front, back in self._scores(vectors):
            threshold = min(self.threshold, _largest_sums(front, back, LEAST).min() - 1e-12)
            first = np.flatnonzero(front >= threshold - back.max())
            last = np.flatnonzero(back >= threshold - front.max())
            i, j = np.nonzero(front[first, None] + back[last] >= threshold)
            found.append((first[i] * CODES + last[j]).astype(np.int32))
        return found


@cache
def cap_filters(size: int) -> CapFilters:
    return CapFilters(size)


def _unit(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_filters(nodes: DataFrame) -> DataFrame:
    schema = StructType([*nodes.schema.fields, StructField("filters", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                for start in range(0, own.num_rows, 1024):
                    part = own.slice(start, 1024)
                    found = cap_filters(size).filters(_unit(part.column("vector"), size))
                    lists = pa.array(found, pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], schema.names)

    return nodes.mapInArrow(run, schema)


def _compare(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among the vectors of one filter: ``a``, ``b`` that connect them, and for every
    vector the number of linked ones that meet here and in no smaller filter."""
    size, own = group.column("size")[0].as_py(), group.column("filter")[0].as_py()
    node, copies, part = (group.column(c).to_numpy() for c in ("node", "copies", "part"))
    vectors = _unit(group.column("vector"), size)
    same = group.column("low")[0] == group.column("high")[0]
    lists = group.column("filters").combine_chunks()
    row = np.repeat(np.arange(len(node)), lists.value_lengths().to_numpy())
    values = lists.flatten().to_numpy()
    earlier = values < own
    codes, at = np.unique(values[earlier], return_inverse=True)
    smaller = np.zeros((len(node), len(codes)), np.float32)
    smaller[row[earlier], at] = 1
    smaller = smaller[:, smaller.sum(axis=0) > 1]
    links, counts = [np.zeros((2, 0), np.int64)], np.zeros(len(node), np.int64)
    for start in range(0, len(node), STRIPE):
        stripe = slice(start, start + STRIPE)
        near = vectors[stripe] @ vectors.T >= min_cosine
        near[np.arange(len(near)), np.arange(start, start + len(near))] = False
        if not same:
            near &= part[stripe, None] != part
        if near.any():
            i, j = np.nonzero(near)
            links.append(np.stack(forest(node[i + start], node[j])))
            counts[stripe] = (near & (smaller[stripe] @ smaller.T == 0)) @ copies
    a, b = forest(*np.concatenate(links, axis=1))
    return a, b, counts


def _links(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Rows ``(a, b, n)``: links ``a - b``, and where ``b`` is null ``n`` more links of ``a``."""
    rows = _with_filters(nodes).withColumn("filter", F.explode("filters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["size", "filter", "low", "high"]):
            a, b, counts = _compare(group, min_cosine)
            some = np.flatnonzero(counts)
            if len(a) or len(some):
                node = group.column("node").to_numpy()[some]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([a, node])),
                        pa.array([*b.tolist(), *[None] * len(some)], pa.int64()),
                        pa.array(np.concatenate([np.zeros(len(a), np.int64), counts[some]])),
                    ],
                    ["a", "b", "n"],
                )

    return in_cells(rows, ["size", "filter"], "node", cell=2048).mapInArrow(
        run, "a BIGINT, b BIGINT, n BIGINT"
    )


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Add to every vector how many others it is close to, and its group.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers).  Two vectors are linked if
    their cosine is at least ``min_cosine``.  Adds ``n_links``, ``component_id`` (the smallest
    ``vec_id`` reachable over links) and ``kept`` (whether the vector is that smallest one);
    input columns of those names are replaced.  No link below the threshold is reported; of
    the links at 0.95 or above, tests find over 99 in a hundred.

    Vectors that are null, empty, zero or hold null or non-finite numbers, and vectors of
    different length, link with nothing.  Equal vectors are compared once.  Rows that share a
    ``vec_id`` have one component.  Rows without an id are linked by their vectors only; a
    component in which no row has an id has none either, and one vector of it is kept, with
    its exact copies.
    """
    run = workspace(vectors.sparkSession, "vectors")
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        packed(vectors).alias("row"),
        F.col("vec_id").cast("long").alias("id"),
        F.when(usable, F.xxhash64("embedding")).alias("h1"),
        F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("h2"),
    )
    nodes, last = with_own_nodes(write_table(
        rows.filter("h1 IS NOT NULL")
        .groupBy("h1", "h2")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("row.embedding").alias("vector"))
        .withColumn("size", F.size("vector")),
        run.path("nodes"),
    ), run.path("numbered"))
    links = write_table(
        _links(nodes.select("node", "copies", "vector", "size"), min_cosine), run.path("links")
    )
    more = links.filter("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    components = connected(links.filter("b IS NOT NULL").select("a", "b"), run)
    found = (
        nodes.select("h1", "h2", "node", "copies")
        .join(more, "node", "left")
        .join(components.withColumnRenamed("id", "node"), "node", "left")
        .select("h1", "h2", "node", F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    )
    joined = rows.join(found, ["h1", "h2"], "left")
    component = F.coalesce("component", "id")
    own = F.coalesce("id", "node")
    return unpacked(
        joined,
        "row",
        vectors.columns,
        n_links=F.coalesce("n", F.lit(0)).cast("long"),
        component_id=named(component, last),
        kept=F.coalesce(own == component, F.lit(True)),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector of the folder: its number of near-duplicates, and its group."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return near_vectors(vectors).drop("embedding")
