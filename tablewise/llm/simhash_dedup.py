"""Near-duplicate documents by the distance of their SimHash fingerprints.

Two fingerprints that differ in few bits have nearly the same distance to any third one.
The distances of every fingerprint to a set of reference fingerprints (pivots) are
tabulated once, a pair is discarded as soon as one of these coordinates differs by more
than the limit, and the remaining pairs are verified bit by bit.

Distances to random pivots all lie close to half the bits, so they sort out pairs but
cannot deal fingerprints out over a cluster.  That is done by the bits themselves: cut
into more blocks than bits may differ, two linked fingerprints agree in some blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewise.llm.common import packed, unpacked, workspace
from tablewise.llm.components import connected, named, with_own_nodes
from tablewise.llm.pairs import forest, groups, in_cells
from tablewise.sources.sinks import write_table
from tablewise.sources.tables import read_table

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, np.uint64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if more than half of the shingles' XXH64 values (seed 42) have it.  A text
    with fewer words than a shingle is one shingle; one without words is 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)),
        np.uint64,
        len(starts),
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``docs`` packed as ``row``, with the ``fingerprint`` of its text."""
    rows = docs.select(packed(docs).alias("row"))
    schema = StructType([rows.schema["row"], StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            found = [fingerprint(text.as_py(), shingle) for text in row.field("text")]
            yield pa.RecordBatch.from_arrays([row, pa.array(found, pa.int64())], schema.names)

    return rows.mapInArrow(run, schema)


def _masks(max_distance: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_distance`` agree in at least one:
    all pairs of ``max_distance + 2`` blocks."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]


def close_pairs(prints: np.ndarray, parts: np.ndarray, same: bool, limit: int):
    """Index pairs of fingerprints that differ in at most ``limit`` bits, a block of rows at
    a time.  Unless ``same``, only rows of different parts are compared."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, parts, table = prints[order], parts[order], table[order]
    # Sorted by the first coordinate, the rows within its limit are a range.
    until = np.searchsorted(table[:, 0], table[:, 0] + limit, "right")
    start = 0
    while start < len(prints) - 1:
        end = min(len(prints), start + max(1, (1 << 17) // len(prints)))
        sizes = until[start:end] - np.arange(start, end) - 1
        i = np.repeat(np.arange(start, end), sizes)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for pivot in range(1, len(PIVOTS)):
            if len(i) < 64:
                break
            near = np.abs(table[i, pivot] - table[j, pivot]) <= limit
            i, j = i[near], j[near]
        linked = np.bitwise_count(prints[i] ^ prints[j]) <= limit
        if not same:
            linked &= parts[i] != parts[j]
        yield order[i[linked]], order[j[linked]]
        start = end


def _linked(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes (``node``, ``fingerprint``) within reach."""
    keys = F.array(*[F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for n, m in enumerate(_masks(max_distance))])
    rows = nodes.select("node", "fingerprint", F.explode(keys).alias("key")).select(
        "node", "fingerprint", "key.mask", "key.bits"
    )
    columns = ["mask", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, columns):
            node = group.column("node").to_numpy()
            prints = group.column("fingerprint").to_numpy().view(np.uint64)
            same = group.column("low")[0] == group.column("high")[0]
            found = [np.zeros((2, 0), np.int64)]
            for i, j in close_pairs(prints, group.column("part").to_numpy(), same, max_distance):
                if len(i):
                    found.append(np.stack(forest(node[i], node[j])))
            a, b = forest(*np.concatenate(found, axis=1))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return in_cells(rows, ["mask", "bits"], "fingerprint").mapInArrow(run, "a BIGINT, b BIGINT")


def _with_components(docs: DataFrame, shingle: int, max_distance: int) -> tuple[DataFrame, int | None]:
    """``docs`` packed as ``row``, with ``fingerprint`` and ``component``; in a component
    above the number returned, if any, no document has an id."""
    run = workspace(docs.sparkSession, "simhash")
    rows = write_table(with_fingerprints(docs, shingle), run.path("fingerprints"))
    ids = rows.select(F.col("row.doc_id").cast("long").alias("id"), "fingerprint").distinct()
    nodes, last = with_own_nodes(
        write_table(ids.groupBy("fingerprint").agg(F.min("id").alias("node")), run.path("nodes")),
        run.path("numbered"),
    )
    # Rows of one document may differ in text: its fingerprints then belong together.
    several = ids.join(nodes, "fingerprint").filter("id <> node").select(
        F.col("id").alias("a"), F.col("node").alias("b")
    )
    repeated = ids.filter("id IS NOT NULL").groupBy("id").count().filter("count > 1").select(F.col("id").alias("a"))
    links = _linked(nodes, max_distance).union(several.join(repeated, "a", "left_semi"))
    components = connected(links, run).withColumnRenamed("id", "node")
    found = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return rows.join(found, "fingerprint"), last


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Add to every document its ``fingerprint`` (bigint) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Fingerprints, not
    documents, are compared, so copies of one text cost no more than one.  Input columns of
    the added names are replaced.

    Texts without words, null ones included, share fingerprint 0 and are linked like any
    other.  Rows that share a ``doc_id`` are one document with the links of all of them.
    Rows without an id are linked by their texts only; a component in which no row has an
    id has none either.
    """
    rows, last = _with_components(docs, shingle, max_distance)
    return unpacked(
        rows,
        "row",
        docs.columns,
        fingerprint=F.col("fingerprint"),
        component_id=named(F.col("component"), last),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest ``doc_id``, or
    any one row if none has an id.

    Returns the columns of ``docs``; see :func:`near_duplicates` for what is linked.
    """
    texts = docs.select("doc_id", packed(docs).alias("row"), "text")
    rows, last = _with_components(texts, shingle, max_distance)
    kept = rows.filter(F.col("row.doc_id").cast("long") == F.col("component")).select("row.row")
    if last is not None:
        without = rows.filter(F.col("component") > last).groupBy("component")
        kept = kept.union(without.agg(F.first("row.row").alias("row")).select("row"))
    return unpacked(kept, "row", docs.columns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its fingerprint and its group of near-duplicates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
