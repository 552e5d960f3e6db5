"""Scoring documents by how much more they read like a target corpus than like the rest.

Two bigram models of the same form, vocabulary and size are counted, one on target documents
and one on the others; of the side with more words, a random part of the documents is counted,
since a larger model would predict any text better.  All documents are scored.  A document's score is the difference of its losses under the two, per
word: below zero, the target model predicts it better.

The models keep every word and word pair of the corpus, so they outgrow any single machine.
Documents are therefore cut into chunks of about a million words.  A chunk asks for the
counts of its distinct words and pairs, each once, however common they are; the counts are
added up where they meet, and go back to the chunks, which then score their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tablewise.llm.common import workspace
from tablewise.sources.sinks import write_table
from tablewise.sources.tables import read_table

# Weight of word pairs against single words; the count every word starts with, and the number
# of words that this provides for.
PAIR_WEIGHT, PRIOR, WORDS = 0.7, 0.1, 1 << 20
TARGET, REST, NEITHER = range(3)
_SUMS = "chunk BIGINT, group BIGINT, target BINARY, rest BINARY"


def _planes(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of whole numbers, byte by byte: most of the higher ones are
    equal, which compression removes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _whole(data: bytes, size: int) -> np.ndarray:
    found = np.zeros((len(data) // size, 8), np.uint8)
    found[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return found.view("<u8").ravel()


class _Numbers(dict):
    """Words numbered in the order they turn up."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self)
        return found


def _chunks(words_per_chunk: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers, a chunk in each row."""
    number, size = TaskContext.get().partitionId() << 33, 0
    vocabulary, words, sizes, docs = _Numbers(), [], [], []

    def chunk() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        row = {
            "chunk": pa.array([number]),
            "vocabulary": pa.array([_planes(hashes, 6)]),
            "words": pa.array([_planes(np.concatenate(words), 4)]),
            "sizes": pa.array([sizes], pa.list_(pa.int32())),
            "docs": pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays(docs)),
        }
        return pa.RecordBatch.from_arrays(list(row.values()), list(row))

    for batch in batches:
        start = 0
        for at, text in enumerate(batch.column("text")):
            found = (text.as_py() or "").encode("utf-8", "replace").lower().split()
            words.append(np.fromiter(map(vocabulary.__getitem__, found), np.uint32, len(found)))
            sizes.append(len(found))
            size += len(found)
            if size >= words_per_chunk:
                docs.append(batch.column("doc").slice(start, at + 1 - start))
                yield chunk()
                number, size, start = number + 1, 0, at + 1
                vocabulary, words, sizes, docs = _Numbers(), [], [], []
        if start < batch.num_rows:
            docs.append(batch.column("doc").slice(start))
    if sizes:
        yield chunk()


def _repeats(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How often each value occurs in its group."""
    both = group * (np.int64(value.max(initial=0)) + 1) + value
    _, at, counts = np.unique(both, return_inverse=True, return_counts=True)
    return counts.astype(np.int32)[at]


class Chunk:
    """The words and word pairs of some documents, as places in one array of ``keys``."""

    def __init__(self, table: pa.Table) -> None:
        row = table.select(["chunk", "vocabulary", "words", "sizes", "targets", "rest"]).to_pylist()[0]
        self.number, vocabulary = row["chunk"], _whole(row["vocabulary"], 6)
        self.words, self.sizes = _whole(row["words"], 4).astype(np.int32), np.array(row["sizes"])
        kinds = np.full(len(self.sizes), NEITHER, np.int8)
        for kind, name in ((TARGET, "targets"), (REST, "rest")):
            kinds[np.array(row[name] or [], np.int64)] = kind
        self.doc = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.kind = kinds[self.doc]
        # Places of the words that follow another one of their document.
        self.second = np.flatnonzero(np.diff(self.doc) == 0) + 1
        pairs = self.words[self.second - 1] * np.int64(len(vocabulary)) + self.words[self.second]
        distinct, at = np.unique(pairs, return_inverse=True)
        self.pairs = (at + len(vocabulary)).astype(np.int32)
        first, second = np.divmod(distinct, max(1, len(vocabulary)))
        mixed = (vocabulary[first] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + vocabulary[second]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)
        self.keys = np.concatenate([vocabulary, mixed])
        self.order = np.argsort(self.keys, kind="stable")

    def counts(self, kind: int) -> np.ndarray:
        """How often each key occurs in documents of a kind."""
        own, after = self.kind == kind, self.kind[self.second] == kind
        return np.bincount(np.concatenate([self.words[own], self.pairs[after]]), minlength=len(self.keys))

    def losses(self, counts: np.ndarray, total: int, kind: int) -> np.ndarray:
        """Every document's mean negative log-likelihood of a word after the one before it;
        not a number without words.

        ``counts`` are those of the keys in all documents of ``kind``, which have ``total``
        words.  What a document added to them itself is left out.
        """
        own = self.kind == kind
        single = counts[self.words] - own * _repeats(self.doc, self.words)
        pairs = counts[self.pairs] - own[self.second] * _repeats(self.doc[self.second], self.pairs)
        likely = (single + PRIOR) / (total - own * self.sizes[self.doc] + PRIOR * WORDS)
        after = np.minimum(pairs / np.maximum(single[self.second - 1], 1), 1)
        likely[self.second] = (1 - PAIR_WEIGHT) * likely[self.second] + PAIR_WEIGHT * after
        sums = np.bincount(self.doc, -np.log(likely), len(self.sizes))
        return np.divide(sums, self.sizes, out=np.full(len(sums), np.nan), where=self.sizes > 0)


def _counted(chunks: DataFrame) -> DataFrame:
    """For every chunk and range of keys, how often the chunk's keys in that range occur in all
    target documents and in all others."""
    groups = 6 * int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        keys = chunk.keys[chunk.order]
        group = ((keys >> np.uint64(16)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(group, prepend=-1))
        parts = [(keys, 6), *((chunk.counts(k)[chunk.order], 4) for k in (TARGET, REST))]
        packs = [[_planes(p, size) for p in np.split(v, edges[1:])] for v, size in parts]
        return pa.table(
            [group[edges], np.full(len(edges), chunk.number), *(pa.array(p[: len(edges)], pa.binary()) for p in packs)],
            ["group", "chunk", "keys", "target", "rest"],
        )

    def add(table: pa.Table) -> pa.Table:
        keys = [_whole(p, 6) for p in table.column("keys").to_pylist()]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends, sums = np.cumsum([len(k) for k in keys])[:-1], []
        for name in ("target", "rest"):
            own = np.concatenate([_whole(p, 4) for p in table.column(name).to_pylist()])
            total = np.bincount(at, own)[at]
            sums.append(pa.array([_planes(p, 6) for p in np.split(total, ends)], pa.binary()))
        return pa.table([table.column("chunk"), table.column("group"), *sums], ["chunk", "group", "target", "rest"])

    asked = chunks.groupBy("chunk").applyInArrow(
        ask, "group BIGINT, chunk BIGINT, keys BINARY, target BINARY, rest BINARY"
    )
    return asked.groupBy("group").applyInArrow(add, _SUMS)


def score(
    docs: DataFrame,
    targets: DataFrame,
    words_per_chunk: int = 1_000_000,
    same_size: bool = True,
) -> DataFrame:
    """How much every document reads like the target documents rather than like the others.

    ``targets`` has ``doc_id`` and ``target``: the target model is counted on the documents
    where it is true, the other model on those where it is false and on all that are not
    listed; where it is null, documents are only scored.  With ``same_size``, the side that has
    more words is counted on a random part of its documents, with about as many words as the
    other has, so that documents that are like both sides score about 0.  An id listed several times is a
    target if any of its rows says so.  No document is scored by what it added to a model
    itself.  Words are separated by ASCII white space, and A-Z count as lower case.

    Returns the columns of ``docs`` except ``text``, and ``n_words``, ``target_loss``,
    ``rest_loss`` (both per word) and their difference ``score``; input columns of those names
    are replaced.  A text without words, null or empty, has null losses and a null score.
    """
    added = ["n_words", "target_loss", "rest_loss", "score"]
    others = [c for c in docs.columns if c not in ("text", *added)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), "text")
    schema = StructType.fromDDL("chunk BIGINT, vocabulary BINARY, words BINARY, sizes ARRAY<INT>")
    schema = StructType([*schema, StructField("docs", ArrayType(rows.schema["doc"].dataType))])
    chunks = write_table(
        rows.mapInArrow(partial(_chunks, words_per_chunk), schema),
        workspace(docs.sparkSession, "scoring").path("chunks"),
    )
    counted, totals = _counted_documents(chunks, targets, same_size)
    chunks = chunks.join(counted, "chunk", "left")
    result = StructType(
        [StructField("doc", rows.schema["doc"].dataType),
         *StructType.fromDDL("n BIGINT, a DOUBLE, b DOUBLE")]
    )

    def judge(own: pa.Table, counts: pa.Table) -> pa.Table:
        chunk, counts, losses = Chunk(own), counts.sort_by("group"), []
        for kind, name in ((TARGET, "target"), (REST, "rest")):
            found = np.zeros(len(chunk.keys), np.int64)
            packs = [_whole(p, 6) for p in counts.column(name).to_pylist()]
            found[chunk.order] = np.concatenate([np.zeros(0, np.uint64), *packs])
            losses.append(pa.array(chunk.losses(found, totals[kind], kind), from_pandas=True))
        docs = own.column("docs").combine_chunks().flatten()
        return pa.table([docs, pa.array(chunk.sizes, pa.int64()), *losses], ["doc", "n", "a", "b"])

    judged = chunks.groupBy("chunk").cogroup(_counted(chunks).groupBy("chunk")).applyInArrow(judge, result)
    return judged.select(
        *[F.col(f"doc.`{c}`") for c in others],
        F.col("n").alias("n_words"),
        F.col("a").alias("target_loss"),
        F.col("b").alias("rest_loss"),
        (F.col("a") - F.col("b")).alias("score"),
    )


def _counted_documents(
    chunks: DataFrame, targets: DataFrame, same_size: bool
) -> tuple[DataFrame, list[int]]:
    """Per chunk, the places of the documents that either model is counted on, and the number of
    words that each model has."""
    listed = targets.groupBy("doc_id").agg(F.max("target").alias("target"), F.lit(True).alias("listed"))
    size = F.get(F.col("sizes"), F.col("at"))
    sided = write_table(
        chunks.select("chunk", "sizes", F.posexplode("docs.doc_id").alias("at", "doc_id"))
        .select("chunk", "at", "doc_id", size.alias("n"))
        .join(listed, "doc_id", "left")
        .filter("listed IS NULL OR target IS NOT NULL")
        .select("chunk", "at", "n", F.coalesce("target", F.lit(False)).alias("target")),
        workspace(chunks.sparkSession, "scoring").path("sides"),
    )

    def words(rows: DataFrame) -> list[int]:
        found = dict(rows.groupBy("target").agg(F.sum("n")).collect())
        return [found.get(True, 0), found.get(False, 0)]

    totals = words(sided)
    if same_size:
        # The same documents are drawn whenever this is read.
        draw = F.pmod(F.xxhash64("chunk", "at"), F.lit(1_000_000_000)) / 1e9
        shares = [min(totals) / max(1, own) for own in totals]
        sided = sided.filter(draw < F.when(F.col("target"), shares[0]).otherwise(shares[1]))
        totals = words(sided)
    places = [F.collect_list(F.when(side, F.col("at"))) for side in (F.col("target"), ~F.col("target"))]
    return sided.groupBy("chunk").agg(places[0].alias("targets"), places[1].alias("rest")), totals


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: how much it reads like the documents labelled as good,
    rather than like all others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    return score(docs, labels.select("doc_id", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("target")))
