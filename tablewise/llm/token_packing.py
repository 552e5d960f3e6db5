"""Packing tokenized documents into rows of equal length for training.

Longest pieces first, each piece goes into the row where it leaves the least room (best-fit
decreasing).  A segment tree over the possible amounts of room finds that row in a number of
steps that depends on the row length alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.bpe import Codec, token_ids
from tablewise.sources.tables import read_table

# Tokens packed together; more fill rows better and take more memory.
CHUNK = 1 << 22
_PACKED = (
    "pack_id BIGINT, n_tokens INT, input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>, "
    "doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<INT>"
)


class RoomTree:
    """The open rows by the room they have left, in a segment tree over 0 to ``length``."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open rows below each tree node
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the row with least room among those with room for ``size``."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Which pieces share a row, for pieces of 1 to ``length`` tokens."""
    tree, rows = RoomTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda p: -sizes[p]):
        row, room = tree.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.add(row, room - sizes[piece])
    return rows


def _pack(docs: list[tuple[int | None, np.ndarray]], length: int, pad: int, first: int) -> pa.RecordBatch:
    pieces = [(doc, at, ids[at : at + length]) for doc, ids in docs for at in range(0, len(ids), length)]
    kind = "<u2" if length <= 1 << 16 and max(pad, *(int(p[2].max()) for p in pieces)) < 1 << 16 else "<u4"
    out = []
    for n, row in enumerate(best_fit([len(ids) for _, _, ids in pieces], length)):
        parts = [pieces[p] for p in row]
        ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
        tokens, places = np.full(length, pad, kind), np.zeros(length, kind)
        tokens[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
        places[: ends[-1]] = np.concatenate([np.arange(len(ids)) for _, _, ids in parts])
        out.append(
            (first + n, int(ends[-1]), tokens.tobytes(), places.tobytes(), ends.tolist(),
             [doc for doc, _, _ in parts], [at for _, at, _ in parts])
        )
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [column.split()[0] for column in _PACKED.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), types, strict=True)], names
    )


def pack_tokens(
    docs: DataFrame, length: int = 2048, pad: int = 0, codec: Codec | None = None
) -> DataFrame:
    """Pack the token ``ids`` of documents into rows of ``length`` tokens.

    With a ``codec``, the ids are those of column ``text``, encoded in the same pass.

    A document longer than a row is split into pieces, none of which loses a token.  Each
    packed row has ``input_ids`` and ``position_ids`` (little-endian unsigned integers of 2
    bytes, or 4 if an id or the row length needs them; positions restart with every piece),
    ``n_tokens`` before the padding, ``cu_seqlens`` (where pieces begin, and the end of the
    last one), and for each piece its ``doc_ids`` and the ``doc_offsets`` of its first token.

    Documents are packed with those near them in the table, so no data is shuffled and a
    task that is repeated gives the same rows.  Null or empty ids take no place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, size = TaskContext.get().partitionId() << 33, [], 0
        read = codec.encoder().encode_column if codec else token_ids
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), read(batch.column("ids")), strict=True):
                if len(ids):
                    held.append((doc, ids))
                    size += len(ids)
                if size >= CHUNK:
                    packed = _pack(held, length, pad, first)
                    first, held, size = first + packed.num_rows, [], 0
                    yield packed
        if held:
            yield _pack(held, length, pad, first)

    ids = F.col("text") if codec else F.col("ids").cast("array<int>")
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ids.alias("ids"))
    return columns.mapInArrow(run, _PACKED)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The documents of the folder as packed rows of 2,048 token ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_tokens(docs, codec=Codec(spark, tokenizer))
