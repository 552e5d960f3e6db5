"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle goes last.  Cuts
fall between units: characters, words or lines.  A Fenwick tree over fixed blocks of the
text counts the units and code points of each block, so a cut's block is found in a number
of steps that grows with the logarithm of the text, and only that block is looked through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewise.llm.common import packed, sha256, text_slices, unpacked
from tablewise.sources.tables import read_table

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of a UTF-8 text begin a unit; the first one always does.

    A ``word`` keeps the white space behind it, a ``line`` its line feed.
    """
    if unit == "character":
        return (data & 0xC0) != 0x80
    if unit == "word":
        ended = _SPACE[data[:-1]] & ~_SPACE[data[1:]]
    elif unit == "line":
        ended = data[:-1] == 10
    else:
        raise ValueError(f"no such unit: {unit}")
    return np.concatenate([np.ones(min(1, len(data)), bool), ended])


class BlockTree:
    """A Fenwick tree over the blocks of a text: units and code points of ranges of blocks."""

    def __init__(self, data: np.ndarray, unit: str = "character") -> None:
        self.size = len(data)
        self.starts = unit_starts(data, unit)
        self.points = self.starts if unit == "character" else unit_starts(data, "character")
        edges = np.arange(0, self.size, BLOCK)
        self.blocks = len(edges)
        # Node i sums up the blocks from i - (lowest bit of i) to before i.
        node = np.arange(self.blocks + 1)
        self.units, self.chars = (
            (sums := np.concatenate([[0], np.cumsum(np.add.reduceat(mask, edges, dtype=np.int64))]))[node]
            - sums[node - (node & -node)]
            if self.blocks
            else np.zeros(1, np.int64)
            for mask in (self.starts, self.points)
        )
        self.n_units, self.n_chars = self._total(self.units), self._total(self.chars)

    def _total(self, tree: np.ndarray) -> int:
        total, node = 0, self.blocks
        while node:
            total += int(tree[node])
            node &= node - 1
        return total

    def cut(self, units: int) -> tuple[int, int]:
        """Where the first ``units`` units end: the byte, and the code points before it."""
        if units >= self.n_units:
            return self.size, self.n_chars
        block, left, chars = 0, units + 1, 0
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if block + step <= self.blocks and self.units[block + step] < left:
                block += step
                left -= int(self.units[block])
                chars += int(self.chars[block])
        first = block * BLOCK
        within = int(np.flatnonzero(self.starts[first : first + BLOCK])[left - 1])
        return first + within, chars + int(np.count_nonzero(self.points[first : first + within]))


def _rearranged(
    text: bytes, key: str, unit: str, cut_percent: int, suffix_first_percent: int
) -> tuple[bytes, str, int, int | None, int | None]:
    """The new text, its form, its units, and the code points of prefix and middle."""
    tree = BlockTree(np.frombuffer(text, np.uint8), unit)
    one, two, keep, form = (int(key[at : at + 8], 16) for at in range(0, 32, 8))
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not text or keep % 100 >= cut_percent or any(mark in text for mark in marks):
        return text, "plain", tree.n_units, None, None
    (a, before), (b, upto) = sorted(tree.cut(h % (tree.n_units + 1)) for h in (one, two))
    prefix, suffix, middle = (m + t for m, t in zip(marks, (text[:a], text[b:], text[a:b]), strict=True))
    if form % 100 < suffix_first_percent:
        return suffix + prefix + middle, "spm", tree.n_units, before, upto - before
    return prefix + suffix + middle, "psm", tree.n_units, before, upto - before


def fill_in_middle(
    docs: DataFrame,
    unit: str = "character",
    seed: int = 1,
    cut_percent: int = 90,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Move a random middle part of most texts to their end.

    Of all texts, ``cut_percent`` percent are cut at two random places between units.  Form
    ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle; ``suffix_first_percent`` percent of
    them have form ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.  The others keep their text,
    form ``plain``, as do empty texts and those that hold one of the marks already.

    Returns the columns of ``docs`` with the new ``text``, and ``form``, ``n_units``,
    ``prefix_chars`` and ``middle_chars`` (code points; null if plain); input columns of those
    names are replaced.  Cuts depend on ``seed`` and ``doc_id`` alone, so repeated ids are cut at
    the same shares of their texts; rows without an id count as having an empty one.  A null
    text becomes empty.  :func:`restored` gives the original text again.
    """
    chosen = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(
        packed(docs).alias("row"), F.col("text").alias("text"), F.sha2(chosen, 256).alias("key")
    )
    added = [("new", StringType()), ("form", StringType())]
    added += [(name, LongType()) for name in ("n_units", "prefix_chars", "middle_chars")]
    schema = StructType([rows.schema["row"], *(StructField(*column) for column in added)])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [
                _rearranged(
                    text.as_buffer().to_pybytes() if text.is_valid else b"",
                    key.as_py(), unit, cut_percent, suffix_first_percent,
                )
                for text, key in zip(batch.column("text"), batch.column("key"), strict=True)
            ]
            texts, forms, *numbers = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()),
                 *(pa.array(column, pa.int64()) for column in numbers)],
                schema.names,
            )

    return unpacked(
        rows.mapInArrow(over, schema),
        "row",
        docs.columns,
        text=F.col("new"),
        **{name: F.col(name) for name, _ in added[1:]},
    )


def restored(text: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(text)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: how it was cut, and digests of the rearranged text and of
    the original text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha256(F.col("text")).alias("output_sha256"),
        sha256(restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
