"""Helpers the corpus operators share: row packing, text digests, shared-folder tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import shared_folder
from tablewise.sources.sinks import Run

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def workspace(spark: SparkSession, name: str) -> Run:
    """A fresh folder for one run's intermediate tables, below the shared folder."""
    return Run(spark, f"{shared_folder(spark)}/tablewise/llm/{name}")


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns added beside it
    cannot clash with any column the caller brings."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(df: DataFrame, row: str, columns: list[str], **replace: Column) -> DataFrame:
    """The packed ``columns`` of struct ``row`` again, with ``replace`` set or added."""
    kept = [replace.pop(c).alias(c) if c in replace else F.col(f"{row}.`{c}`") for c in columns]
    return df.select(*kept, *[value.alias(name) for name, value in replace.items()])


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def sha256(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose column ``text`` has about ``size`` bytes.

    A batch is bounded by its number of rows only, so what a task makes of long texts at a
    time would not be bounded without this.
    """
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(text)).fill_null(0)
        filled = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
