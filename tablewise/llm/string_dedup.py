"""Removing every string of a corpus that occurs more than once, to the byte.

Equal strings must meet to be compared.  Each string is led by the smallest hash among the
short strings in it, which is the same wherever it stands, so a document falls into segments
of strings with one leader.  Leaders met in one place only need no look.  Segments that are
equal as a whole, as in copies, are found by counting; one of each goes on.  What remains
are different segments with one leader: their text is dealt out by leader, and each task
sorts the suffixes of its share on disk to see which strings they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import NamedTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablewise.llm.common import packed, text_slices, unpacked, workspace
from tablewise.llm.suffix_sorting import SortedSuffixes
from tablewise.operators.groups import join_back
from tablewise.sources.sinks import write_table
from tablewise.sources.tables import read_table

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
# Bytes in the short strings that lead longer ones, at most; strings that begin in a text
# looked at together; and text whose suffixes one task sorts, unless one leader has more.
LEADER, STARTS, SHARE = 128, 1 << 20, 1 << 24
# A byte that no UTF-8 text holds.
BETWEEN = b"\xff"
_KEY = ["key_1", "key_2"]


class Segments:
    """Splits texts into segments of strings of ``length`` bytes that have the same leader."""

    def __init__(self, length: int) -> None:
        self.length, self.leader = length, min(LEADER, max(1, length // 2))
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _mixed(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        values = (sums[end] - sums[start]) * self._inverses[start]
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(29))

    def of(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Leaders, content hashes, first starts and numbers of starts of all segments, and
        whether the leader occurs in the segment again, so that strings may repeat in it."""
        for at in range(0, len(text) - self.length + 1, STARTS):
            data = text[at : at + STARTS + self.length - 1]
            if len(self._powers) <= len(data):
                steps = np.full(2 * len(data), FACTOR)
                steps[0] = 1
                self._powers = np.cumprod(steps)
                steps[1:] = INVERSE
                self._inverses = np.cumprod(steps)
            sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)]))
            start = np.arange(len(data) - self.leader + 1)
            short = self._mixed(sums, start, start + self.leader)
            width = self.length - self.leader + 1
            lead = sliding_minimum(short, width)
            first = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
            n = np.diff(np.append(first, len(lead)))
            content = self._mixed(sums, first, first + n + (self.length - 1)) ^ n.astype(np.uint64)
            # A short string leads if it is as small as the largest leader around it.
            around = np.pad(~lead, width - 1, constant_values=np.iinfo(np.uint64).max)
            leads = np.flatnonzero(short == ~sliding_minimum(around, width))
            begin, end = np.searchsorted(leads, first), np.searchsorted(leads, first + n + width - 1)
            own = np.repeat(np.arange(len(n)), end - begin)
            within = np.arange(len(own)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
            times = np.bincount(own[short[leads[within]] == lead[first][own]], minlength=len(n))
            yield lead[first].view(np.int64), content.view(np.int64), first + at, n, times > 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], upto[width - 1 : width - 1 + n])


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def _segments(texts: DataFrame, length: int) -> DataFrame:
    names = ["leader", "content", *_KEY, "first", "n", "again"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(length)
        for batch in text_slices(batches):
            keys = np.column_stack([batch.column(k).to_numpy() for k in _KEY])
            found = [
                (lead, content, np.full(len(n), one), np.full(len(n), two), first, n, again)
                for text, (one, two) in zip(batch.column("text"), keys, strict=True)
                for lead, content, first, n, again in segments.of(_bytes(text))
            ]
            if found:
                columns = (np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(split, ", ".join(f"{name} BIGINT" for name in names))


def _in_common(texts: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """``(key, first, n)``: stretches of starts in ``segments`` whose strings occur again there."""
    wanted = segments.groupBy(*_KEY).agg(F.collect_list(F.struct("leader", "first", "n")).alias("segments"))
    bytes_in_all = segments.agg(F.sum(F.col("n") + length)).first()[0] or 0
    session = texts.sparkSession
    shares = max(int(session.conf.get("spark.sql.shuffle.partitions")), int(bytes_in_all // SHARE) + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in text_slices(batches):
            rows = []
            for text, one, two, own in zip(*(batch.column(c) for c in ("text", *_KEY, "segments")), strict=True):
                key = one.as_py(), two.as_py()
                if key not in seen:
                    seen.add(key)
                    data = text.as_buffer().to_pybytes()
                    rows += [(s["leader"], *key, s["first"], data[s["first"] : s["first"] + s["n"] + length - 1])
                             for s in own.as_py()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)],
                    ["leader", *_KEY, "first", "data"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple, int] = {}
        size = 0
        with NamedTemporaryFile() as share:
            for batch in batches:
                for *place, data in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "first", "data")), strict=True):
                    # Copies of a text cut by different tasks.
                    if tuple(place) not in places:
                        places[tuple(place)] = size
                        size += share.write(data + BETWEEN)
            if not places:
                return
            share.flush()
            text = np.memmap(share.name, np.uint8, "r")
            again = SortedSuffixes(text, length).repeated()
        begins = np.array(list(places.values()))
        # A string must end before the segment does.
        for start, end in zip(begins.tolist(), [*begins[1:].tolist(), size], strict=True):
            again[max(start, end - length) : end] = False
        edges = np.flatnonzero(np.diff(again.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
        owner = np.searchsorted(begins, edges[:, 0], "right") - 1
        keys = np.array(list(places), np.int64)[owner]
        first = keys[:, 2] + edges[:, 0] - begins[owner]
        columns = [keys[:, 0], keys[:, 1], first, edges[:, 1] - edges[:, 0]]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [*_KEY, "first", "n"])

    pieces = texts.join(wanted, _KEY).mapInArrow(
        cut, "leader BIGINT, key_1 BIGINT, key_2 BIGINT, first BIGINT, data BINARY"
    )
    return pieces.repartition(shares, "leader").drop("leader").mapInArrow(
        compare, "key_1 BIGINT, key_2 BIGINT, first BIGINT, n BIGINT"
    )


def _repeats(texts: DataFrame, length: int) -> DataFrame:
    """``(key, spans)``: per distinct text, where strings begin that occur again anywhere."""
    run = workspace(texts.sparkSession, "strings")
    place = F.xxhash64(*_KEY, "first")
    # Read twice, and hashing the texts again would take longer than reading their segments.
    segments = write_table(_segments(texts, length), run.path("all")).withColumn("place", place)
    ends = [F.min("place").alias("a"), F.max("place").alias("b"), F.max("again").alias("again")]
    met = segments.groupBy("leader").agg(*ends).filter("a <> b OR again = 1").select("leader")
    segments = write_table(segments.join(met, "leader").distinct(), run.path("met"))
    run.drop("all")
    contents = write_table(segments.groupBy("leader", "content").agg(*ends), run.path("contents"))
    segments = segments.drop("again")
    kinds = contents.groupBy("leader").agg(F.count(F.lit(1)).alias("kinds"))
    contents = join_back(contents, kinds, ["leader"]).filter("a <> b OR kinds > 1 OR again = 1")
    segments = join_back(segments, contents, ["leader", "content"], "inner")
    different = segments.filter("(kinds > 1 OR again = 1) AND place = a").select("leader", *_KEY, "first", "n")
    different = write_table(different, run.path("different"))
    copies = texts.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("copies"), (F.max(F.octet_length("text")) - length + 1).cast("long").alias("n")
    )
    spans = [
        segments.filter("a <> b").select(*_KEY, "first", "n"),
        _in_common(texts, different, length),
        copies.filter("copies > 1").select(*_KEY, F.lit(0).cast("long").alias("first"), "n"),
    ]
    every = spans[0].union(spans[1]).union(spans[2])
    return every.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("spans"))


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also begins anywhere
    else, in another document or in the same one; the strings may overlap.

    All occurrences go, the first one too.  Texts count as UTF-8 and strings are judged on the
    input, not on what is left.  Returns the columns of ``docs`` and ``kept`` (the remaining bytes;
    a cut may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    stretches); input columns of those names are replaced.

    A null text counts as empty, and shorter texts than ``length`` stay whole.  Every row is a
    document of its own, whatever its id.  Segments that are equal as a whole are recognised
    by 128 bits of hash, all others by their bytes.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(packed(docs).alias("row")).select(
        "row", *[F.xxhash64(F.lit(salt), text).alias(key) for salt, key in enumerate(_KEY)]
    )
    long_texts = rows.select(F.col("row.text").alias("text"), *_KEY).filter(F.octet_length("text") >= length)
    joined = rows.join(_repeats(long_texts, length).hint("shuffle_hash"), _KEY, "left").select(
        "row", text.alias("text"), "spans"
    )
    numbers = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([joined.schema["row"], StructField("kept", BinaryType()), *numbers])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for source, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = source.as_buffer().to_pybytes()
                kept, at, n = [], 0, 0
                end = -1
                for span in spans.as_py() or ():
                    if span["first"] > end:
                        kept.append(data[at : span["first"]])
                        n += 1
                    end = at = max(end, span["first"] + span["n"] + length - 1)
                left = b"".join([*kept, data[at:]])
                found.append((left, len(data), len(data) - len(left), n))
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3], strict=True))],
                schema.names,
            )

    return unpacked(
        joined.mapInArrow(cut, schema), "row", docs.columns, **{name: F.col(name) for name in schema.names[1:]}
    )


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its bytes, those in strings of 400 bytes that occur again,
    the stretches they form, and a digest of the bytes that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
