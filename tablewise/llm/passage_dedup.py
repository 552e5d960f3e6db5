"""Removing passages that occur earlier in the corpus, to the word.

A passage repeats where two suffixes of the corpus (its words from some position on) begin
with the same ``window`` words, that is, where the corpus' suffix tree has an inner node at
that depth.  The tree is never held whole: suffixes are dealt into groups by a prefix, which
is longer where a short one is so common that its group would outgrow a task.  Each group's
subtree is read off its sorted suffixes: neighbours with a long enough common prefix hang
below one deep inner node.

Neighbouring suffixes travel together.  Each picks an anchor, the place of the smallest hash
among its first words, and the prefix is taken from there on.  Suffixes that begin alike pick
the same anchor, and so meet; most neighbours share theirs, and so share one piece of text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewise.llm.common import packed, sha256, unpacked
from tablewise.sources.sinks import stored
from tablewise.sources.tables import read_table

FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Words whose suffixes are worked on at a time.
CHUNK = 1_000_000
# Pieces of text in a group, which bounds the memory that a subtree takes.
GROUP = 150_000
# Slots that the frequencies of prefixes of one length are counted in, and the count below
# which a task doesn't report a slot.
SLOTS = 1 << 20
REPORTED = 8
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _prints(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words from each place of ``at`` on."""
    values = np.zeros(len(at), np.uint64)
    for step in range(length):
        values = values * FACTOR + words[at + step]
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place, where the smallest of the next ``reach`` values is; the first of equals."""
    at, width = np.arange(len(values)), 1
    while width < reach:
        step = min(width, reach - width)
        near, far = at[:-step], at[step:]
        at = np.where(values[near] <= values[far], near, far)
        width += step
    return at


def anchor_reach(window: int) -> int:
    """Number of a window's first words among which its anchor lies.  The more there are, the
    more neighbours share one, and the less text is sent."""
    return max(1, window * 4 // 5)


def prefix_lengths(window: int) -> tuple[int, int, int]:
    """Lengths of the prefixes that deal suffixes out; the longest still ends in the window."""
    longest = window - anchor_reach(window) + 1
    shortest = min(3, longest)
    return shortest, (shortest + longest) // 2, longest


class Pieces:
    """The words of some texts in pieces: neighbouring suffixes with a common anchor.

    ``texts`` holds a document's id, the position of the first word, and words.  By piece:
    ``doc`` and ``start`` of its first suffix, ``count`` of suffixes and ``head``, the words
    before the anchor.
    """

    def __init__(self, texts: list[tuple[int, int, list[bytes]]], hashes: _WordHashes, window: int) -> None:
        texts = sorted(texts, key=lambda t: t[:2])
        words = [word for *_, some in texts for word in some]
        sizes = np.array([len(some) for *_, some in texts])
        begins = np.cumsum(sizes) - sizes
        self.window = window
        self.hashes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        self._text = b" ".join([*words, b""])
        self._offsets = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=self._offsets[1:])
        shortest = prefix_lengths(window)[0]
        grams = _prints(self.hashes, np.arange(len(words) - shortest + 1), shortest)
        left = np.repeat(begins + sizes, sizes) - np.arange(len(words))
        at = np.flatnonzero(left >= window)
        anchors = _smallest(grams, anchor_reach(window))[at]
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.at, self.anchor = at[first], anchors[first]
        self.count = np.diff(np.append(first, len(at)))
        self._shift = np.repeat(np.array([start for _, start, _ in texts]) - begins, sizes)
        self._docs = np.repeat(np.array([doc for doc, *_ in texts], np.int64), sizes)

    def split(self, chosen: np.ndarray) -> None:
        """Give every suffix of the ``chosen`` pieces a piece of its own."""
        times = np.where(chosen, self.count, 1)
        first = np.repeat(np.cumsum(times) - times, times)
        self.at = np.repeat(self.at, times) + np.arange(len(first)) - first
        self.anchor = np.repeat(self.anchor, times)
        self.count = np.repeat(np.where(chosen, 1, self.count), times)

    @property
    def doc(self) -> np.ndarray:
        return self._docs[self.at]

    @property
    def start(self) -> np.ndarray:
        return self.at + self._shift[self.at]

    @property
    def head(self) -> np.ndarray:
        return self.anchor - self.at

    def prints(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` words from every anchor on."""
        return _prints(self.hashes, self.anchor, length)

    def texts(self) -> list[bytes]:
        """The words of every piece, each with a space after it."""
        begin, end = self._offsets[self.at], self._offsets[self.at + self.count + self.window - 1]
        return [self._text[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]


def _parts(text: bytes, window: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text with the position of the first, a bounded number at a time; each
    part begins with the last words of the one before, so that no window is lost."""
    at, done, words = 0, 0, []
    while at < len(text):
        gap = _SPACE.search(text, at + 4 * CHUNK)
        end = gap.start() if gap else len(text)
        words += text[at:end].split()
        at = end
        if len(words) >= window:
            yield done, words
            done += len(words) - window + 1
            words = words[len(words) - window + 1 :]


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Pieces]:
    hashes, texts, size = _WordHashes(), [], 0
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            for start, words in _parts((text.as_py() or "").encode("utf-8", "replace"), window):
                texts.append((doc, start, words))
                size += len(words)
                if size >= CHUNK:
                    yield Pieces(texts, hashes, window)
                    texts, size = [], 0
                if len(hashes) > CHUNK // 4:
                    hashes.clear()
    if texts:
        yield Pieces(texts, hashes, window)


def pack_places(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> bytes:
    """Runs of ``count`` places, in ascending order, as differences and byte by byte: most
    bytes are then zero, which the shuffle's compression removes."""
    doc_step = np.diff(doc, prepend=0)
    start_step = np.where(doc_step == 0, np.diff(start, prepend=0), start)
    planes = [x.astype("<i8").view(np.uint8).reshape(-1, 8).T for x in (doc_step, start_step, count)]
    return planes[0].tobytes() + planes[1][:4].tobytes() + planes[2][:2].tobytes()


def unpack_places(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(14, -1)
    doc_step = np.ascontiguousarray(planes[:8].T).view("<i8").ravel()
    start_step = np.ascontiguousarray(planes[8:12].T).view("<i4").ravel().astype(np.int64)
    count = np.ascontiguousarray(planes[12:].T).view("<u2").ravel().astype(np.int64)
    total = np.cumsum(start_step)
    first = np.flatnonzero(doc_step != 0)
    first = first if len(first) and first[0] == 0 else np.concatenate([[0], first])
    before = total[first] - start_step[first]
    return np.cumsum(doc_step), total - np.repeat(before, np.diff(np.append(first, len(total)))), count


def _places(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [unpack_places(data) for data in column.to_pylist() if data]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _first_of_equals(texts: list[bytes], order: list[int]) -> np.ndarray:
    """For every text, the first in ``order`` that equals it."""
    known: dict[bytes, int] = {}
    found = np.zeros(len(texts), np.int64)
    for i in order:
        found[i] = known.setdefault(texts[i], i)
    return found


def later_suffixes(
    texts: list[bytes], places: list[tuple[int, int]], counts: list[int], heads: list[int], window: int
) -> list[tuple[int, int]]:
    """Places of suffixes whose first ``window`` words also start at an earlier place.

    Every text holds ``counts`` suffixes, the first of them at ``places``.  Suffixes can only
    have so many words in common if the longest dealing prefix is; texts that share it with no
    other are left out.  The others' suffixes are sorted, which puts the leaves below every
    inner node side by side.
    """
    longest = prefix_lengths(window)[2]
    keys = [b" ".join(t.split(b" ", h + longest)[h : h + longest]) for t, h in zip(texts, heads, strict=True)]
    shared = Counter(keys)
    leaves: list[tuple[bytes, tuple[int, int], int]] = []
    for text, (doc, start), count, key in zip(texts, places, counts, keys, strict=True):
        if shared[key] > 1:
            begins = [0, *accumulate(len(word) + 1 for word in text.split(b" ")[:-1])]
            leaves += [(text[begins[i] :], (doc, start + i), begins[i + window] - begins[i]) for i in range(count)]
    leaves.sort()
    later, node, first = [], None, None
    for suffix, place, depth in leaves:
        if node is None or suffix[:depth] != node:
            node, first = suffix[:depth], place
        elif place != first:
            later.append(max(place, first))
            first = min(place, first)
    return later


def _common_prefixes(rows: DataFrame, window: int, group: int) -> tuple[int, list[np.ndarray]]:
    """How many groups the pieces fill, and for each prefix length the slots that hold more
    pieces than a quarter of a group beyond the usual number."""
    lengths = prefix_lengths(window)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, pieces = np.zeros(len(lengths) * SLOTS, np.int32), 0
        for some in _pieces(batches, window):
            pieces += len(some.at)
            for level, length in enumerate(lengths):
                slots = (some.prints(length) % np.uint64(SLOTS)).astype(np.int64)
                np.add.at(totals, slots + level * SLOTS, 1)
        often = np.flatnonzero(totals >= REPORTED)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(often, -1)), pa.array(np.append(totals[often].astype(np.int64), pieces))],
            ["slot", "n"],
        )

    counts = stored(
        rows.mapInArrow(count, "slot BIGINT, n BIGINT").groupBy("slot").agg(F.sum("n").alias("n")), "prefixes"
    )
    pieces = (counts.filter("slot = -1").first() or (0, 0))[1]
    often = counts.filter((F.col("slot") >= 0) & (F.col("n") > group // 4 + 8 * pieces // SLOTS))
    slots = np.array(sorted(r.slot for r in often.select("slot").toLocalIterator()), np.int64)
    return pieces // group + 1, [slots[slots // SLOTS == level] % SLOTS for level in range(len(lengths))]


def _repeats(rows: DataFrame, window: int, group: int) -> DataFrame:
    """``(id, begins, ends)``: the stretches of words that repeat an earlier passage."""
    groups, common = _common_prefixes(rows, window, group)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for pieces in _pieces(batches, window):
            rare = np.zeros(len(pieces.at), bool)
            prefix = np.zeros(len(pieces.at), np.uint64)
            for length, often in zip(prefix_lengths(window), common, strict=True):
                prints = pieces.prints(length)
                prefix = np.where(rare, prefix, prints)
                rare |= ~np.isin((prints % np.uint64(SLOTS)).astype(np.int64), often)
            if not rare.all():
                # Not even the longest prefix is rare: every suffix goes by its whole window.
                times = np.where(rare, 1, pieces.count)
                pieces.split(~rare)
                rare, prefix = np.repeat(rare, times), np.repeat(prefix, times)
                prefix[~rare] = _prints(pieces.hashes, pieces.at[~rare], window)
            texts, doc, start = pieces.texts(), pieces.doc, pieces.start
            count, head = pieces.count, pieces.head
            # What repeats within these documents needs no comparison elsewhere: only its
            # place goes on, to a group that depends on the document.  Equal words at an equal
            # place come from repeated rows; one is enough.
            first = _first_of_equals(texts, list(range(len(texts))))
            own = first == np.arange(len(texts))
            later = (doc != doc[first]) | (start != start[first])
            target = np.where(own, (prefix % np.uint64(groups)).astype(np.int64), doc % groups)
            order = np.flatnonzero(own | later)
            order = order[np.argsort(target[order] * 2 + own[order], kind="stable")]
            kind = target[order] * 2 + own[order]
            edges = np.flatnonzero(np.diff(kind, prepend=-1)).tolist()
            out: dict[int, list] = {}
            for a, b in zip(edges, [*edges[1:], len(order)], strict=True):
                at = order[a:b]
                row = out.setdefault(int(kind[a]) // 2, [0, b"", b"", b"", b""])
                places = pack_places(doc[at], start[at], count[at])
                if kind[a] % 2:
                    text = b"\n".join([texts[i] for i in at.tolist()])
                    row[:4] = len(text), codec.compress(text, asbytes=True), places, head[at].astype("<u2").tobytes()
                else:
                    row[4] = places
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(out), pa.int64()), pa.array([row[0] for row in out.values()], pa.int64()),
                 *(pa.array([row[i] for row in out.values()], pa.binary()) for i in range(1, 5))],
                ["group", "size", "texts", "places", "heads", "known"],
            )

    def judge(table: pa.Table) -> pa.Table:
        codec, texts = pa.Codec("zstd"), []
        for size, data in zip(table.column("size").to_pylist(), table.column("texts").to_pylist(), strict=True):
            if size:
                texts += codec.decompress(data, size, asbytes=True).split(b"\n")
        doc, start, count = _places(table.column("places"))
        head = np.frombuffer(b"".join(table.column("heads").to_pylist()), "<u2")
        first = _first_of_equals(texts, np.lexsort((start, doc)).tolist())
        own = np.flatnonzero(first == np.arange(len(texts)))
        repeated = np.flatnonzero((doc != doc[first]) | (start != start[first]))
        single = later_suffixes(
            [texts[i] for i in own.tolist()],
            list(zip(doc[own].tolist(), start[own].tolist(), strict=True)),
            count[own].tolist(),
            head[own].tolist(),
            window,
        )
        singles = np.array(single, np.int64).reshape(-1, 2)
        known = _places(table.column("known"))
        doc = np.concatenate([doc[repeated], singles[:, 0], known[0]])
        start = np.concatenate([start[repeated], singles[:, 1], known[1]])
        count = np.concatenate([count[repeated], np.ones(len(singles), np.int64), known[2]])
        bucket = doc % groups
        order = np.lexsort((start, doc, bucket))
        doc, start, count, bucket = doc[order], start[order], count[order], bucket[order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = zip(edges.tolist(), [*edges[1:].tolist(), len(doc)], strict=False)
        packs = [pack_places(doc[a:b], start[a:b], count[a:b]) for a, b in parts]
        return pa.table({"bucket": bucket[edges], "places": pa.array(packs, pa.binary())})

    def stretch(table: pa.Table) -> pa.Table:
        doc, start, count = _places(table.column("places"))
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], (start + count)[order] + window - 1
        fresh = np.diff(doc, prepend=doc[:1] - 1) != 0
        number = np.cumsum(fresh) << 32
        reached = np.maximum.accumulate(number + end) - number
        begin = np.flatnonzero(fresh | (start > np.concatenate([[0], reached[:-1]])))
        owner = np.flatnonzero(fresh[begin])
        offsets = pa.array(np.append(owner, len(begin)).astype(np.int32))
        last = np.append(begin[1:], len(doc)) - 1
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (start[begin], reached[last])]
        return pa.table({"id": doc[begin][owner], "begins": lists[0], "ends": lists[1]})

    dealt = rows.mapInArrow(
        deal, "group BIGINT, size BIGINT, texts BINARY, places BINARY, heads BINARY, known BINARY"
    )
    judged = dealt.groupBy("group").applyInArrow(judge, "bucket BIGINT, places BINARY")
    return judged.groupBy("bucket").applyInArrow(
        stretch, "id BIGINT, begins ARRAY<INT>, ends ARRAY<INT>"
    )


def _content_id(text: Column) -> Column:
    """A number for a row without an id, from its text and above the usual ids."""
    return F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)


def remove_repeated_passages(docs: DataFrame, window: int = 20, group: int = GROUP) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also start at an earlier
    place: in a document with a smaller ``doc_id``, or earlier in the same one.

    Passages are judged on the input, not on what is left of it.  Words are separated by
    ASCII white space and compared unchanged.  Returns the columns of ``docs`` with ``text``
    as the remaining words joined by one space, plus ``n_words`` and ``n_removed``; input
    columns of those names are replaced.

    A null or empty text has no words and becomes empty.  Rows without an id come after all
    others, in an order that depends on their texts; those of equal text count as one document.
    So do rows that share a ``doc_id``, and what is removed at a position goes in each of them.
    Hashes only decide which passages meet; these are compared word by word.  ``group`` is
    about how many pieces of text, of some 25 words each, a task compares at a time.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), _content_id(F.col("text"))).alias("id"),
        packed(docs).alias("row"),
    )
    repeats = _repeats(rows.select("id", F.col("row.text").alias("text")), window, group)
    joined = rows.join(repeats.hint("shuffle_hash"), "id", "left").select("row", "begins", "ends")
    schema = StructType([joined.schema["row"], StructField("kept", StringType()),
                         StructField("n", LongType()), StructField("removed", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            texts, counts, removed = [], [], []
            ranges = zip(batch.column("begins").to_pylist(), batch.column("ends").to_pylist(), strict=True)
            for text, (begins, ends) in zip(row.field("text"), ranges, strict=True):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                counts.append(len(words))
                for begin, end in zip(reversed(begins or []), reversed(ends or []), strict=True):
                    del words[begin:end]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                schema.names,
            )

    return unpacked(
        joined.mapInArrow(cut, schema),
        "row",
        docs.columns,
        text=F.col("kept"),
        n_words=F.col("n"),
        n_removed=F.col("removed"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its words, how many repeat an earlier passage of twenty
    words or more, and a digest of the words that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256")
    )
