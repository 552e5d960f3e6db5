"""Finding passages of evaluation items in training documents.

The normalised items form one generalised suffix automaton, which recognises every run of
words that any item holds.  Documents stream through it word by word: the automaton's
state gives the longest run of item words that ends at the current word, so each document
is read once whatever the number of items.
"""

from __future__ import annotations

import pickle
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewise.llm.common import packed, sha256, unpacked
from tablewise.sources.tables import read_table

# Words are runs of 0-9, a-z and non-ASCII characters after lower-casing A-Z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def item_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []


class _Vocabulary(dict):
    """Word numbers; words no item holds are -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


class ItemAutomaton:
    """Generalised suffix automaton over the words of all items.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int) -> None:
        self.window = window
        self.vocabulary = _Vocabulary()
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = []
        for item_id, text in items:
            if words := item_words(text):
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
                texts.append((item_id, ids))
                state = 0
                for word in ids:
                    state = self._extend(state, word)
        self._label(texts)
        self.shortest = min([window, *(len(ids) for _, ids in texts)])
        self.pairs = np.zeros(1 << 20, bool)
        for _, ids in texts:
            row = np.asarray(ids, np.int64)
            self.pairs[self._pair(row)] = True
        self._flatten()

    def _flatten(self) -> None:
        """Put the finished states into flat arrays, which take a fraction of the memory."""
        steps = [sorted(found.items()) for found in self.next]
        self.first = array("q", accumulate(map(len, steps), initial=0))
        self.words = array("i", [word for found in steps for word, _ in found])
        self.targets = array("i", [state for found in steps for _, state in found])
        self.link, self.length = array("i", self.link), array("i", self.length)
        owners = [sorted(self.holders.get(state, ())) for state in range(len(steps))]
        self.first_owner = array("q", accumulate(map(len, owners), initial=0))
        self.owners = array("q", [item_id for found in owners for item_id in found])
        del self.next, self.holders

    def _step(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        end = self.first[state + 1]
        at = bisect_left(self.words, word, self.first[state], end)
        return self.targets[at] if at < end and self.words[at] == word else -1

    @staticmethod
    def _pair(ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * 1_000_003 + ids[1:]) & ((1 << 20) - 1)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the item prefix that ends in state ``last``."""
        nxt, link, length = self.next, self.link, self.length
        if (known := nxt[last].get(word)) is not None:
            if length[known] == length[last] + 1:
                return known
            return self._split(last, word, known)
        new = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in nxt[state]:
            nxt[state][word] = new
            state = link[state]
        if state >= 0:
            known = nxt[state][word]
            fits = length[known] == length[state] + 1
            link[new] = known if fits else self._split(state, word, known)
        return new

    def _split(self, state: int, word: int, known: int) -> int:
        """Give the shorter strings of state ``known`` a state of their own."""
        nxt, link, length = self.next, self.link, self.length
        copy = len(nxt)
        nxt.append(dict(nxt[known]))
        length.append(length[state] + 1)
        link.append(link[known])
        link[known] = copy
        while state >= 0 and nxt[state].get(word) == known:
            nxt[state][word] = copy
            state = link[state]
        return copy

    def _label(self, texts: list[tuple[int | None, list[int]]]) -> None:
        """Note for every state which items hold its window, and which short items end it."""
        self.holders: dict[int, set] = {}
        self.short: dict[int, list[tuple[int, int | None]]] = {}
        for item_id, ids in texts:
            state = run = 0
            for word in ids:
                state, run = self.next[state][word], run + 1
                if run >= self.window and item_id is not None:
                    self.holders.setdefault(self._window_state(state), set()).add(item_id)
            if run < self.window:
                self.short.setdefault(state, []).append((run, item_id))

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words among the suffixes of ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words that could hold a window: every word, and every pair of
        neighbours, occurs in some item."""
        fits = ids >= 0
        if self.shortest > 1:
            fits = fits[:-1] & fits[1:] & self.pairs[self._pair(ids)]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], fits, [False])).view(np.int8)))
        least = max(1, self.shortest - 1)
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= least:
                yield start, end + (self.shortest > 1)

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans ``(start, end)`` of words inside occurring windows, merged and in order,
        and the ids of the items whose windows occur."""
        spans: list[list[int]] = []
        items: set = set()
        if len(words) < self.shortest or len(self.link) == 1:
            return [], items
        ids = np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))
        for start, end in self._stretches(ids):
            state = run = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while (after := self._step(state, word)) < 0 and state:
                    state = self.link[state]
                    run = self.length[state]
                if after >= 0:
                    state, run = after, run + 1
                longest = 0
                if run >= self.window:
                    longest = self.window
                    held = self._window_state(state)
                    items.update(self.owners[self.first_owner[held] : self.first_owner[held + 1]])
                if self.short:
                    above = state
                    while above > 0:
                        for size, item_id in self.short.get(above, ()):
                            if size <= run:
                                longest = max(longest, size)
                                items.add(item_id)
                        above = self.link[above]
                if longest:
                    first = at - longest
                    while spans and spans[-1][0] >= first:
                        spans.pop()
                    if spans and spans[-1][1] >= first:
                        spans[-1][1] = at
                    else:
                        spans.append([first, at])
        return [tuple(s) for s in spans], items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions in spans that are in order and apart."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def build_automata(items: DataFrame, window: int, words_per_automaton: int) -> list[Broadcast]:
    """Automata of about ``words_per_automaton`` words that together hold all ``items``.

    Each is built in a task of its own and passes the driver by itself.
    """
    size = items.agg(F.sum(F.octet_length("text") / 6 + 1)).first()[0] or 0
    parts = int(size // words_per_automaton) + 1

    def build(table: pa.Table) -> pa.Table:
        rows = zip(table.column("item_id").to_pylist(), table.column("text").to_pylist(), strict=True)
        return pa.table({"automaton": pa.array([pickle.dumps(ItemAutomaton(list(rows), window))], pa.binary())})

    built = (
        items.select(
            F.col("item_id").cast("long").alias("item_id"),
            "text",
            F.pmod(F.xxhash64("text"), F.lit(parts)).alias("part"),
        )
        .groupBy("part")
        .applyInArrow(build, "automaton BINARY")
    )
    context = items.sparkSession.sparkContext
    return [context.broadcast(pickle.loads(row.automaton)) for row in built.toLocalIterator()]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = "n_words BIGINT, n_hit BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, item_ids ARRAY<BIGINT>, shortened STRING"


def match_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    words_per_automaton: int = 250_000,
    shortened: str | None = None,
) -> DataFrame:
    """Add to every document which of its words lie inside a passage of ``items``.

    ``items`` has ``item_id`` and ``text``.  Adds ``n_words``, ``spans`` (word positions
    from ``start`` to before ``end``, in order and apart), ``n_hit`` (words inside them) and
    ``item_ids`` (items with an occurring window, sorted); input columns of those names are
    replaced.  ``shortened`` names a further column for the text without the spans, null
    where there are none.

    Documents are read once and matched by one automaton after the other.  Each holds items of
    about ``words_per_automaton`` words, which bounds what one task builds; all of them are
    sent to the executors, so ``items`` is meant to be small beside the corpus.  Null and empty
    texts have no words and match nothing; items without an id mark words but are not listed.
    """
    automata = build_automata(items, window, words_per_automaton)
    rows = docs.select(packed(docs).alias("row"))
    schema = StructType([*rows.schema, *StructType.fromDDL(_FOUND)])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            counts, hits, places, found, shorter = [], [], [], [], []
            for text in row.field("text"):
                words = item_words(text.as_py())
                spans, ids = [], set()
                for automaton in automata:
                    more, holders = automaton.value.match(words)
                    spans += more
                    ids |= holders
                spans = merged(spans)
                counts.append(len(words))
                hits.append(sum(end - start for start, end in spans))
                places.append([{"start": start, "end": end} for start, end in spans])
                found.append(sorted(ids - {None}))
                shorter.append(cut_spans(text.as_py(), spans) if shortened and spans else None)
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(places, _SPANS),
                 pa.array(found, pa.list_(pa.int64())), pa.array(shorter, pa.string())],
                schema.names,
            )

    names = ["n_words", "n_hit", "spans", "item_ids"]
    return unpacked(
        rows.mapInArrow(match, schema),
        "row",
        docs.columns,
        **{name: F.col(name) for name in names},
        **({shortened: F.col("shortened")} if shortened else {}),
    )


def cut_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not text or not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER_TEXT))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


_LOWER_TEXT = {c: c + 32 for c in range(65, 91)}


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_share: float = 0.05,
    cut: bool = False,
) -> DataFrame:
    """Remove evaluation items from a training corpus.

    Documents in which matched words make up ``max_share`` or more of all words go.  The
    rest stay unchanged, or with ``cut`` lose the matched spans.  Returns the columns of
    ``docs``; texts without words stay.
    """
    rows = match_items(
        docs.select(packed(docs).alias("row"), "text"), items, window, shortened="rest" if cut else None
    ).filter((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words") * max_share))
    rest = {"text": F.coalesce("rest", F.col("row.text"))} if cut else {}
    return unpacked(rows, "row", docs.columns, **rest)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: words inside passages of the benchmark, the number and a
    digest of the items they come from, and whether they reach a twentieth of its words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return match_items(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join(ids, ",")).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )
