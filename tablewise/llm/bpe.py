"""Byte-level BPE: texts to token ids and back, exactly as the tokenizer file defines.

Most words of a text are words of the vocabulary.  Those are compiled into a minimal
acyclic transducer: an automaton that shares prefixes and suffixes and whose transitions
add up to the word's number, which leads to its ids.  The transducer and the merge table
are one file of integers that executors memory-map.  Words it lacks are merged pair by
pair in the order of the merge table, many words at a time.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256 as sha
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tablewise.llm.common import packed, text_slices, unpacked, workspace
from tablewise.sources.sinks import write_bytes
from tablewise.sources.tables import read_table

# How a text falls into words before any merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters of text worked on at a time, and words whose ids are kept for later texts.
CHUNK, KEPT_WORDS = 1 << 21, 1 << 18
NEVER = np.iinfo(np.int32).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def compile_words(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of ``words``, as arrays.

    Words are added in sorted order; once a branch is complete, it is replaced by an equal
    one that exists.  ``skip`` counts the words that sort before those behind a transition,
    so the sum along a word's path is its position in sorted order.
    """
    register: dict[tuple, int] = {}
    finals: list[bool] = []
    edges: list[tuple[tuple[int, int], ...]] = []
    sizes: list[int] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(finals)
            finals.append(node[0])
            edges.append(key[1])
            sizes.append(node[0] + sum(sizes[to] for _, to in key[1]))
        return register[key]

    path: list[list] = [[False, []]]  # the branch of the latest word: final, transitions
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = path.pop()
            path[-1][1].append((previous[len(path) - 1], freeze(done)))

    ordered = sorted(words)
    for word in ordered:
        shared = len(os.path.commonprefix([previous, word]))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        previous = word
    close(0)
    root = freeze(path[0])
    keys, targets, skips = [], [], []
    for state, out in enumerate(edges):
        before = int(finals[state])
        for byte, to in out:
            keys.append(state << 8 | byte)
            targets.append(to)
            skips.append(before)
            before += sizes[to]
    ids = [words[w] for w in ordered]
    return {
        "keys": np.array(keys, np.int32),
        "targets": np.array(targets, np.int32),
        "skips": np.array(skips, np.int32),
        "finals": np.array(finals, np.int32),
        "root": np.array([root], np.int32),
        "starts": np.cumsum([0, *map(len, ids)]).astype(np.int32),
        "ids": np.array([i for own in ids for i in own], np.int32),
    }


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + sizes[i]`` of every ``i``, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Tables:
    """The integer tables of one tokenizer: transducer, merges and token bytes."""

    def __init__(self, tables: dict[str, np.ndarray]) -> None:
        self.__dict__.update(tables)

    @staticmethod
    def load(path: str, words: Iterable[str] = ()) -> dict[str, np.ndarray]:
        """Tables from a tokenizer file; its one-token words and ``words`` are compiled."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        texts = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items()}
        texts |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        pairs = np.array([vocabulary[a] << 16 | vocabulary[b] for a, b in merges], np.uint32)
        order = np.argsort(pairs)
        sizes = [len(texts.get(i, b"")) for i in range(max(texts) + 1)]
        tables = {
            "bytes_to_ids": np.array(
                [vocabulary[c] for c, _ in sorted(symbols.items(), key=lambda s: s[1])], np.int32
            ),
            "pairs": pairs[order].view(np.int32),
            "ranks": order.astype(np.int32),
            "merged": np.array([vocabulary[a + b] for a, b in merges], np.int32),
            "text_starts": np.cumsum([0, *sizes]).astype(np.int32),
            "text_bytes": np.frombuffer(
                b"".join(texts.get(i, b"") for i in range(len(sizes))), np.uint8
            ).astype(np.int32),
        }
        merge = Tables(tables)
        known = [*texts.values(), *(w.encode() for w in words)]
        flat, counts = merge.merge_words(known)
        found = np.split(flat, np.cumsum(counts)[:-1])
        chosen = {
            word: ids.tolist()
            for n, (word, ids) in enumerate(zip(known, found, strict=True))
            if len(ids) == 1 or n >= len(texts)
        }
        return tables | compile_words(chosen)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``words``, one after the other, and the number of ids of each.

        In each round every unfinished word merges its pair of lowest rank wherever it
        occurs; of overlapping occurrences the first, third and so on.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.bytes_to_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = self._ranks(ids, owner, np.arange(len(ids)))
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(first, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = lowest == NEVER
            if over.any():
                done_ids.append(ids[over])
                done_owner.append(owner[over])
                ids, owner, ranks, lowest = (x[~over] for x in (ids, owner, ranks, lowest))
                if not len(ids):
                    break
            joins = ranks == lowest
            at = np.flatnonzero(joins)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            if len(run) < len(at):
                odd = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2
                at = at[odd == 0]
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            at = place[at]
            near = np.concatenate([at, at[at > 0] - 1])
            ranks[near] = self._ranks(ids, owner, near)
        if not done_ids:
            return np.zeros(0, np.int32), lengths
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the symbols at ``at`` with their right neighbours."""
        if not len(at):
            return np.zeros(0, np.int32)
        after = np.minimum(at + 1, len(ids) - 1)
        pair = (ids[at].astype(np.uint32) << np.uint32(16)) | ids[after].astype(np.uint32)
        pairs = self.pairs.view(np.uint32)
        found = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        fits = (pairs[found] == pair) & (owner[after] == owner[at]) & (after > at)
        return np.where(fits, self.ranks[found], NEVER)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in the transducer, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root[0], np.int64)
        number = np.zeros(len(words), np.int64)
        number[lengths == 0] = -1
        live, depth = np.flatnonzero(lengths), 0
        while len(live):
            key = state[live] << 8 | text[begins[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[edge] == key
            number[live[~fits]] = -1
            live, edge = live[fits], edge[fits]
            number[live] += self.skips[edge]
            state[live] = self.targets[edge]
            depth += 1
            ended = lengths[live] == depth
            number[live[ended & (self.finals[state[live]] == 0)]] = -1
            live = live[~ended]
        return number

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``words``, one after the other, and the number of ids of each."""
        number = self.look_up(words)
        unseen = np.flatnonzero(number < 0)
        merged, counts = self.merge_words([words[i] for i in unseen.tolist()])
        sizes = self.starts[number + 1] - self.starts[number]
        sizes[unseen] = counts
        begins = self.starts[number].astype(np.int64)
        begins[unseen] = len(self.ids) + np.cumsum(counts) - counts
        return np.concatenate([self.ids, merged])[_spread(begins, sizes)], sizes


def _latin_words() -> re.Pattern:
    """``WORDS`` for texts below U+0250, with the characters of each class spelled out, which
    the standard library matches in half the time."""
    kinds = {kind: "" for kind in "LN"}
    for char in map(chr, range(0x250)):
        if (kind := unicodedata.category(char)[0]) in kinds:
            kinds[kind] += re.escape(char)
    letter, number, space = kinds["L"], kinds["N"], r"\t-\r \x85\xa0"
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


LATIN_WORDS, BEYOND_LATIN = _latin_words(), re.compile("[^\0-\u024f]")


def split_words(text: str) -> list[str]:
    return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)


class _Numbers(dict):
    """Numbers the words in the order they are met."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _chunks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``CHUNK``."""
    start = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= CHUNK or end == len(sizes):
            yield start, end
            start, total = end, 0


class Encoder:
    """Encodes texts and remembers the ids of the words it has met.

    ``special`` strings become their own ids wherever they stand in a text.
    """

    def __init__(self, tables: Tables, special: dict[str, int]) -> None:
        self.tables, self.special = tables, special
        self.cut = re.compile("(" + ("|".join(map(re.escape, special)) or r"\Z") + ")")
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        for token in self.special:
            self.numbers[token + "\0special"]
        self.flat = np.fromiter(self.special.values(), np.int32, len(self.special))
        self.sizes = np.ones(len(self.special), np.int64)

    def _words(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return split_words(text)
        words = []
        for part in self.cut.split(text):
            words += [part + "\0special"] if part in self.special else split_words(part)
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        if len(self.numbers) > KEPT_WORDS:
            self._forget()
        rows = []
        for text in texts:
            words = self._words(text)
            rows.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        new = list(islice(self.numbers, len(self.sizes), None))
        flat, sizes = self.tables.encode_words([w.encode("utf-8", "replace") for w in new])
        self.flat, self.sizes = np.append(self.flat, flat), np.append(self.sizes, sizes)
        starts = np.cumsum(self.sizes) - self.sizes
        return [self.flat[_spread(starts[row], self.sizes[row])] for row in rows]

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of a column of texts; none for null."""
        texts = [t or "" for t in column.to_pylist()]
        for start, end in _chunks([len(t) for t in texts]):
            yield from self.encode(texts[start:end])


def token_ids(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of a column of token ids; none for null."""
    for row in column:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)


def _id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    ids = np.concatenate([np.zeros(0, np.int32), *rows])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


def decode_ids(tables: Tables, ids: np.ndarray) -> str:
    """The text of a sequence of token ids; incomplete characters become U+FFFD."""
    starts = tables.text_starts[ids].astype(np.int64)
    at = _spread(starts, tables.text_starts[ids + 1] - starts)
    return tables.text_bytes[at].astype(np.uint8).tobytes().decode("utf-8", "replace")


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Codec:
    """A byte-level BPE tokenizer for DataFrames.

    ``path`` is a tokenizer file on the driver.  ``words`` are further words to compile,
    for example those a corpus repeats most; they change the speed, never the ids.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, words: Iterable[str] = ()):
        path = tokenizer_file(path)
        with open(path, encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.special = {t["content"]: t["id"] for t in added}
        tables = Tables.load(path, words)
        ends = np.cumsum([len(t) for t in tables.values()]).tolist()
        self.parts = dict(zip(tables, zip([0, *ends[:-1]], ends, strict=True), strict=True))
        run = workspace(spark, "bpe")
        self.file = f"lexicon-{run.run_id}"
        data = np.concatenate(list(tables.values())).astype("<i4").tobytes()
        spark.sparkContext.addFile(write_bytes(spark, run.path(self.file), data))

    def tables(self) -> Tables:
        """The tables, memory-mapped from this machine's copy of the file."""
        data = np.memmap(SparkFiles.get(self.file), "<i4", "r")
        return Tables({name: data[a:b] for name, (a, b) in self.parts.items()})

    def encoder(self) -> Encoder:
        """An encoder for use inside a task."""
        return Encoder(self.tables(), self.special)

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """Add column ``ids`` (array of int) with the token ids of column ``text``.

        A null text has no ids.  An input column named like ``ids`` is replaced.
        """

        def run(column: pa.Array, encoder: Encoder) -> pa.Array:
            return _id_lists(list(encoder.encode_column(column)))

        return self._mapped(docs, text, ids, ArrayType(IntegerType()), run)

    def decode(self, docs: DataFrame, ids: str = "ids", text: str = "text") -> DataFrame:
        """Add column ``text`` with the text of the token ids in column ``ids``.

        Null ids give an empty text; an id outside the vocabulary is an error.
        """

        def run(column: pa.Array, encoder: Encoder) -> pa.Array:
            return pa.array([decode_ids(encoder.tables, row) for row in token_ids(column)], pa.string())

        return self._mapped(docs, ids, text, StringType(), run)

    def _mapped(self, docs: DataFrame, source: str, target: str, kind, run) -> DataFrame:
        rows = docs.select(packed(docs).alias("row"))
        schema = StructType([rows.schema["row"], StructField("value", kind)])

        def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = self.encoder()
            for batch in batches:
                row = batch.column("row")
                yield pa.RecordBatch.from_arrays(
                    [row, run(row.field(source), encoder)], ["row", "value"]
                )

        return unpacked(
            rows.mapInArrow(over, schema), "row", docs.columns, **{target: F.col("value")}
        )


def tokenized_documents(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Per document of the folder: its number of tokens, and digests of its token ids and of
    the text they decode to."""
    return token_digests(read_table(spark, folder, "documents"), Codec(spark, tokenizer))


def _joined(ids: np.ndarray, names: np.ndarray) -> bytes:
    """Decimal ids joined by commas; ``names`` has every id with a comma behind it."""
    return names[ids].tobytes().translate(None, b"\0")[:-1]


def token_digests(docs: DataFrame, codec: Codec, keep_ids: bool = False) -> DataFrame:
    """``doc_id`` with the token count and the digests of ids and decoded text, and with
    ``keep_ids`` the ids themselves.

    Texts are encoded, decoded and digested in one pass, a few megabytes at a time, so memory
    does not depend on their length or number.  A null text counts as empty.
    """
    rows = docs.select("doc_id", "text")
    schema = StructType(
        [rows.schema["doc_id"], StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
         StructField("decoded_sha256", StringType())]
        + [StructField("ids", ArrayType(IntegerType()))] * keep_ids
    )

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.encoder()
        names = np.array([f"{i},".encode() for i in range(len(encoder.tables.text_starts))])
        for batch in text_slices(batches):
            counts, digests, decoded, kept = [], [], [], []
            for ids in encoder.encode_column(batch.column("text")):
                counts.append(len(ids))
                digests.append(sha(_joined(ids, names)).hexdigest())
                decoded.append(sha(decode_ids(encoder.tables, ids).encode()).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns + [_id_lists(kept)] * keep_ids, schema.names)

    return rows.mapInArrow(over, schema)
