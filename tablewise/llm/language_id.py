"""Recognising the language of texts from averaged subword embeddings.

A text is the average of the embeddings of its hashed letter sequences, followed by a
linear softmax.  Since both layers are linear, a trained model is one score per hashed
sequence and language, which makes prediction a sum over the text.  A held-back part of
the training rows calibrates the scores, so that a text is rejected when its language is
more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablewise.llm.common import packed, unpacked
from tablewise.sources.sinks import stored
from tablewise.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BITS, LONGEST, WIDTH = 15, 4, 16
SLICE = 1 << 16
# A-Z lower-cased; other ASCII characters than letters become spaces.
_CLEAN = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def slices(text: str) -> Iterator[bytes]:
    """The text as UTF-8 with only letters and spaces, in pieces of whole words.

    A piece has about ``SLICE`` bytes, so that what is made of it stays small for any text;
    only a longer word, if it is one, is cut.
    """
    data, start = text.encode("utf-8", "replace").translate(_CLEAN), 0
    while start < len(data):
        end = start + SLICE
        if end < len(data):
            end = data.rfind(b" ", start + 1, end) + 1 or end
        yield data[start:end]
        start = end


def subwords(piece: bytes) -> np.ndarray:
    """Hashes below ``2**BITS`` of all sequences of 1 to ``LONGEST`` bytes of the words."""
    words = piece.split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    found, mixed = [], np.zeros(len(data) + 1, np.uint32)
    for size in range(1, LONGEST + 1):
        if len(data) < size:
            break
        mixed = (mixed[: len(data) - size + 1] + data[size - 1 :] + 1) * np.uint32(0x9E3779B1)
        found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    """``scores[hash, language]``, the languages, and the calibrating temperature."""

    scores: np.ndarray
    languages: list[str]
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total, size = np.zeros(self.scores.shape[1]), 0
        for piece in slices(text):
            found = subwords(piece)
            total += self.scores[found].sum(axis=0, dtype=np.float64)
            size += len(found)
        return total / size

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        share = softmax(self.logits(text) / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of a text, and the share of each."""
    counts = sum(np.bincount(subwords(piece), minlength=1 << BITS) for piece in slices(text))
    ids = np.flatnonzero(counts)
    return ids, (counts[ids] / counts.sum()).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, str]], epochs: int = 8, rate: float = 20.0) -> LanguageModel:
    """Fit a model to ``(text, language)`` rows by stochastic gradient descent.

    Every fifth row is held back to fit the temperature.  Texts without a letter teach
    nothing.
    """
    rows = [r for r in rows if LETTER.search(r[0])]
    languages = sorted({language for _, language in rows})
    if not languages:
        return LanguageModel(np.zeros((1 << BITS, 1), np.float32), [])
    rng = np.random.default_rng(0)
    shares = [_shares(text) for text, _ in rows]
    labels = np.array([languages.index(language) for _, language in rows])
    embeddings = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    learn = np.array([i for i in range(len(rows)) if i % 5 or len(rows) < 5])
    for step in range(epochs * len(learn)):
        if step % len(learn) == 0:
            rng.shuffle(learn)
        ids, share = shares[learn[step % len(learn)]]
        own = embeddings[ids]
        hidden = share @ own
        error = softmax(hidden @ output)
        error[labels[learn[step % len(learn)]]] -= 1
        pace = rate * (1 - step / (epochs * len(learn)))
        change = output @ error
        output -= pace * 0.01 * np.outer(hidden, error)
        embeddings[ids] = own - pace * np.outer(share, change)
    model = LanguageModel((embeddings @ output).astype(np.float32), languages)
    held = [i for i in range(len(rows)) if i % 5 == 0]
    logits = np.array([shares[i][1] @ model.scores[shares[i][0]] for i in held], np.float64)
    losses = {
        t: -np.log(softmax(logits / t)[np.arange(len(held)), labels[held]] + 1e-12).mean()
        for t in np.geomspace(0.02, 10, 60)
    }
    model.temperature = float(min(losses, key=losses.get))
    return model


def fit(docs: DataFrame, max_rows: int = 6000) -> LanguageModel:
    """Train on the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    The model learns from a random sample of about ``max_rows`` of them, chosen by a hash of
    ``doc_id``; that bounds what the driver receives.  Every language gets an equal part of the
    sample, or all its rows if it has fewer, so that rare ones are learned in a table of any
    size.
    """
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    found = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    each = F.lit(max_rows) / F.greatest(F.count(F.lit(1)).over(Window.partitionBy()), F.lit(1))
    # Written first, so that Spark knows how small it is and leaves the texts in place.
    shares = stored(found.select("lang", (each / F.col("n")).alias("share")), "shares")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000_000)) / 1e9
    chosen = labelled.select("text", "lang", draw.alias("draw")).join(shares, "lang").filter("draw < share")
    return train(sorted(tuple(r) for r in chosen.select("text", "lang").collect()))


def identify(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """Add to every document ``lang_pred``, its ``score`` and whether it is ``rejected``.

    ``score`` is the calibrated probability of the language; below ``min_score`` the text is
    rejected.  A text that is null or has no letter is ``und`` with score 0 and rejected.
    Only the text is looked at.  Input columns of the added names are replaced.
    """
    rows = docs.select(packed(docs).alias("row"))
    schema = StructType(
        [rows.schema["row"], StructField("lang", StringType()), StructField("score", DoubleType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            found = [shared.value.predict(text.as_py()) for text in row.field("text")]
            yield pa.RecordBatch.from_arrays(
                [row, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                ["row", "lang", "score"],
            )

    return unpacked(
        rows.mapInArrow(predict, schema),
        "row",
        docs.columns,
        lang_pred=F.col("lang"),
        score=F.col("score"),
        rejected=(F.col("lang") == UNKNOWN) | (F.col("score") < min_score),
    )


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: the language its text is in, as learned from the labelled
    documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.filter(~held_out("doc_id")))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected"
    )
