"""From raw documents to tokens: the stages that prepare a training corpus, in order.

Each stage takes the documents that the one before it wrote.  All but the last return the
columns of ``documents``; the last returns token ids.  An empty table goes through all of them
and stays empty; null languages, sources and lengths stay null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.bpe import Codec, token_digests
from tablewise.llm.common import workspace
from tablewise.llm.decontamination import decontaminate
from tablewise.llm.language_id import fit, held_out, identify
from tablewise.llm.line_dedup import drop_repeated_lines
from tablewise.llm.simhash_dedup import drop_near_duplicates
from tablewise.sources.sinks import write_table
from tablewise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages.

    Null texts and texts without a letter have no language and go; repeated rows stay or go
    together.  If no document is labelled, there is nothing to learn from and all stay.
    """
    model = fit(docs.filter(~held_out("doc_id")))
    if not model.languages:
        return docs
    return identify(docs, model).filter(~F.col("rejected")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that another document holds; ``n_chars`` follows.

    The document with the smallest id keeps the line.  A null text counts as one empty line.
    """
    kept = drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, with
    all its rows if it is repeated.  Texts without words are alike."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no more than traces of benchmark items, without those
    passages; ``n_chars`` follows.  Null texts and texts without words stay unchanged."""
    kept = decontaminate(docs, read_table(spark, folder, "benchmark"), cut=True)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the text they decode to; a
    null text has none."""
    return token_digests(docs, Codec(spark), keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and read again."""
    docs, space = read_table(spark, folder, "documents"), workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), space.path(f"stage-{number}"))
    return docs
