"""Streaming word frequencies over note lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.strings import space_tokens
from tablewise.session import job_folder
from tablewise.sources.tables import FILES_PER_TRIGGER, stream_table
from tablewise.streaming.common import current_totals, publish_totals, run_until_caught_up


def stream_word_counts(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    state_store: str | None = "rocksdb",
) -> DataFrame:
    """Running token counts over streamed note lines; returns ``word, n``.

    Tokens are those of :func:`tablewise.functions.strings.space_tokens`.  Counts
    live in the checkpointed state store and each micro-batch writes all of them
    below ``<out>/word_counts``.  The vocabulary grows with the text (junk and
    rare tokens included), so the state lives in RocksDB by default rather than on
    the executors' heap.
    """
    out = out or job_folder(spark, "text_word_counts_stream", folder)
    lines = stream_table(spark, folder, "note_lines", max_files_per_trigger)
    counts = (
        lines.select(F.explode(space_tokens("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    path = f"{out}/word_counts"
    run_until_caught_up(
        publish_totals(counts, path, f"{out}/_checkpoints/words", "word_counts", state_store)
    )
    return current_totals(spark, path, "word STRING, n BIGINT")
