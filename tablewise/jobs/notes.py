"""Note-text entry points over a folder holding ``note_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.jobs.concurrent import run_concurrently
from tablewise.plans import notes as plan
from tablewise.session import job_folder
from tablewise.sources.sinks import Run, write_table, written_counts
from tablewise.sources.tables import read_table, validate_schema
from tablewise.sources.text import read_lines, write_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_schema(read_table(spark, folder, "note_lines"), "note_lines")


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    return plan.line_count(_lines(spark, folder))


def first_line(spark: SparkSession, folder: str) -> DataFrame:
    return plan.first_line(_lines(spark, folder))


def lines_containing(spark: SparkSession, folder: str, needle: str = "Java") -> DataFrame:
    return plan.lines_containing(_lines(spark, folder), needle)


def keyword_line_counts(
    spark: SparkSession, folder: str, needles: tuple[str, ...] = ("Java", "the")
) -> DataFrame:
    return plan.keyword_line_counts(_lines(spark, folder), needles)


def max_tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return plan.max_tokens_per_line(_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.word_counts(_lines(spark, folder))


def file_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    return plan.file_word_scores(_lines(spark, folder))


def word_lookup(spark: SparkSession, folder: str, word: str = "Java") -> DataFrame:
    return plan.word_lookup(_lines(spark, folder), word)


def words_with_count(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return plan.words_with_count(_lines(spark, folder), n)


def word_or_count(spark: SparkSession, folder: str, word: str = "Java", n: int = 2) -> DataFrame:
    return plan.word_or_count(_lines(spark, folder), word, n)


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return plan.top_words(_lines(spark, folder), k)


def text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines as a plain-text folder in line order, read them back as lines."""
    run = Run(spark, job_folder(spark, "note_lines_text", folder))
    write_lines(_lines(spark, folder), run.path("notes_text"), order_by="line_id")
    run.commit()
    return read_lines(spark, run.path("notes_text"))


def notes_run(spark: SparkSession, folder: str) -> DataFrame:
    """The note-text job: write nine result tables and return ``output, n_rows``.

    The lines are scanned three times: once for all whole-text figures (line count,
    keyword line counts, longest line), once for the word frequencies (the three word
    queries filter the written frequencies) and once for the lines holding the
    needle; the first line is a pushed-down lookup.  Independent parts run as
    concurrent jobs.
    """
    lines = _lines(spark, folder)
    run = Run(spark, job_folder(spark, "notes_text_run", folder))
    names = [
        "line_count",
        "first_line",
        "lines_containing",
        "keyword_line_counts",
        "max_tokens",
        "word_counts",
        *_WORD_FILTERS,
    ]
    paths = {name: run.path(name) for name in names}

    def figures() -> None:
        row = write_table(plan.line_figures(lines), run.path("work_line_figures"))
        write_table(row.select("n_lines"), paths["line_count"])
        write_table(row.select("max_tokens"), paths["max_tokens"])
        write_table(plan.keyword_counts_from_figures(row), paths["keyword_line_counts"])

    def words() -> None:
        counts = write_table(plan.word_counts(lines), paths["word_counts"])
        for name, keep in _WORD_FILTERS.items():
            write_table(counts.filter(keep()), paths[name])

    def first() -> None:
        write_table(plan.first_line(lines), paths["first_line"])

    def containing() -> None:
        write_table(plan.lines_containing(lines), paths["lines_containing"])

    run_concurrently(figures, words, first, containing)
    run.commit()
    return written_counts(spark, paths)


_WORD_FILTERS = {
    "word_lookup": lambda: F.col("word") == "Java",
    "words_with_count": lambda: F.col("n") == 3,
    "word_or_count": lambda: (F.col("word") == "Java") | (F.col("n") == 2),
}
