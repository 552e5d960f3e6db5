"""Loading source files, as their publishers provide them, into the library's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.jobs.concurrent import run_concurrently
from tablewise.plans.files import CSV_TABLES, load_csv_table, load_text_files
from tablewise.session import job_folder
from tablewise.sources.csv import files_by_header
from tablewise.sources.sinks import Run, write_table, written_counts

TEXT_TABLES = ("match_lines", "note_lines")


def load_lines(spark: SparkSession, sources: str, out: str | None = None) -> DataFrame:
    """Load a folder of plain-text files and return the written line table."""
    run = Run(spark, out or job_folder(spark, "text_files_load", sources))
    table = write_table(load_text_files(spark, sources), run.path("lines"))
    run.commit()
    return table


def load_source_files(spark: SparkSession, sources: str, out: str | None = None) -> DataFrame:
    """Load a folder of source files into five tables; return ``table_name, n_rows``.

    ``sources`` has one folder for each table: CSV files in ``registrations``, ``purchases``
    and ``goal_scorers``, plain text in ``match_lines`` and ``note_lines``.  The headers of all
    CSV files are checked before any table is written.  The tables go to a new run folder
    below ``out`` and become current together, once all five are complete; a failed or
    stopped run leaves the earlier tables in place.
    """
    sources = sources.rstrip("/")
    for name, columns in CSV_TABLES.items():
        files_by_header(spark, f"{sources}/{name}", columns.values())
    run = Run(spark, out or job_folder(spark, "source_files_run", sources))
    loads = {name: load_csv_table for name in CSV_TABLES} | {
        name: lambda session, path, _: load_text_files(session, path) for name in TEXT_TABLES
    }
    paths = {name: run.path(name) for name in loads}
    run_concurrently(
        *[
            lambda name=name, load=load: write_table(load(spark, f"{sources}/{name}", name), paths[name])
            for name, load in loads.items()
        ]
    )
    run.commit()
    return written_counts(spark, paths, "table_name")
