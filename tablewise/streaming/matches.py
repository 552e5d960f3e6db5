"""Streaming match-result ingestion and running goal totals.

The source is the ``match_lines`` table of a folder, read as a stream of Parquet
files.  The header is the line with the smallest ``line_id`` when a job first starts; every
copy of it is dropped from the stream.  Before a first line exists, no stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.lines import header_value
from tablewise.operators.ordering import top_k
from tablewise.operators.reshape import unpivot_pairs
from tablewise.plans.football import PARSED_COLUMNS, classify_lines
from tablewise.session import job_folder
from tablewise.sources.sinks import path_exists, write_bytes
from tablewise.sources.tables import FILES_PER_TRIGGER, SCHEMAS, stream_table, table_path
from tablewise.streaming.common import (
    append_files,
    current_totals,
    publish_totals,
    run_until_caught_up,
)

PARSED_SCHEMA = (
    "line_id BIGINT, date DATE, home_team STRING, away_team STRING, home_score INT, "
    "away_score INT, tournament STRING, city STRING, country STRING, neutral BOOLEAN"
)


def _header(spark: SparkSession, folder: str, out: str) -> str | None:
    """The header of the table's lines, or None before the first line exists.

    It is looked up at the first start and kept in ``<out>/header``, so every later start
    drops the same lines.
    """
    path = f"{out}/header"
    if path_exists(spark, path):
        return spark.read.text(path, wholetext=True).first()[0]
    table = table_path(folder, "match_lines")
    header = header_value(spark.read.schema(SCHEMAS["match_lines"]).parquet(table))
    if header is not None:
        write_bytes(spark, path, header.encode())
    return header


def _classified_stream(
    spark: SparkSession, folder: str, header: str, max_files_per_trigger: int
) -> DataFrame:
    lines = stream_table(spark, folder, "match_lines", max_files_per_trigger)
    return classify_lines(lines.filter(~F.col("value").eqNullSafe(F.lit(header))))


def ingest_matches(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream new match lines into a matches table and a quarantine table.

    Parsed lines are appended to ``<out>/matches`` and rejected ones, with their
    reason, to ``<out>/quarantine``, each through an exactly-once file sink with its
    own checkpoint; the two queries run side by side.  Runs until all files present
    are processed; calling it again later picks up only new files.  Returns the matches table as written so far.
    """
    out = out or job_folder(spark, "match_lines_stream_ingest", folder)
    header = _header(spark, folder, out)
    if header is None:
        return spark.createDataFrame([], PARSED_SCHEMA)
    classified = _classified_stream(spark, folder, header, max_files_per_trigger)
    kept = classified.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    rejected = classified.filter(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    queries = [
        append_files(stream, f"{out}/{name}", f"{out}/_checkpoints/{name}", f"ingest_{name}")
        for stream, name in ((kept, "matches"), (rejected, "quarantine"))
    ]
    run_until_caught_up(*queries)
    return spark.read.schema(PARSED_SCHEMA).parquet(f"{out}/matches")


def stream_top_scoring_teams(
    spark: SparkSession,
    folder: str,
    k: int = 10,
    out: str | None = None,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    state_store: str | None = None,
) -> DataFrame:
    """Running goal totals per team over streamed match lines; returns the top ``k``.

    Totals live in the query's checkpointed state store; after each micro-batch
    all totals are written below ``<out>/team_totals`` (see
    :func:`tablewise.streaming.common.publish_totals`).  Restarting resumes from the
    checkpoint without counting a line twice.
    """
    out = out or job_folder(spark, "football_top_scoring_teams_stream", folder)
    header = _header(spark, folder, out)
    if header is None:
        return spark.createDataFrame([], "team STRING, total_goals BIGINT")
    matches = _classified_stream(spark, folder, header, max_files_per_trigger).filter(
        F.col("reason").isNull()
    )
    totals = (
        unpivot_pairs(
            matches, [("home_team", "home_score"), ("away_team", "away_score")], ["team", "goals"]
        )
        .groupBy("team")
        .agg(F.sum("goals").cast("bigint").alias("total_goals"))
    )
    path = f"{out}/team_totals"
    run_until_caught_up(
        publish_totals(totals, path, f"{out}/_checkpoints/totals", "team_totals", state_store)
    )
    current = current_totals(spark, path, "team STRING, total_goals BIGINT")
    return top_k(current, [F.col("total_goals").desc(), F.col("team").asc()], k)
