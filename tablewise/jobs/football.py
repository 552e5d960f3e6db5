"""Match-result entry points over a folder holding ``match_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.jobs.concurrent import run_concurrently
from tablewise.plans import football as plan
from tablewise.plans import league
from tablewise.session import job_folder
from tablewise.sources.sinks import Run, write_table, written_counts
from tablewise.sources.tables import read_table, validate_schema


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_schema(read_table(spark, folder, "match_lines"), "match_lines")


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return plan.parse_matches(lines, plan.header_text(lines))


def _parsed_once(lines: DataFrame, header: str | None, run: Run) -> tuple[DataFrame, DataFrame]:
    """Matches and rejected lines, both read from one written table of parsed lines."""
    classified = plan.classify_lines(plan.drop_header_lines(lines, header))
    table = write_table(classified, run.path("work_classified_lines"))
    return plan.kept_matches(table), plan.rejected(table)


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return plan.drop_header_lines(_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return plan.reject_lines(lines, plan.header_text(lines))


def parsed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the lines, write the matches and the quarantine, return the written matches."""
    lines = _lines(spark, folder)
    header = plan.header_text(lines)
    run = Run(spark, job_folder(spark, "match_lines_parse", folder))
    parsed, rejected = _parsed_once(lines, header, run)
    write_table(rejected, run.path("rejected_lines"))
    matches = write_table(parsed, run.path("matches"))
    run.commit()
    return matches


def top_scoring_teams(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return plan.top_scoring_teams(_matches(spark, folder), k)


def tournament_year_stats(
    spark: SparkSession, folder: str, tournament: str = "FIFA World Cup"
) -> DataFrame:
    return plan.tournament_year_stats(_lines(spark, folder), tournament)


def team_year_goals(spark: SparkSession, folder: str) -> DataFrame:
    return plan.team_year_goals(_matches(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return plan.head_to_head(_matches(spark, folder))


def tournament_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return plan.tournament_leaders(_matches(spark, folder))


def year_team_rank(spark: SparkSession, folder: str) -> DataFrame:
    return plan.year_team_rank(plan.team_year_goals(_matches(spark, folder)))


def team_records(spark: SparkSession, folder: str) -> DataFrame:
    return plan.team_records(_matches(spark, folder))


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    return league.team_strength(_matches(spark, folder))


def longest_unbeaten(spark: SparkSession, folder: str) -> DataFrame:
    return league.longest_unbeaten(_matches(spark, folder))


def _goals(spark: SparkSession, folder: str) -> DataFrame:
    return validate_schema(read_table(spark, folder, "goal_scorers"), "goal_scorers")


def goal_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return plan.goal_scorers(_goals(spark, folder))


def tournament_top_scorers(
    spark: SparkSession, folder: str, tournament: str = "FIFA World Cup"
) -> DataFrame:
    return plan.tournament_top_scorers(_goals(spark, folder), _lines(spark, folder), tournament)


def score_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return plan.score_mismatches(_goals(spark, folder), _lines(spark, folder))


def goal_scorers_run(
    spark: SparkSession, folder: str, tournament: str = "FIFA World Cup"
) -> DataFrame:
    """The goal-scorer job: check the schema of the goals, then write three tables.

    Writes every scorer's totals, the tournament's top scorers per year, and the goals that
    belong to no known match, for someone to look into.  The three become current together
    once all are complete; returns ``output, n_rows``.
    """
    goals, lines = _goals(spark, folder), _lines(spark, folder)
    run = Run(spark, job_folder(spark, "goal_scorers_run", folder))
    outputs = {
        "scorer_goals": plan.goal_scorers(goals),
        "tournament_top_scorers": plan.tournament_top_scorers(goals, lines, tournament),
        "goals_without_match": plan.goals_without_match(goals, lines),
    }
    paths = {name: run.path(name) for name in outputs}
    run_concurrently(
        *[lambda df=df, path=paths[name]: write_table(df, path) for name, df in outputs.items()]
    )
    run.commit()
    return written_counts(spark, paths)


class BadHeader(ValueError):
    """The first line of the match-result input is not the expected header."""


def results_run(spark: SparkSession, folder: str) -> DataFrame:
    """The match-result job: check the header, then write four tables.

    Fails before writing anything if the first line (smallest ``line_id``) is not
    exactly the match header.  Writes the parsed matches, the quarantined lines,
    the top-10 scorers and the World Cup per-year table into a new run folder and
    commits the run, which makes it the current output; returns ``output, n_rows``
    for the four.  The top scorers are computed
    from the written matches; independent outputs are written by concurrent jobs.
    """
    lines = _lines(spark, folder)
    found = plan.header_text(lines)
    if found != plan.MATCH_HEADER:
        raise BadHeader(f"first line is {found!r}, expected {plan.MATCH_HEADER!r}")
    run = Run(spark, job_folder(spark, "football_results_run", folder))
    paths = {
        name: run.path(name)
        for name in (
            "matches_parsed",
            "lines_rejected",
            "top_scoring_teams",
            "world_cup_year_stats",
        )
    }

    def matches() -> None:
        kept, rejected = _parsed_once(lines, found, run)
        write_table(rejected, paths["lines_rejected"])
        parsed = write_table(kept, paths["matches_parsed"])
        write_table(plan.top_scoring_teams(parsed, 10), paths["top_scoring_teams"])

    def world_cup() -> None:
        write_table(
            plan.tournament_year_stats(lines, header=found), paths["world_cup_year_stats"]
        )

    run_concurrently(matches, world_cup)
    run.commit()
    return written_counts(spark, paths)
