"""Command-line runner: ``python -m tablewise JOB FOLDER [options]``.

Meant for ``spark-submit``: the session comes from the submitting environment
(``SparkSession.builder.getOrCreate()``), so cluster settings apply unchanged.  The
job's result is shown, or written as Parquet to a new folder with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablewise.jobs import enrolment, files, football, notes, retail, staff, vehicles
from tablewise.streaming import matches as match_streams
from tablewise.streaming import words as word_streams

JOBS = {
    "football-results": football.results_run,
    "football-parse": football.parsed_matches,
    "football-top-scorers": football.top_scoring_teams,
    "football-world-cup-years": football.tournament_year_stats,
    "football-team-records": football.team_records,
    "football-head-to-head": football.head_to_head,
    "football-team-strength": football.team_strength,
    "football-longest-unbeaten": football.longest_unbeaten,
    "football-goal-scorers": football.goal_scorers_run,
    "football-score-mismatches": football.score_mismatches,
    "football-ingest-stream": match_streams.ingest_matches,
    "football-top-scorers-stream": match_streams.stream_top_scoring_teams,
    "registrations": vehicles.registrations_run,
    "registrations-dedupe": vehicles.deduplicated,
    "registrations-clean": vehicles.cleaned,
    "registrations-within-reach": vehicles.within_reach,
    "purchases": retail.purchases_run,
    "purchases-spend-rank": retail.user_spend_rank,
    "purchases-bought-together": retail.bought_together,
    "purchases-suggestions": retail.buyer_suggestions,
    "purchases-subtotals": retail.spend_subtotals,
    "purchases-forecast": retail.purchase_forecast,
    "load-source-files": files.load_source_files,
    "notes": notes.notes_run,
    "notes-word-counts": notes.word_counts,
    "notes-word-scores": notes.file_word_scores,
    "notes-word-counts-stream": word_streams.stream_word_counts,
    "staff-analytics": staff.salary_analytics,
    "enrolment": enrolment.enrolment_run,
    "enrolment-courses": enrolment.course_counts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tablewise {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
