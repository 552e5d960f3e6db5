"""What the whole history of matches says about teams: strength and unbeaten runs.

Input are the parsed matches of :func:`tablewise.plans.football.parse_matches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.reshape import unpivot_pairs
from tablewise.operators.running import running_sum
from tablewise.plans.football import _PARSED_CTE
from tablewise.session import shared_folder
from tablewise.sources.sinks import Run, write_table

# Steps of the strength computation that one Spark job takes.
STEPS = 4


def team_strength(matches: DataFrame, passed_on: float = 0.85, error: float = 1e-10) -> DataFrame:
    """Strength of every team by whom it beat; all strengths add up to 1.

    A team gives its strength to the teams that beat it, in proportion to their wins; a team
    never beaten gives it to all teams alike.  Each team's strength is ``passed_on`` times
    what it receives, plus an equal share of the rest.  Draws and matches of a team against
    itself count for nothing but the team's existence.

    What never-beaten teams give, and the rest, go to all teams alike.  So strengths are in
    proportion to the ``x`` that solves ``x = 1 + passed_on * (what x gives to the winners)``.
    That is iterated until the sum of all strengths' errors is below ``error``.  Wins are
    counted first, so a step handles one row per pair of teams, not per match.  Every few
    steps the result is written to the shared folder, from which the next ones start.
    """
    run = Run(matches.sparkSession, f"{shared_folder(matches.sparkSession)}/tablewise/work")
    apart = F.col("home_team") != F.col("away_team")
    met = write_table(
        matches.groupBy("home_team", "away_team").agg(
            F.count_if(apart & (F.col("home_score") > F.col("away_score"))).alias("home_wins"),
            F.count_if(apart & (F.col("home_score") < F.col("away_score"))).alias("away_wins"),
        ),
        run.path("met"),
    )
    wins = unpivot_pairs(
        met,
        [("home_team", "away_team", "home_wins"), ("away_team", "home_team", "away_wins")],
        ["winner", "loser", "n"],
    )
    wins = wins.filter("n > 0").groupBy("winner", "loser").agg(F.sum("n").alias("n"))
    losses = wins.groupBy("loser").agg(F.sum("n").alias("lost"))
    parts = wins.join(losses, "loser").select("loser", "winner", (F.col("n") / F.col("lost")).alias("part"))
    teams = unpivot_pairs(met, [("home_team",), ("away_team",)], ["team"]).distinct()
    # Every team also gives itself nothing, which keeps winless teams among the results.
    itself = teams.select(F.col("team").alias("loser"), F.col("team").alias("winner"), F.lit(0.0))
    given = write_table(parts.union(itself), run.path("given"))
    now = write_table(teams.withColumn("x", F.lit(1 / (1 - passed_on))), run.path("round-0"))
    number, scale = 0, 1.0
    while True:
        for step in range(STEPS):
            x = F.col("x") * (1.0 if step else scale)
            now = (
                given.join(now.select(F.col("team").alias("loser"), x.alias("x")), "loser")
                .groupBy(F.col("winner").alias("team"))
                .agg(
                    (1 + passed_on * F.sum(F.col("part") * F.col("x"))).alias("x"),
                    F.max(F.when(F.col("loser") == F.col("winner"), F.col("x"))).alias("old"),
                )
            )
        number += 1
        now = write_table(now, run.path(f"round-{number}"))
        run.drop(f"round-{number - 1}")
        n, total, old, change = now.agg(
            F.count("x"), F.sum("x"), F.sum("old"), F.sum(F.abs(F.col("x") - F.col("old")))
        ).first()
        # Each step shrinks the error at least by ``passed_on``.
        if not n or change * passed_on / (1 - passed_on) <= error * total:
            return now.select("team", (F.col("x") / F.lit(total)).alias("strength"))
        # Scaled so that the sum over all teams is what it must be in the end.
        scale = n / (old - (total - n))


def longest_unbeaten(matches: DataFrame) -> DataFrame:
    """Per team, its longest run of consecutive matches without a defeat: ``matches``,
    ``first_date`` and ``last_date``; the earliest of several.  Teams that lost every match
    have no row.

    Matches are taken by date, those of one day by ``line_id``; matches without a date or of
    a team against itself are left out.  The matches between two defeats share the number of
    defeats so far, which is a running total over ranges of matches, so no team's history is
    sorted in one task.
    """
    played = matches.filter(
        F.col("date").isNotNull() & (F.col("home_team") != F.col("away_team"))
    ).select(
        "date",
        "line_id",
        "home_team",
        "away_team",
        (F.col("home_score") < F.col("away_score")).cast("int").alias("home_lost"),
        (F.col("away_score") < F.col("home_score")).cast("int").alias("away_lost"),
    )
    appearances = unpivot_pairs(
        played,
        [("home_team", "home_lost"), ("away_team", "away_lost")],
        ["team", "lost"],
        keep=("date", "line_id"),
    )
    counted = running_sum(appearances, ["team"], ["date", "line_id"], "lost", "defeats")
    runs = counted.filter("lost = 0").groupBy("team", "defeats").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    best = F.min(F.struct((-F.col("matches")).alias("order"), "defeats", "matches", "first_date", "last_date"))
    return runs.groupBy("team").agg(best.alias("best")).select(
        "team", "best.matches", "best.first_date", "best.last_date"
    )


# --- DuckDB statement of the same result, over the raw table ``match_lines`` ---

LONGEST_UNBEATEN_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
apps AS (
  SELECT home_team AS team, date, line_id, home_score < away_score AS lost FROM parsed
  WHERE date IS NOT NULL AND home_team <> away_team
  UNION ALL
  SELECT away_team, date, line_id, away_score < home_score FROM parsed
  WHERE date IS NOT NULL AND home_team <> away_team
),
counted AS (
  SELECT *, count(*) FILTER (WHERE lost) OVER (PARTITION BY team ORDER BY date, line_id) AS defeats
  FROM apps
),
runs AS (
  SELECT team, defeats, count(*) AS matches, min(date) AS first_date, max(date) AS last_date
  FROM counted WHERE NOT lost GROUP BY team, defeats
)
SELECT team, matches, first_date, last_date FROM runs
QUALIFY row_number() OVER (PARTITION BY team ORDER BY matches DESC, defeats) = 1
"""
)
