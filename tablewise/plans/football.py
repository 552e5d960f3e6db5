"""Match results: header removal, parsing and quarantine of raw result lines, and the
goal tables built on the parsed matches.

Input is ``match_lines`` (``line_id, source, line_no, value``): raw lines of CSV files
whose first line is the header.  Lines are parsed by field position, splitting at
every comma, except for the per-year tournament table, which reads the lines as
proper CSV (quoted fields honoured).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.strings import (
    comma_fields,
    csv_fields,
    iso_date,
    strict_int,
    strip_control,
)
from tablewise.operators.groups import keep_group_max
from tablewise.operators.lines import drop_header, first_value, header_value
from tablewise.operators.ordering import top_k
from tablewise.operators.reshape import unpivot_pairs

# The header line every match-result file starts with.
MATCH_HEADER = "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral"

# Field names of a match-result line, in file order.
MATCH_FIELDS = [
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
]

PARSED_COLUMNS = [
    "line_id",
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
]


def header_line(match_lines: DataFrame) -> DataFrame:
    """One row, ``value``: the line with the smallest ``line_id`` (the header)."""
    return first_value(match_lines, "line_id")


def header_text(match_lines: DataFrame) -> str | None:
    """The text of the line with the smallest ``line_id``, or None without lines."""
    return header_value(match_lines, "line_id")


def drop_header_lines(match_lines: DataFrame, header: str | None = None) -> DataFrame:
    """All lines except copies of the header, columns unchanged.

    ``header`` is the first line's text when the caller already looked it up.
    """
    return drop_header(match_lines, "line_id", header=header).select(
        "line_id", "source", "line_no", "value"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse header-free lines by position and attach ``reason`` (null when kept).

    ``reason`` is ``short`` for fewer than five fields and ``bad_score`` when field 3
    or 4 is not a strict 32-bit integer.  The parsed columns are those of
    :func:`parse_matches`.  Each line is split once: the split array comes out of a
    one-element generator, which a filter on ``reason`` cannot be pushed below, so
    the fields and the filter read the array instead of splitting the line again.
    """
    split = lines.select(
        "line_id", "value", F.inline(F.array(F.struct(comma_fields("value").alias("_parts"))))
    )

    def field(i: int) -> Column:
        return strip_control(F.get(F.col("_parts"), i))

    home_score = strict_int(F.get(F.col("_parts"), 3))
    away_score = strict_int(F.get(F.col("_parts"), 4))
    neutral = field(8)
    return split.select(
        "line_id",
        "value",
        iso_date(field(0)).alias("date"),
        field(1).alias("home_team"),
        field(2).alias("away_team"),
        home_score.alias("home_score"),
        away_score.alias("away_score"),
        field(5).alias("tournament"),
        field(6).alias("city"),
        field(7).alias("country"),
        F.when(neutral == "TRUE", F.lit(True))
        .when(neutral == "FALSE", F.lit(False))
        .alias("neutral"),
        F.when(F.size("_parts") < 5, F.lit("short"))
        .when(home_score.isNull() | away_score.isNull(), F.lit("bad_score"))
        .alias("reason"),
    )


def kept_matches(classified: DataFrame) -> DataFrame:
    """The matches among the lines of :func:`classify_lines`."""
    return classified.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """The lines of :func:`classify_lines` that are no match, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def parse_matches(match_lines: DataFrame, header: str | None = None) -> DataFrame:
    """Typed matches: one row per non-header line with two valid scores.

    Fields are split at every comma (quotes mean nothing, trailing empty fields
    dropped) and stripped of characters up to U+0020; team names keep their case
    and may be empty.  ``date`` is null unless field 0 is ``yyyy-MM-dd``;
    ``neutral`` is true for ``TRUE``, false for ``FALSE``, else null.
    """
    return kept_matches(classify_lines(drop_header_lines(match_lines, header)))


def reject_lines(match_lines: DataFrame, header: str | None = None) -> DataFrame:
    """Quarantine: every non-header line that parsing drops, with its ``reason``."""
    return rejected(classify_lines(drop_header_lines(match_lines, header)))


def _team_goals(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per appearance: ``team``, ``goals`` (scored) and the ``keep`` columns."""
    return unpivot_pairs(
        matches,
        [("home_team", "home_score"), ("away_team", "away_score")],
        ["team", "goals"],
        keep=keep,
    )


def top_scoring_teams(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` teams with most goals, home and away together; ties by team name."""
    totals = (
        _team_goals(matches)
        .groupBy("team")
        .agg(F.sum("goals").cast("bigint").alias("total_goals"))
    )
    return top_k(totals, [F.col("total_goals").desc(), F.col("team").asc()], k)


def tournament_year_stats(
    match_lines: DataFrame, tournament: str = "FIFA World Cup", header: str | None = None
) -> DataFrame:
    """Per calendar year of one tournament: matches, goals and mean goals per match.

    Lines are read as CSV (quoted fields honoured, missing fields null); the
    tournament must match exactly.  ``matches`` counts every row; ``total_goals``
    and the mean only use rows whose two scores are integers, so the mean is not
    ``total_goals / matches``.  Highest mean first, nulls last, then by year.
    """
    rec = csv_fields("value", MATCH_FIELDS)
    lines = drop_header_lines(match_lines, header)
    if '"' not in tournament:
        # A field equal to the tournament appears verbatim in its line, so only
        # lines containing it are worth parsing as CSV.
        lines = lines.filter(F.col("value").contains(tournament))
    rows = lines.select(rec.alias("r"))
    home, away = (strict_int(f"r.{side}_score", strip="spaces").cast("bigint") for side in ("home", "away"))
    goals = home + away
    return (
        rows.filter(F.col("r.tournament") == tournament)
        .groupBy(F.year(iso_date("r.date")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum(goals).cast("bigint").alias("total_goals"),
            F.avg(goals).alias("avg_goals_per_match"),
        )
        .orderBy(F.col("avg_goals_per_match").desc_nulls_last(), F.col("year").asc_nulls_first())
    )


def goal_scorers(goals: DataFrame) -> DataFrame:
    """Per scorer: goals, penalties among them, and own goals.

    A goal whose ``own_goal`` is null counts as a goal.  Scorers are told apart by their
    exact text; goals without a scorer form a group of their own.
    """
    own = F.coalesce("own_goal", F.lit(False))
    return goals.groupBy("scorer").agg(
        F.count_if(~own).alias("goals"),
        F.count_if(~own & F.coalesce("penalty", F.lit(False))).alias("penalties"),
        F.count_if(own).alias("own_goals"),
    )


def _match_keys(match_lines: DataFrame, tournament: str | None = None) -> DataFrame:
    """Date and teams of the match lines, read as CSV, of one tournament or of all."""
    record = match_lines.select(csv_fields("value", MATCH_FIELDS).alias("r"))
    if tournament is not None:
        record = record.filter(F.col("r.tournament") == tournament)
    return record.select(
        iso_date("r.date").alias("_date"),
        strip_control("r.home_team").alias("_home"),
        strip_control("r.away_team").alias("_away"),
    )


def _of_matches(goals: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """The goals that belong to one of ``matches`` (``how`` left_semi) or to none (left_anti):
    the dates are equal, and the teams, but for white space around them."""
    return goals.join(
        matches,
        (F.col("date") == F.col("_date"))
        & (strip_control("home_team") == F.col("_home"))
        & (strip_control("away_team") == F.col("_away")),
        how,
    )


def tournament_top_scorers(
    goals: DataFrame, match_lines: DataFrame, tournament: str = "FIFA World Cup"
) -> DataFrame:
    """Per year of one tournament, the player or players with most goals in it; ties kept.

    A goal belongs to the tournament if a match line of it has the same date and teams,
    however many lines do.  Own goals and goals without a scorer don't count.
    """
    counted = goals.filter(~F.coalesce("own_goal", F.lit(False)) & F.col("scorer").isNotNull())
    in_matches = _of_matches(counted, _match_keys(match_lines, tournament), "left_semi")
    totals = in_matches.groupBy(F.year("date").alias("year"), "scorer").agg(
        F.count(F.lit(1)).alias("goals")
    )
    return keep_group_max(totals, ["year"], "goals")


def goals_without_match(goals: DataFrame, match_lines: DataFrame) -> DataFrame:
    """The goals that belong to no match line of any tournament, unchanged."""
    return _of_matches(goals, _match_keys(match_lines), "left_anti")


def score_mismatches(goals: DataFrame, match_lines: DataFrame) -> DataFrame:
    """Matches with listed goals that don't add up to the final score.

    A match is a distinct date, pair of teams and score of the lines, read as CSV, whose two
    scores are integers.  ``home_listed`` and ``away_listed`` count the goal rows of that date
    and those teams by the team they are credited to: own goals, goals without a scorer and
    repeated rows too.  Matches without any goal row are left out.
    """
    teams = [strip_control(c) for c in ("home_team", "away_team")]
    listed = goals.groupBy("date", *[t.alias(c) for t, c in zip(teams, ("_home", "_away"), strict=True)]).agg(
        *[
            F.count_if(strip_control("team") == t).alias(c)
            for t, c in zip(teams, ("home_listed", "away_listed"), strict=True)
        ]
    )
    record = match_lines.select(csv_fields("value", MATCH_FIELDS).alias("r"))
    matches = record.select(
        iso_date("r.date").alias("date"),
        strip_control("r.home_team").alias("home_team"),
        strip_control("r.away_team").alias("away_team"),
        *[strict_int(f"r.{c}", strip="spaces").alias(c) for c in ("home_score", "away_score")],
    ).dropna()
    same = (F.col("home_team") == F.col("_home")) & (F.col("away_team") == F.col("_away"))
    differs = (F.col("home_listed") != F.col("home_score")) | (F.col("away_listed") != F.col("away_score"))
    columns = matches.columns
    return (
        matches.distinct()
        .join(listed.withColumnRenamed("date", "_date"), (F.col("date") == F.col("_date")) & same)
        .filter(differs)
        .select(*columns, "home_listed", "away_listed")
    )


def team_year_goals(matches: DataFrame) -> DataFrame:
    """Per team and calendar year: appearances, goals scored and goals conceded."""
    apps = unpivot_pairs(
        matches.withColumn("year", F.year("date")),
        [
            ("home_team", "home_score", "away_score"),
            ("away_team", "away_score", "home_score"),
        ],
        ["team", "goals_for", "goals_against"],
        keep=("year",),
    )
    return apps.groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    ).select("team", "year", "matches", "goals_for", "goals_against")


def team_records(matches: DataFrame) -> DataFrame:
    """Per team: matches, wins, draws, losses, goals for and against, and points.

    A win earns 3 points and a draw 1.  A match of a team against itself counts as
    two appearances, like in :func:`team_year_goals`.
    """
    apps = unpivot_pairs(
        matches,
        [("home_team", "home_score", "away_score"), ("away_team", "away_score", "home_score")],
        ["team", "gf", "ga"],
    )
    return apps.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
        (F.count_if(F.col("gf") > F.col("ga")) * 3 + F.count_if(F.col("gf") == F.col("ga")))
        .cast("bigint")
        .alias("points"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that met (team_a < team_b by code point).

    Matches of a team against itself are ignored.
    """
    a = F.least("home_team", "away_team")
    home_is_a = F.col("home_team") == a
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = matches.filter(F.col("home_team") != F.col("away_team")).select(
        a.alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_goals.alias("ga"),
        b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("wins_a"),
        F.count_if(F.col("gb") > F.col("ga")).alias("wins_b"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("goals_a"),
        F.sum("gb").cast("bigint").alias("goals_b"),
    )


def tournament_leaders(matches: DataFrame) -> DataFrame:
    """Per tournament, the team or teams with the most goals in it; ties kept."""
    totals = (
        _team_goals(matches, keep=("tournament",))
        .groupBy("tournament", "team")
        .agg(F.sum("goals").cast("bigint").alias("total_goals"))
    )
    return keep_group_max(totals, ["tournament"], "total_goals")


def year_team_rank(team_year: DataFrame) -> DataFrame:
    """Rank of each team within its year by goals scored; ties share a rank.

    Input is one row per (team, year), already aggregated, so each year's window
    holds at most one row per team.
    """
    w = Window.partitionBy("year").orderBy(F.col("goals_for").desc())
    return team_year.select(
        "year", "team", "goals_for", F.rank().over(w).cast("int").alias("goals_rank")
    )


# --- DuckDB statements of the same results, over the raw table ``match_lines`` ---

_PARSED_CTE = r"""
hdr AS (SELECT value AS h FROM match_lines ORDER BY line_id LIMIT 1),
body AS (SELECT line_id, value FROM match_lines WHERE value <> (SELECT h FROM hdr)),
split AS (
  SELECT line_id, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS p
  FROM body
),
f AS (
  SELECT line_id, value, len(p) AS nf,
         [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') for x in p] AS s
  FROM split
),
typed AS (
  SELECT line_id, value, nf,
    CASE WHEN regexp_full_match(s[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s[1] AS DATE) END AS date,
    s[2] AS home_team, s[3] AS away_team,
    CASE WHEN regexp_full_match(s[4], '[+-]?[0-9]+') THEN TRY_CAST(s[4] AS INTEGER) END AS home_score,
    CASE WHEN regexp_full_match(s[5], '[+-]?[0-9]+') THEN TRY_CAST(s[5] AS INTEGER) END AS away_score,
    s[6] AS tournament, s[7] AS city, s[8] AS country,
    CASE s[9] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS neutral
  FROM f
),
parsed AS (
  SELECT line_id, date, home_team, away_team, home_score, away_score,
         tournament, city, country, neutral
  FROM typed WHERE nf >= 5 AND home_score IS NOT NULL AND away_score IS NOT NULL
),
appearances AS (
  SELECT home_team AS team, home_score AS goals, tournament FROM parsed
  UNION ALL
  SELECT away_team, away_score, tournament FROM parsed
)
"""

DROP_HEADER_SQL = """
SELECT line_id, source, line_no, value FROM match_lines
WHERE value <> (SELECT value FROM match_lines ORDER BY line_id LIMIT 1)
"""

PARSE_SQL = "WITH " + _PARSED_CTE + "SELECT * FROM parsed"

REJECTS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """
SELECT line_id, value,
       CASE WHEN nf < 5 THEN 'short' ELSE 'bad_score' END AS reason
FROM typed WHERE nf < 5 OR home_score IS NULL OR away_score IS NULL
"""
)

TOP_SCORING_TEAMS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """
SELECT team, CAST(sum(goals) AS BIGINT) AS total_goals FROM appearances
GROUP BY team ORDER BY total_goals DESC, team ASC LIMIT 10
"""
)

TOURNAMENT_YEAR_STATS_SQL = r"""
WITH hdr AS (SELECT value AS h FROM match_lines ORDER BY line_id LIMIT 1),
body AS (SELECT value FROM match_lines WHERE value <> (SELECT h FROM hdr)),
fields AS (
  SELECT [CASE WHEN starts_with(x, '"') THEN x[2:-2] ELSE x END
          for x in regexp_extract_all(value || ',', '("[^"]*"|[^,"]*),', 1)] AS r
  FROM body
),
rows AS (
  SELECT r[1] AS date, r[4] AS hs, r[5] AS aws, r[6] AS tournament FROM fields
),
scored AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(date AS DATE) END) AS INTEGER) AS year,
    CASE WHEN regexp_full_match(trim(hs, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(hs, ' ') AS INTEGER) END
  + CASE WHEN regexp_full_match(trim(aws, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(aws, ' ') AS INTEGER) END AS goals
  FROM rows WHERE tournament = 'FIFA World Cup'
)
SELECT year, count(*) AS matches, CAST(sum(goals) AS BIGINT) AS total_goals,
       avg(goals) AS avg_goals_per_match
FROM scored GROUP BY year
ORDER BY avg_goals_per_match DESC NULLS LAST, year ASC NULLS FIRST
"""

TEAM_YEAR_GOALS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
apps AS (
  SELECT home_team AS team, CAST(year(date) AS INTEGER) AS year, home_score AS gf, away_score AS ga FROM parsed
  UNION ALL
  SELECT away_team, CAST(year(date) AS INTEGER), away_score, home_score FROM parsed
)
SELECT team, year, count(*) AS matches, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(ga) AS BIGINT) AS goals_against
FROM apps GROUP BY team, year
"""
)

TEAM_RECORDS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
apps AS (
  SELECT home_team AS team, home_score AS gf, away_score AS ga FROM parsed
  UNION ALL
  SELECT away_team, away_score, home_score FROM parsed
)
SELECT team, count(*) AS matches, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
FROM apps GROUP BY team
"""
)

HEAD_TO_HEAD_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
pairs AS (
  SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
         CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga,
         CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb
  FROM parsed WHERE home_team <> away_team
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE ga > gb) AS wins_a, count(*) FILTER (WHERE gb > ga) AS wins_b,
       count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b
FROM pairs GROUP BY team_a, team_b
"""
)

TOURNAMENT_LEADERS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
totals AS (
  SELECT tournament, team, CAST(sum(goals) AS BIGINT) AS total_goals
  FROM appearances GROUP BY tournament, team
),
best AS (
  SELECT tournament, max(total_goals) AS m FROM totals GROUP BY tournament
)
SELECT t.tournament, t.team, t.total_goals
FROM totals t JOIN best b ON t.tournament IS NOT DISTINCT FROM b.tournament AND t.total_goals = b.m
"""
)

YEAR_TEAM_RANK_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
apps AS (
  SELECT home_team AS team, CAST(year(date) AS INTEGER) AS year, home_score AS gf FROM parsed
  UNION ALL
  SELECT away_team, CAST(year(date) AS INTEGER), away_score FROM parsed
),
g AS (SELECT team, year, CAST(sum(gf) AS BIGINT) AS goals_for FROM apps GROUP BY team, year)
SELECT year, team, goals_for,
       CAST(rank() OVER (PARTITION BY year ORDER BY goals_for DESC) AS INTEGER) AS goals_rank
FROM g
"""
)

RESULTS_RUN_SQL = (
    "WITH "
    + _PARSED_CTE
    + """,
fifa AS (
  SELECT DISTINCT CAST(year(CASE WHEN regexp_full_match(r[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN TRY_CAST(r[1] AS DATE) END) AS INTEGER) AS year
  FROM (SELECT [CASE WHEN starts_with(x, '"') THEN x[2:-2] ELSE x END
                for x in regexp_extract_all(value || ',', '("[^"]*"|[^,"]*),', 1)] AS r FROM body)
  WHERE r[6] = 'FIFA World Cup'
)
SELECT * FROM (VALUES
  ('matches_parsed', (SELECT count(*) FROM parsed)),
  ('lines_rejected', (SELECT count(*) FROM typed WHERE nf < 5 OR home_score IS NULL OR away_score IS NULL)),
  ('top_scoring_teams', (SELECT least(10, count(DISTINCT team)) FROM appearances)),
  ('world_cup_year_stats', (SELECT count(*) FROM fifa))
) AS t(output, n_rows)
"""
)

GOAL_SCORERS_RUN_SQL = r"""
WITH fields AS (
  SELECT [CASE WHEN starts_with(x, '"') THEN x[2:-2] ELSE x END
          for x in regexp_extract_all(value || ',', '("[^"]*"|[^,"]*),', 1)] AS r
  FROM match_lines
),
matches AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(r[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(r[1] AS DATE) END AS date,
    regexp_replace(r[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS home,
    regexp_replace(r[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS away, r[6] AS tournament
  FROM fields
),
goals AS (
  SELECT *, regexp_replace(home_team, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS home,
    regexp_replace(away_team, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS away
  FROM goal_scorers
),
totals AS (
  SELECT year(date) AS year, scorer, count(*) AS n
  FROM goals SEMI JOIN (SELECT * FROM matches WHERE tournament = 'FIFA World Cup') USING (date, home, away)
  WHERE own_goal IS NOT TRUE AND scorer IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (VALUES
  ('scorer_goals', (SELECT count(*) FROM (SELECT DISTINCT scorer FROM goal_scorers))),
  ('tournament_top_scorers', (SELECT count(*) FROM
     (SELECT rank() OVER (PARTITION BY year ORDER BY n DESC) AS place FROM totals) WHERE place = 1)),
  ('goals_without_match', (SELECT count(*) FROM goals ANTI JOIN matches USING (date, home, away)))
) AS t(output, n_rows)
"""

SCORE_MISMATCHES_SQL = r"""
WITH fields AS (
  SELECT [CASE WHEN starts_with(x, '"') THEN x[2:-2] ELSE x END
          for x in regexp_extract_all(value || ',', '("[^"]*"|[^,]*),', 1)] AS r
  FROM match_lines
),
matches AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(r[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(r[1] AS DATE) END AS date,
    regexp_replace(r[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS home_team,
    regexp_replace(r[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS away_team,
    CASE WHEN regexp_full_match(trim(r[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[4]) AS INTEGER) END AS home_score,
    CASE WHEN regexp_full_match(trim(r[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(r[5]) AS INTEGER) END AS away_score
  FROM fields
),
goals AS (
  SELECT date, regexp_replace(home_team, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS home_team,
    regexp_replace(away_team, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS away_team,
    regexp_replace(team, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team
  FROM goal_scorers
)
SELECT date, home_team, away_team, home_score, away_score,
       count(*) FILTER (WHERE team = home_team) AS home_listed,
       count(*) FILTER (WHERE team = away_team) AS away_listed
FROM matches JOIN goals USING (date, home_team, away_team)
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY ALL HAVING home_listed <> home_score OR away_listed <> away_score
"""
