"""Team strengths, unbeaten runs, common pairs and spending forecasts, against plain Python."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.jobs import retail
from tablewise.operators import running_sum
from tablewise.plans import baskets, football, league, notes
from tablewise.sources.tables import SCHEMAS, read_table

MATCHES = "line_id BIGINT, date DATE, home_team STRING, away_team STRING, home_score INT, away_score INT"


def solved_strengths(matches: list[tuple[str, str, int, int]]) -> dict[str, float]:
    """The strengths as the solution of their linear equations."""
    teams = sorted({t for m in matches for t in m[:2]})
    at, n = {t: i for i, t in enumerate(teams)}, len(teams)
    wins = np.zeros((n, n))  # winner, loser
    for home, away, h, a in matches:
        if home != away and h != a:
            wins[(at[home], at[away]) if h > a else (at[away], at[home])] += 1
    lost = wins.sum(0)
    gives = np.where(lost > 0, wins / np.where(lost, lost, 1), 1 / n)
    return dict(zip(teams, np.linalg.solve(np.eye(n) - 0.85 * gives, np.full(n, 0.15 / n)), strict=True))


def test_strengths_solve_their_equations(spark, data_dir):
    odd = [("A", "B", 1, 0), ("B", "C", 2, 1), ("C", "A", 1, 0), ("D", "D", 3, 1), ("", "A", 2, 2), ("E", "A", 9, 0)]
    lines = football.parse_matches(read_table(spark, f"{data_dir}/sf0.001", "match_lines"))
    real = [tuple(r) for r in lines.select("home_team", "away_team", "home_score", "away_score").collect()]
    for rows, error in ((odd, 1e-6), (odd[3:5], 1e-6), (real, 1e-10)):
        df = spark.createDataFrame([(i, None, *m) for i, m in enumerate(rows)], MATCHES)
        got = {r.team: r.strength for r in league.team_strength(df, error=error).collect()}
        assert got == pytest.approx(solved_strengths(rows), rel=0, abs=error)
        assert sum(got.values()) == pytest.approx(1)
    assert league.team_strength(spark.createDataFrame([], MATCHES)).count() == 0


def test_unbeaten_runs_equal_a_plain_loop(spark):
    rng, day = random.Random(3), date(1990, 1, 1)
    rows = []
    for i in rng.sample(range(900), 900):
        home, away = rng.choices("ABCDE", [20, 1, 1, 1, 1], k=2)
        rows.append((i, day + timedelta(rng.randrange(60)), home, away, rng.randrange(5), rng.randrange(3)))
    rows += [(1000, None, "A", "B", 0, 9), (1001, day, "Z", "Y", 0, 1), (1002, day, "Y", "Z", 0, 0)]
    played = sorted((r for r in rows if r[1] and r[2] != r[3]), key=lambda r: (r[1], r[0]))
    expected = {}
    for team in {t for r in played for t in r[2:4]}:
        own = [(r[1], (r[4] - r[5]) * (1 if r[2] == team else -1) >= 0) for r in played if team in r[2:4]]
        runs = [[d for d, _ in run] for good, run in groupby(own, key=lambda x: x[1]) if good]
        if runs:
            best = max(runs, key=len)
            expected[team] = (len(best), best[0], best[-1])
    got = league.longest_unbeaten(spark.createDataFrame(rows, MATCHES)).collect()
    assert {r.team: tuple(r)[1:] for r in got} == expected


def test_running_sums_of_one_group_and_of_none(spark):
    rows = [(None, i, i % 3) for i in range(50)] + [("b", i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k STRING, i INT, v INT").repartition(7)
    got = {(r.k, r.i): r.running for r in running_sum(df, ["k"], ["i"], "v").collect()}
    assert got == {(k, i): sum(w for kk, j, w in rows if kk == k and j <= i) for k, i, _ in rows}
    total = [r.running for r in running_sum(df, [], ["k", "i"], "v").orderBy("k", "i").collect()]
    assert total == np.cumsum([r[2] for r in rows]).tolist()


def test_pairs_bought_by_many_buyers(spark):
    # Buyer 0 has every product; three of the 20 buyers also have both A and B.
    bought = [(0, f"P{i:04d}") for i in range(2000)] + [(0, "A"), (0, "B"), (0, "B")]
    bought += [(u, p) for u in (1, 2, 3) for p in "AB"] + [(4, "A"), (5, "C")] + [(u, None) for u in range(6, 20)]
    df = spark.createDataFrame(bought, "user_id BIGINT, product_id STRING")
    got = [tuple(r) for r in baskets.bought_together(df, min_percent=20).collect()]
    assert got == [("A", "B", 4, pytest.approx(4 * 20 / (5 * 4)))]


def test_forecast_beats_the_mean_and_ignores_what_it_predicts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    df = read_table(spark, folder, "purchases")
    got = {r.user_id: r for r in retail.purchase_forecast(spark, folder).collect()}
    rows = df.filter("purchase IS NOT NULL")
    mean = rows.filter("user_id % 2 = 0").agg({"purchase": "avg"}).first()[0]
    sums = rows.filter("user_id % 2 <> 0").groupBy("user_id").agg(F.count("purchase"), F.sum("purchase"))
    expected = {r[0]: tuple(r)[1:] for r in sums.collect()}
    assert {u: (r.n_rows, r.actual_total) for u, r in got.items()} == expected
    error = sum(abs(r.predicted_total - r.actual_total) for r in got.values())
    assert error < 0.8 * sum(abs(mean * r.n_rows - r.actual_total) for r in got.values())
    changed = df.selectExpr(*[c for c in df.columns if c != "purchase"],
                            "if(user_id % 2 = 0, purchase, if(purchase IS NULL, NULL, 1)) AS purchase")
    again = {r.user_id: r.predicted_total for r in baskets.purchase_forecast(changed).collect()}
    assert again == pytest.approx({u: r.predicted_total for u, r in got.items()})


def test_forecast_with_values_never_learned(spark):
    rows = [(2, "P1", "M", "18-25", 1, "A", "1", 0, 1, 10), (2, "P1", "F", "18-25", 1, "A", "1", 0, 1, 12),
            (1, "new", None, "new", None, None, "", None, 99, 5), (3, None, "M", "18-25", 1, "A", "1", 0, 1, None)]
    df = spark.createDataFrame(rows, SCHEMAS["purchases"])
    (row,) = baskets.purchase_forecast(df).collect()
    assert (row.user_id, row.n_rows, row.actual_total) == (1, 1, 5) and row.predicted_total is not None
    (row,) = baskets.purchase_forecast(df.filter("user_id = 1")).collect()
    assert row.predicted_total == 0


def test_word_scores_count_files_without_words(spark):
    rows = [(1, "a", 0, "x x  y"), (2, "b", 0, "x"), (3, "c", 0, ""), (4, "a", 1, "y")]
    got = {(r.source, r.word): (r.n, r.n_files, r.score) for r in
           notes.file_word_scores(spark.createDataFrame(rows, SCHEMAS["note_lines"])).collect()}
    assert got == {("a", "x"): (2, 2, pytest.approx(2 * log(1.5))), ("b", "x"): (1, 2, pytest.approx(log(1.5))),
                   ("a", "y"): (2, 1, pytest.approx(2 * log(3)))}


def test_goals_of_unknown_matches_stay_unchanged(spark):
    day = date(1998, 7, 12)
    goals = [(day, " A", "B", "A", "Zed", 3, None, True), (day, "B", "A", "A", None, None, False, None)] * 2
    df = spark.createDataFrame(goals, SCHEMAS["goal_scorers"])
    lines = spark.createDataFrame([(1, "f", 0, '1998-07-12,"A",B ,NA,1,Cup')], SCHEMAS["match_lines"])
    assert [tuple(r) for r in football.goals_without_match(df, lines).collect()] == [goals[1]] * 2
