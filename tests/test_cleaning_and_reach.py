"""Snapshots, spellings, distances, subtotals and suggestions on small made-up tables."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from tablewise.jobs import vehicles as jobs
from tablewise.operators import sum_within
from tablewise.plans import baskets, football, retail, vehicles
from tablewise.sources.sinks import latest_run_folder
from tablewise.sources.tables import SCHEMAS


def registrations(spark, *rows: dict):
    """Made-up registrations; columns that are not given are null."""
    usual = {"vin": "V", "state": "WA", "make": "M", "vehicle_type": "B", "cafv_eligibility": "C"}
    schema = SCHEMAS["registrations"]
    return spark.createDataFrame([tuple((usual | r).get(c) for c in schema.names) for r in rows], schema)


def test_updates_log_every_difference_once(spark, scratch, monkeypatch):
    first = registrations(spark, *[{"vehicle_id": i, "city": c} for i, c in enumerate(["A", None, "C", "D", "D"])])
    second = registrations(
        spark,
        {"vehicle_id": 0, "city": "a"}, {"vehicle_id": 1}, {"vehicle_id": 1}, {"vehicle_id": 2},
        {"vehicle_id": 3, "city": "D"}, {"vehicle_id": 9},
    )

    def update(snapshot, name):
        return {tuple(r) for r in jobs.update_registrations(spark, scratch, snapshot, name).collect()}

    def kept():
        return spark.read.parquet(f"{latest_run_folder(spark, scratch)}/registrations")

    assert update(first, "one") == {(i, "added") for i in range(5)}
    expected = {(0, "changed"), (2, "changed"), (4, "removed"), (9, "added")}
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.Run, "commit", lambda run: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update(second, "two")
    assert kept().exceptAll(first).count() == 0 and kept().count() == 5
    assert update(second, "two") == expected
    assert update(second, "two") == expected
    assert kept().exceptAll(second.distinct()).count() == 0 and kept().count() == 5
    assert update(second, "the same again") == set()
    assert update(second.limit(0), "none left") == {(i, "removed") for i in (0, 1, 2, 3, 9)}


def test_one_spelling_per_value(spark):
    cities = ["Šid", "ŠID ", "\tŠID", "b", "B", None, "  ", "a b", "a  b"]
    df = registrations(spark, *[{"vehicle_id": i, "city": c} for i, c in enumerate(cities)])
    clean = vehicles.one_spelling(df, "city")
    assert clean.columns == df.columns
    got = {r.vehicle_id: r.city for r in clean.collect()}
    assert got == dict(enumerate(["ŠID", "ŠID", "ŠID", "B", "B", None, "", "a b", "a  b"]))
    assert vehicles.one_spelling(clean, "city").exceptAll(clean).count() == 0


def apart(a: tuple, b: tuple) -> float:
    """Kilometres between two (longitude, latitude)."""
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("km", [0, 3, 500, 30000])
def test_sums_within_a_distance(spark, km):
    rng = random.Random(5)
    places = [(rng.gauss(-122, 0.05), rng.gauss(47, 0.05)) for _ in range(150)]
    places += [(180 - rng.random() / 50, rng.random() / 50) for _ in range(20)]
    places += [(rng.random() / 50 - 180, rng.random() / 50) for _ in range(20)]
    places += [(rng.uniform(-180, 180), 89.99) for _ in range(10)] + [(5.0, 5.0), (5.0, 5.0), (0.0, -90.0)]
    rows = [(i, *p, rng.randrange(1, 9)) for i, p in enumerate(places)]
    df = spark.createDataFrame(rows, "id INT, lon DOUBLE, lat DOUBLE, n BIGINT")
    got = {r.id: r.n for r in sum_within(df, "id", "n", km).collect()}
    assert got == {i: sum(n for _, u, v, n in rows if (x, y) == (u, v) or apart((x, y), (u, v)) <= km) for i, x, y, _ in rows}


def test_places_of_another_form_are_left_out(spark):
    texts = ["POINT (179.99 0)", "POINT (-179.99 0)", "POINT (179.99 0)", None, "", "POINT EMPTY", "POINT (1 2 3)"]
    rows = [{"vehicle_id": i, "location": t} for i, t in enumerate(texts)]
    got = vehicles.vehicles_within_reach(registrations(spark, *rows, rows[0])).collect()
    assert {tuple(r) for r in got} == {("POINT (179.99 0)", 3), ("POINT (-179.99 0)", 3)}


def test_goals_that_do_not_add_up(spark):
    day = date(1998, 7, 12)
    goals = [(day, "A", "B", t, None, None, own, None) for t, own in [("A", None), ("A ", True), ("B", False), ("C", False)]]
    lines = ['1998-07-12,"A",B\t,2,1,x', "1998-07-12,A,B,3,1,x", "1998-07-12,A,B,3, 1,y", "1998-07-12,A,B,NA,1,x", "1998-07-12,B,A,5,5,x"]
    matches = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(lines)], SCHEMAS["match_lines"])
    got = football.score_mismatches(spark.createDataFrame(goals, SCHEMAS["goal_scorers"]), matches)
    assert [tuple(r) for r in got.collect()] == [(day, "A", "B", 3, 1, 2, 1)]


def test_suggestions_fill_the_gaps(spark):
    bought = {1: "abcd", 2: "abc", 3: "ab", 4: "d", 5: "", 6: "z"}
    rows = [(u, p, 1) for u, products in bought.items() for p in products or [None]]
    rows = [(u, p, 2 if u == 6 else o) for u, p, o in rows] + [(4, "d", 7), (1, "a", 1)]
    df = spark.createDataFrame(rows, "user_id BIGINT, product_id STRING, occupation INT")
    got = sorted(tuple(r) for r in baskets.buyer_suggestions(df, 2).collect())
    assert got == [
        (2, 1, "d", 2), (3, 1, "c", 2), (3, 2, "d", 2), (4, 1, "a", 3), (4, 2, "b", 3), (5, 1, "a", 3), (5, 2, "b", 3),
    ]
    assert baskets.buyer_suggestions(df.limit(0)).count() == 0


def test_subtotals_tell_null_groups_from_totals(spark):
    rows = [(1, None, "a", "A", 1, 5), (1, "M", "a", "A", 1, None), (2, "M", "a", "A", 1, None)]
    df = spark.createDataFrame(rows, "user_id BIGINT, gender STRING, age STRING, city_category STRING, occupation INT, purchase INT")
    out = retail.spend_subtotals(df)
    got = {(r.grouped_by, r.gender): (r.purchases, r.buyers, r.total_purchase) for r in out.collect()}
    assert out.count() == 24
    assert got["", None] == (3, 2, 5)
    assert (got["gender", None], got["gender", "M"]) == ((1, 1, 5), (2, 2, None))
