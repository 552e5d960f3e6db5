"""Goal scorers, utilities, spending gaps and source files on small made-up tables."""

from __future__ import annotations

from datetime import date

from tablewise.plans import football, retail, vehicles
from tablewise.sources.registrations import REGISTRATION_HEADERS, load_registrations
from tablewise.sources.tables import SCHEMAS, read_table


def test_scorers(spark):
    day = date(1998, 7, 12)
    goals = [
        (day, "A", "B", "A", "Zed", 3, None, True), (day, "A", "B", "A", "Zed", 9, False, None),
        (day, "A", "B", "B", "Ann", 4, False, False), (day, "A", "B", "B", "Ann", 4, False, False),
        (day, "A", "B", "B", "Own", 5, True, False), (day, "A", "B", "B", None, 6, False, False),
        (date(1998, 7, 13), "A", "B", "A", "Late", 7, False, False),
    ]
    df = spark.createDataFrame(goals, SCHEMAS["goal_scorers"])
    got = {tuple(r) for r in football.goal_scorers(df).collect()}
    assert got == {("Zed", 2, 1, 0), ("Ann", 2, 0, 0), ("Own", 0, 0, 1), (None, 1, 0, 0), ("Late", 1, 0, 0)}
    lines = ['1998-07-12,"A",B\t,NA,x,Cup,X,Y,TRUE'] * 2 + ["1998-07-13,A,B,1,1,Friendly,X,Y,TRUE"]
    matches = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(lines)], SCHEMAS["match_lines"])
    top = {tuple(r) for r in football.tournament_top_scorers(df, matches, "Cup").collect()}
    assert top == {(1998, "Zed", 2), (1998, "Ann", 2)}


def test_utilities_count_vehicles_once(spark):
    bev, hybrid = "Battery Electric Vehicle (BEV)", "Plug-in Hybrid Electric Vehicle (PHEV)"
    rows = [(1, bev, "P||Q|R"), (1, bev, "P||Q|R"), (2, hybrid, "P||P||"), (3, bev, None), (4, bev, "")]
    df = spark.createDataFrame(rows, "vehicle_id BIGINT, vehicle_type STRING, utility STRING")
    assert {tuple(r) for r in vehicles.utility_vehicles(df).collect()} == {("P", 2, 1), ("Q|R", 1, 1)}


def test_smallest_gap_of_women(spark):
    rows = [("18-25", "A", "M", 10), ("18-25", "A", "F", 14), ("18-25", None, "M", 10), ("18-25", None, "F", 12),
            ("55+", "B", "M", 8), ("55+", "B", "F", 10), ("55+", "C", "M", 9), ("55+", "C", "F", 9), ("0-17", "A", "F", 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows] + [("55+", "C", "F", 99, None)],
                               "age STRING, city_category STRING, gender STRING, purchase INT, marital_status INT")
    got = {tuple(r) for r in retail.smallest_gap_of_women(df).collect()}
    assert got == {("18-25", None, 10.0, 12.0, 2.0), ("55+", "B", 8.0, 10.0, 2.0)}


def test_registrations_load_from_source_files(spark, data_dir, scratch):
    from tablewise.sources import write_csv

    table = read_table(spark, f"{data_dir}/odd", "registrations")
    source = table.toDF(*REGISTRATION_HEADERS)
    write_csv(source.select(*reversed([f"`{h}`" for h in REGISTRATION_HEADERS])), f"{scratch}/csv")
    loaded = load_registrations(spark, f"{scratch}/csv")
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in table.schema]
    assert loaded.exceptAll(table).count() == 0 and table.exceptAll(loaded).count() == 0
    bad = source.limit(1).selectExpr(*[f"'x' AS `{h}`" for h in REGISTRATION_HEADERS])
    write_csv(bad, f"{scratch}/bad")
    row = load_registrations(spark, f"{scratch}/bad").first()
    assert (row.vin, row.postal_code, row.model_year, row.vehicle_id) == ("x", "x", None, None)
