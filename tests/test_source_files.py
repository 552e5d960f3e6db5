"""Loading CSV and text files written by hand into the library's tables."""

from __future__ import annotations

import os

import pytest

from tablewise.jobs.files import load_lines, load_source_files
from tablewise.plans.files import CSV_TABLES, load_csv_table
from tablewise.sources import latest_run_folder, read_csv, write_csv
from tablewise.sources.csv import MissingHeader
from tablewise.sources.tables import SCHEMAS


def write(path: str, data: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(data)


def test_texts_with_line_breaks_and_markers_survive_csv(spark, scratch):
    texts = ["a\nb", "c\rd", "e\r\nf", "\\N", "\\\\N", "\\N\n", None, "", '"', " x ", "\\", "N"]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, t STRING")
    write_csv(df, f"{scratch}/csv")
    for infer in (False, True):
        got = {int(r.i): r.t for r in read_csv(spark, f"{scratch}/csv", infer=infer).collect()}
        assert got == dict(enumerate(texts))


def test_a_large_table_is_written_as_many_csv_files(spark, scratch):
    df = spark.range(1_100_000).coalesce(1)
    write_csv(df, f"{scratch}/csv")
    assert len([name for name in os.listdir(f"{scratch}/csv") if name.endswith(".csv")]) == 3
    loaded = read_csv(spark, f"{scratch}/csv", infer=True)
    assert loaded.count() == loaded.distinct().count() == 1_100_000
    write_csv(df.limit(10), f"{scratch}/few", rows_per_file=4)
    assert sorted(int(r.id) for r in read_csv(spark, f"{scratch}/few").collect()) == list(range(10))


def test_lines_are_numbered_across_files_read_in_pieces(spark, scratch):
    names = ["b/2.txt", "a b+c%20.txt", "b/10.txt", "ž.txt"]
    files = {name: [f"{name} {i} " + "x" * (i % 7) for i in range(300)] for name in names}
    files["b/10.txt"][3:6] = ["", "  ", "tab\t"]
    for name, lines in files.items():
        end = "\r\n" if name == "b/2.txt" else "\n"
        write(f"{scratch}/text/{name}", end.join(lines) + (end if name != "ž.txt" else ""))
    write(f"{scratch}/text/windows.txt", "one\r\n\r\nlast without an end")
    write(f"{scratch}/text/empty.txt", "")
    files["windows.txt"] = ["one", "", "last without an end"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        rows = load_lines(spark, f"{scratch}/text", f"{scratch}/out").orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, n, line) for name in sorted(files) for n, line in enumerate(files[name])]
    assert [(r.source, r.line_no, r.value) for r in rows] == expected
    assert [r.line_id for r in rows] == list(range(len(rows)))


def test_csv_files_may_order_their_columns_differently(spark, scratch):
    names = list(CSV_TABLES["purchases"].values())
    row = ["7", "P1", "M", "26-35", "3", "A", "4+", "no number", "5", "99"]
    write(f"{scratch}/csv/1.csv", ",".join(names) + "\n" + ",".join(row) + "\n")
    write(f"{scratch}/csv/2.csv", ",".join(reversed(names)) + ",More\n" + ",".join(reversed(row)) + ",0\n")
    df = load_csv_table(spark, f"{scratch}/csv", "purchases")
    assert df.schema == SCHEMAS["purchases"]
    assert [tuple(r) for r in df.collect()] == [(7, "P1", "M", "26-35", 3, "A", "4+", None, 5, 99)] * 2


def test_a_wrong_header_leaves_every_table_as_it_was(spark, scratch):
    sources, out = f"{scratch}/sources", f"{scratch}/out"
    for name, columns in CSV_TABLES.items():
        write(f"{sources}/{name}/1.csv", ",".join(columns.values()) + "\n" + "," * (len(columns) - 1) + "\n")
    write(f"{sources}/match_lines/results.csv", "date,home_team\n1998-07-12,A\n")
    write(f"{sources}/note_lines/notes/1.txt", "one\ntwo")
    expected = {"registrations": 1, "purchases": 1, "goal_scorers": 1, "match_lines": 2, "note_lines": 2}
    assert {r.table_name: r.n_rows for r in load_source_files(spark, sources, out).collect()} == expected
    current = latest_run_folder(spark, out)
    for name in expected:
        assert spark.read.parquet(f"{current}/{name}").schema == SCHEMAS[name]
    write(f"{sources}/goal_scorers/2.csv", "date,home_team\n")
    with pytest.raises(MissingHeader, match="2.csv has no column away_team"):
        load_source_files(spark, sources, out)
    assert latest_run_folder(spark, out) == current
    assert len(os.listdir(f"{out}/runs")) == 1
