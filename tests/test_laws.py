"""Laws that relate the analyses to each other and to their input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewise.functions.strings import space_tokens
from tablewise.plans import enrolment, football, notes, retail, staff
from tablewise.sources.tables import read_table

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/{SCALE}"


def test_header_parsed_and_rejected_lines_partition_the_input(spark, folder):
    lines = read_table(spark, folder, "match_lines")
    header = football.header_line(lines).collect()[0].value
    n_header = lines.filter(F.col("value") == header).count()
    parsed = football.parse_matches(lines).select("line_id")
    rejected = football.reject_lines(lines).select("line_id")
    assert n_header + parsed.count() + rejected.count() == lines.count()
    assert parsed.intersect(rejected).count() == 0


def test_top_segment_join_is_top_segment_without_null_products(spark, folder):
    df = read_table(spark, folder, "purchases")
    a = retail.product_top_segment(df).filter(F.col("product_id").isNotNull())
    b = retail.product_top_segment_join(df)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gender_gap_join_rows_are_gender_gap_rows(spark, folder):
    df = read_table(spark, folder, "purchases")
    assert retail.gender_gap_join(df).exceptAll(retail.gender_gap(df)).count() == 0


def test_single_winner_is_one_of_the_tied_winners(spark, folder):
    df = read_table(spark, folder, "purchases")
    one = retail.top_product_one(df).select("occupation", "product_id", "gender", "max_purchases")
    assert one.exceptAll(retail.top_product(df)).count() == 0
    assert one.count() == one.select("occupation", "gender").distinct().count()


def test_word_counts_sum_to_the_token_total(spark, folder):
    lines = read_table(spark, folder, "note_lines")
    total = lines.select(F.sum(F.size(space_tokens("value")))).collect()[0][0]
    assert notes.word_counts(lines).agg(F.sum("n")).collect()[0][0] == total


def test_enrolment_join_laws(spark, folder):
    students = read_table(spark, folder, "students")
    electives = read_table(spark, folder, "electives")
    n = {k: enrolment.enrolment(students, electives, k).count() for k in ("inner", "left", "right", "full")}
    no_signup = students.join(electives, "student_id", "left_anti").count()
    dangling = electives.join(students, "student_id", "left_anti").count()
    assert n["left"] == n["inner"] + no_signup
    assert n["right"] == electives.count()
    assert n["full"] == n["left"] + dangling


def test_salary_analytics_equals_the_single_column_queries(spark, folder):
    df = read_table(spark, folder, "employees")
    wide = staff.salary_analytics(df)
    for single, column in (
        (staff.salary_rank(df), "salary_rank"),
        (staff.same_birth_year(df), "same_birth_year"),
        (staff.school_avg_salary(df), "school_avg_salary"),
        (staff.gap_to_next_salary(df), "salary_gap"),
    ):
        a = wide.select("employee_id", column)
        assert a.exceptAll(single.select("employee_id", column)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, folder):
    df = read_table(spark, folder, "purchases")
    a = retail.top_product(df)
    b = retail.top_product(df.repartition(13, "user_id"))
    assert a.collect() == b.collect()


def _java_parse(value: str):
    """Parse one match line the way a Java split(",") / trim / parseInt reader does."""
    import datetime
    import re

    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if value == "":
        parts = [""]

    def strip(text: str) -> str:
        i, j = 0, len(text)
        while i < j and text[i] <= " ":
            i += 1
        while j > i and text[j - 1] <= " ":
            j -= 1
        return text[i:j]

    def to_int(text: str):
        text = strip(text)
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        n = int(text)
        return n if -(2**31) <= n < 2**31 else None

    if len(parts) < 5:
        return "short", None
    home, away = to_int(parts[3]), to_int(parts[4])
    if home is None or away is None:
        return "bad_score", None
    field = [strip(p) for p in parts]
    date = None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", field[0]):
        try:
            date = datetime.date.fromisoformat(field[0])
        except ValueError:
            date = None
    neutral = {"TRUE": True, "FALSE": False}.get(field[8]) if len(field) > 8 else None
    def get(i: int):
        return field[i] if len(field) > i else None

    return None, (date, field[1], field[2], home, away, get(5), get(6), get(7), neutral)


def test_parser_equals_a_plain_python_reading(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = read_table(spark, folder, "match_lines")
    rows = lines.orderBy("line_id").collect()
    header = rows[0].value
    expected_kept, expected_rejected = {}, {}
    for r in rows:
        if r.value == header:
            continue
        reason, parsed = _java_parse(r.value)
        if reason:
            expected_rejected[r.line_id] = reason
        else:
            expected_kept[r.line_id] = parsed
    kept = {r.line_id: tuple(r)[1:] for r in football.parse_matches(lines).collect()}
    rejected = {r.line_id: r.reason for r in football.reject_lines(lines).collect()}
    assert kept == expected_kept
    assert rejected == expected_rejected


def test_tournament_table_equals_a_plain_python_csv_reading(spark, data_dir):
    import csv
    import datetime
    import re

    folder = f"{data_dir}/odd"
    lines = read_table(spark, folder, "match_lines")
    rows = lines.orderBy("line_id").collect()
    header = rows[0].value

    def score(text):
        text = (text or "").strip(" ")
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**31 else None

    def year(text):
        if text and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                return datetime.date.fromisoformat(text).year
            except ValueError:
                return None
        return None

    groups: dict = {}
    for r in rows:
        if r.value == header:
            continue
        fields = next(csv.reader([r.value]))
        fields += [None] * (9 - len(fields))
        if fields[5] != "FIFA World Cup":
            continue
        g = groups.setdefault(year(fields[0]), [0, []])
        g[0] += 1
        hs, aws = score(fields[3]), score(fields[4])
        if hs is not None and aws is not None:
            g[1].append(hs + aws)
    expected = {
        y: (n, sum(goals) if goals else None, sum(goals) / len(goals) if goals else None)
        for y, (n, goals) in groups.items()
    }
    got = {r.year: (r.matches, r.total_goals, r.avg_goals_per_match) for r in football.tournament_year_stats(lines).collect()}
    assert got.keys() == expected.keys()
    for y, (n, total, mean) in expected.items():
        assert got[y][0] == n and got[y][1] == total
        assert (mean is None and got[y][2] is None) or abs(got[y][2] - mean) < 1e-9
