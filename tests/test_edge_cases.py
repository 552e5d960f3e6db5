"""Small hand-made inputs for the semantics that the generated tables may not reach.

Every row in this module (teams, vehicles, buyers, employees, students) is made up
for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.functions.strings import space_tokens, strict_int
from tablewise.plans import enrolment, football, notes, retail, staff, vehicles

HEADER = football.MATCH_HEADER


def _lines(spark, values):
    return spark.createDataFrame(
        [(i, "f.csv", i, v) for i, v in enumerate(values)],
        "line_id BIGINT, source STRING, line_no INT, value STRING",
    )


def test_one_bad_score_drops_the_whole_match(spark):
    lines = _lines(spark, [HEADER, "2000-01-01,A,B,2,NA,Friendly", "2000-01-01,A,B,2", "2000-01-02,A,C,1,0,Friendly"])
    top = {r.team: r.total_goals for r in football.top_scoring_teams(football.parse_matches(lines)).collect()}
    assert top == {"A": 1, "C": 0}
    reasons = {r.value: r.reason for r in football.reject_lines(lines).collect()}
    assert reasons == {"2000-01-01,A,B,2,NA,Friendly": "bad_score", "2000-01-01,A,B,2": "short"}


def test_fields_are_stripped_and_quotes_mean_nothing(spark):
    lines = _lines(
        spark,
        [
            HEADER,
            "2000-01-01,\tA ,,+1,03,Cup",  # tab-padded team, empty away team, signed score
            "2000-01-01,A,B,1.0,2,Cup",  # decimal score
            '2000-01-01,"X, Y",B,1,2,Cup',  # quoted comma shifts the fields
            "2000-01-01,A,B,1,2,Cup,,,,",  # trailing empty fields are not counted
        ],
    )
    parsed = football.parse_matches(lines).orderBy("line_id").collect()
    assert [(r.home_team, r.away_team, r.home_score, r.away_score) for r in parsed] == [
        ("A", "", 1, 3),
        ("A", "B", 1, 2),
    ]
    assert parsed[1].city is None and parsed[1].neutral is None
    rejected = {r.line_id: r.reason for r in football.reject_lines(lines).collect()}
    assert rejected == {2: "bad_score", 3: "bad_score"}


def test_header_copies_are_removed_anywhere_but_padded_copies_stay(spark):
    lines = _lines(spark, [HEADER, "2000-01-01,A,B,1,0,Cup", HEADER, " " + HEADER])
    kept = [r.line_id for r in football.drop_header_lines(lines).orderBy("line_id").collect()]
    assert kept == [1, 3]


def test_strict_int_rejects_what_java_parse_int_rejects(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["+1", "-0", "03", " 2\t", "1.0", "NA", "", "x1", "-", "2147483648", "٣"]],
        "v STRING",
    )
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    assert got == [1, 0, 3, 2, None, None, None, None, None, None, None]


def test_tournament_stats_mean_skips_missing_scores(spark):
    lines = _lines(
        spark,
        [
            HEADER,
            "1990-06-01,A,B,2,1,FIFA World Cup,c,d,TRUE",
            "1990-06-02,A,B,NA,1,FIFA World Cup,c,d,TRUE",
            '1990-06-03,"A, B",C,1,1,FIFA World Cup,c,d,TRUE',  # quoted comma honoured here
            "1990-06-03,A,B,1,1,FIFA World Cup ,c,d,TRUE",  # padded tournament: no match
            "bad-date,A,B,0,0,FIFA World Cup,c,d,TRUE",
        ],
    )
    rows = football.tournament_year_stats(lines).collect()
    assert [tuple(r) for r in rows] == [(1990, 3, 5, 2.5), (None, 1, 0, 0.0)]


def test_head_to_head_orders_pairs_and_skips_self_matches(spark):
    lines = _lines(
        spark,
        [HEADER, "2000-01-01,B,A,2,1,Cup", "2000-01-02,A,B,0,0,Cup", "2000-01-03,A,A,1,0,Cup"],
    )
    rows = football.head_to_head(football.parse_matches(lines)).collect()
    assert [tuple(r) for r in rows] == [("A", "B", 2, 0, 1, 1, 1, 2)]


def test_team_year_counts_self_match_twice(spark):
    lines = _lines(spark, [HEADER, "2000-01-03,A,A,1,0,Cup"])
    rows = football.team_year_goals(football.parse_matches(lines)).collect()
    assert [tuple(r) for r in rows] == [("A", 2000, 2, 1, 1)]


def _vehicles(spark, rows):
    base = dict.fromkeys(vehicles.REGISTRATION_COLUMNS)
    data = []
    for i, r in enumerate(rows):
        row = {**base, "vin": f"V{i}", "state": "WA", "vehicle_id": i, **r}
        data.append(tuple(row[c] for c in vehicles.REGISTRATION_COLUMNS))
    from tablewise.sources.tables import SCHEMAS

    return spark.createDataFrame(data, SCHEMAS["registrations"])


def test_substring_counts_whole_line_but_make_filter_is_exact(spark):
    df = _vehicles(
        spark,
        [
            {"city": "X", "make": "BMW"},
            {"city": "X", "make": "BMW "},
            {"city": "Y", "make": "TESLA", "vin": "ABMW123"},
            {"city": None, "make": "BMW"},
            {"city": "Z", "make": "Bmw"},
        ],
    )
    top = [tuple(r) for r in vehicles.top_cities_by_substring(df).collect()]
    assert top == [("X", 2), ("", 1), ("Y", 1)]
    exact = [tuple(r) for r in vehicles.city_counts_for_make(df).collect()]
    assert exact == [(None, 1), ("X", 1)]


def test_null_mean_county_is_oldest(spark):
    df = _vehicles(
        spark,
        [
            {"county": "A", "model_year": 2020},
            {"county": "B", "model_year": 2010},
            {"county": "C", "model_year": None},
        ],
    )
    rows = [tuple(r) for r in vehicles.county_year_extremes(df).collect()]
    assert rows == [("newest", "A", 2020.0), ("oldest", "C", None)]


def test_share_threshold_is_strict_and_divides_first(spark):
    rows = [{"county": "TEN", "model": "MODEL 3"}] * 10
    rows += [{"county": "ELEVEN", "model": "MODEL 3" if i < 3 else "X"} for i in range(11)]
    df = _vehicles(spark, rows)
    out = [tuple(r) for r in vehicles.model_share_by_county(df).collect()]
    assert out == [("ELEVEN", 11, 3, 3 / 11 * 100)]
    assert [tuple(r) for r in vehicles.top_share_county(df).collect()] == [("ELEVEN", 3 / 11 * 100)]


def test_model_age_is_not_clamped(spark):
    df = _vehicles(spark, [{"make": "M", "model": "X", "model_year": 2026}])
    assert [tuple(r) for r in vehicles.model_avg_age(df, 2025).collect()] == [("M", "X", 1, -1.0)]


def _purchases(spark, rows):
    cols = [
        "user_id", "product_id", "gender", "age", "occupation", "city_category",
        "stay_in_current_city_years", "marital_status", "product_category", "purchase",
    ]
    base = dict(user_id=1, product_id="P1", gender="M", age="26-35", occupation=1,
                city_category="A", stay_in_current_city_years="1", marital_status=0,
                product_category=1, purchase=100)
    from tablewise.sources.tables import SCHEMAS

    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], SCHEMAS["purchases"])


def test_ties_multiply_in_category_and_product(spark):
    df = _purchases(
        spark,
        [
            {"product_id": "P1", "product_category": 1},
            {"product_id": "P2", "product_category": 2},
        ],
    )
    assert retail.top_product(df).count() == 2
    assert retail.top_category(df).count() == 2
    assert retail.top_category_and_product(df).count() == 4
    one = [tuple(r) for r in retail.top_product_one(df).collect()]
    assert one == [(1, "M", "P1", 1)]


def test_null_product_and_one_gender_segments(spark):
    df = _purchases(
        spark,
        [
            {"product_id": None},
            {"product_id": None},
            {"age": "0-17", "gender": "M", "purchase": 10},
            {"age": "26-35", "gender": "F", "purchase": 40},
        ],
    )
    seg = retail.product_top_segment(df).collect()
    seg_join = retail.product_top_segment_join(df).collect()
    assert any(r.product_id is None for r in seg)
    assert all(r.product_id is not None for r in seg_join)
    gap = {r.age: r.gap for r in retail.gender_gap(df).collect()}
    assert gap["0-17"] is None
    joined = {r.age for r in retail.gender_gap_join(df).collect()}
    assert joined == {"26-35"}


def test_null_product_ranks_last_in_single_winner(spark):
    df = _purchases(spark, [{"product_id": None}, {"product_id": "P9"}])
    assert [r.product_id for r in retail.top_product_one(df).collect()] == ["P9"]


def test_labels_apply_after_winners(spark):
    df = _purchases(spark, [{"gender": "F"}, {"gender": None}, {"gender": "m"}])
    genders = sorted(r.gender for r in retail.top_product_labelled(df).collect())
    assert genders == ["Muskarci", "Muskarci", "Zene"]


def test_occupations_sort_numerically(spark):
    df = _purchases(spark, [{"occupation": 10}, {"occupation": 2}])
    assert [r.occupation for r in retail.occupation_product_counts(df).collect()] == [2, 10]


def test_user_spend_rank_handles_nulls_and_ties(spark):
    df = _purchases(
        spark,
        [
            {"user_id": 1, "purchase": 50},
            {"user_id": 2, "purchase": 50},
            {"user_id": 3, "purchase": 10},
            {"user_id": 4, "purchase": None},
            {"user_id": 5, "purchase": 10, "city_category": None},
        ],
    )
    got = {(r.city_category, r.user_id): r.spend_rank for r in retail.user_spend_rank(df).collect()}
    assert got == {("A", 1): 1, ("A", 2): 1, ("A", 3): 3, ("A", 4): 4, (None, 5): 1}


def test_java_space_split(spark):
    df = spark.createDataFrame([(v,) for v in ["", " ", "a ", " a", "a  b", "a\tb", "a b"]], "v STRING")
    sizes = [r[0] for r in df.select(F.size(space_tokens("v"))).collect()]
    assert sizes == [1, 0, 1, 2, 3, 1, 1]


def test_word_counts_keep_case_and_empty_tokens(spark):
    lines = _lines(spark, ["Java java", "", "Java,  Java"])
    counts = {r.word: r.n for r in notes.word_counts(lines).collect()}
    assert counts == {"Java": 2, "java": 1, "": 2, "Java,": 1}
    assert notes.word_lookup(lines, "Java,").collect()[0].n == 1
    assert notes.word_lookup(lines, "absent").count() == 0
    assert [tuple(r) for r in notes.keyword_line_counts(lines, ("Java", "zzz")).collect()] == [
        ("Java", 2),
        ("zzz", 0),
    ]


def test_empty_text_gives_no_first_line_and_null_max(spark):
    empty = _lines(spark, [])
    assert notes.first_line(empty).count() == 0
    assert notes.max_tokens_per_line(empty).collect()[0].max_tokens is None
    assert notes.line_count(empty).collect()[0].n_lines == 0


def _employees(spark, rows):
    return spark.createDataFrame(
        [(i, name, 1990, "S", sector, salary) for i, (name, sector, salary) in enumerate(rows)],
        "employee_id BIGINT, name STRING, birth_year INT, school STRING, sector STRING, salary DOUBLE",
    )


def test_salary_rank_and_gap_with_ties(spark):
    df = _employees(spark, [("a", "IT", 10.0), ("b", "IT", 10.0), ("c", "IT", 20.0), ("d", "HR", 5.0)])
    ranks = {r.name: r.salary_rank for r in staff.salary_rank(df).collect()}
    gaps = {r.name: r.salary_gap for r in staff.gap_to_next_salary(df).collect()}
    assert ranks == {"a": 2, "b": 2, "c": 1, "d": 1}
    assert gaps == {"a": 0.0, "b": 10.0, "c": 0.0, "d": 0.0}
    both = {r.name: (r.salary_rank, r.salary_gap) for r in staff.salary_analytics(df).collect()}
    assert both == {n: (ranks[n], gaps[n]) for n in ranks}
    assert sorted(r.name for r in staff.sector_top_earners(df).collect()) == ["c", "d"]


def test_empty_student_id_is_an_ordinary_unmatched_key(spark):
    students = spark.createDataFrame([("1/20", "Ana", "SE", 1)], "student_id STRING, name STRING, major STRING, study_year INT")
    electives = spark.createDataFrame([(1, "C1", "1/20"), (2, "C2", ""), (2, "C2", "9/99")], "course_id INT, course_name STRING, student_id STRING")
    right = enrolment.enrolment(students, electives, "right").collect()
    assert sorted(r.student_id for r in right) == ["", "1/20", "9/99"]
    full = enrolment.enrolment(students, electives, "full").collect()
    assert len(full) == 3
    counts = {r.course_id: tuple(r)[2:] for r in enrolment.course_counts(students, electives).collect()}
    assert counts == {1: (1, 1, 0), 2: (2, 0, 2)}


def test_hot_key_joins_equal_plain_joins(spark, data_dir):
    from tablewise.sources.tables import read_table

    folder = f"{data_dir}/odd"
    students = read_table(spark, folder, "students")
    electives = read_table(spark, folder, "electives")
    # make the empty id and one real id hot; rows are copies made for this test
    extra = electives.filter(F.col("student_id") == "").unionByName(
        electives.filter(F.col("student_id") == "").withColumn("course_id", F.lit(99))
    )
    skewed = electives.unionByName(extra).unionByName(extra)
    for how in ("inner", "left", "right", "full"):
        plain = students.join(skewed, "student_id", {"full": "full_outer"}.get(how, how)).select(
            *enrolment.ENROLMENT_COLUMNS
        )
        split = enrolment.enrolment(students, skewed, how)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0, how
    a = enrolment.course_counts(students, skewed)
    b = enrolment.course_counts(students, skewed)
    assert sorted(a.collect()) == sorted(b.collect())


def test_substring_may_span_fields_of_the_raw_line(spark):
    df = _vehicles(spark, [{"city": "X", "county": "AB"}, {"city": "Y", "county": "A"}])
    # the raw line is "V0,AB,X,WA,..." so "B,X" spans the county and city fields
    assert [tuple(r) for r in vehicles.top_cities_by_substring(df, "B,X").collect()] == [("X", 1)]
    per_field = [tuple(r) for r in vehicles.top_cities_by_substring(df, "A").collect()]
    assert per_field == [("X", 1), ("Y", 1)]


def test_tournament_stats_add_large_scores_and_read_doubled_quotes(spark):
    # made-up lines: the largest scores that fit, and a quoted team name with quotes inside
    lines = [
        "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral",
        "2000-01-01,A,B,2147483647,1,FIFA World Cup,X,Y,TRUE",
        '2001-01-01,"A ""x"", y",B,2,1,FIFA World Cup,X,Y,TRUE',
    ]
    df = spark.createDataFrame(
        [(i, "f", i, v) for i, v in enumerate(lines)], "line_id BIGINT, source STRING, line_no INT, value STRING"
    )
    got = [tuple(r) for r in football.tournament_year_stats(df).collect()]
    assert got == [(2000, 1, 2147483648, 2147483648.0), (2001, 1, 3, 3.0)]
