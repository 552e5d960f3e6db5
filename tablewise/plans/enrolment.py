"""Enrolment: students joined to elective sign-ups, and per-course counts.

Inputs are ``students`` (one row per ``student_id``) and ``electives`` (sign-ups; an
id may name no student, be the empty string, or repeat).  Keys match when their
texts are exactly equal; the empty id is an ordinary key no student has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.joins import join_many_to_one_side, join_on

ENROLMENT_COLUMNS = ["student_id", "name", "major", "study_year", "course_id", "course_name"]


def enrolment(students: DataFrame, electives: DataFrame, how: str = "inner") -> DataFrame:
    """Students joined to their sign-ups; ``how`` is inner, left, right or full.

    The key appears once, taken from whichever side has it.  Repeated sign-ups give
    repeated rows.  A student id may have any number of sign-ups (the empty id, say).
    """
    return join_many_to_one_side(students, electives, "student_id", how).select(*ENROLMENT_COLUMNS)


def join_on_renamed_keys(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Inner join where the sign-up key is called ``student_ref``; both keys kept."""
    refs = electives.withColumnRenamed("student_id", "student_ref")
    return join_on(students, refs, "student_id", "student_ref").select(
        "student_id", "name", "major", "study_year", "course_id", "course_name", "student_ref"
    )


def course_counts(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Per course: sign-ups, distinct existing students, and sign-ups naming no student.

    Sign-ups are counted per (course, student) first, so that an id with very many of them
    has one row per course, and then matched to the student ids.  The course name comes from
    the small set of distinct (course, name) pairs.  A course should carry one name; if its
    rows disagree, the smallest name is reported.
    """
    known = students.select("student_id", F.lit(True).alias("_known"))
    signups = electives.groupBy("course_id", "student_id").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = signups.join(known, "student_id", "left")
    counts = pairs.groupBy("course_id").agg(
        F.sum("_rows").alias("signups"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("enrolled_students"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(F.lit(0))).alias(
            "unmatched_rows"
        ),
    )
    names = (
        electives.select("course_id", "course_name")
        .distinct()
        .groupBy("course_id")
        .agg(F.min("course_name").alias("course_name"))
    )
    return counts.join(names, "course_id").select(
        "course_id", "course_name", "signups", "enrolled_students", "unmatched_rows"
    )


# --- DuckDB statements of the same results, over ``students`` and ``electives`` ---

_SELECT = "SELECT student_id, name, major, study_year, course_id, course_name FROM students "

ENROLMENT_INNER_SQL = _SELECT + "JOIN electives USING (student_id)"
ENROLMENT_LEFT_SQL = _SELECT + "LEFT JOIN electives USING (student_id)"
ENROLMENT_RIGHT_SQL = _SELECT + "RIGHT JOIN electives USING (student_id)"
ENROLMENT_FULL_SQL = _SELECT + "FULL OUTER JOIN electives USING (student_id)"

JOIN_ON_RENAMED_KEYS_SQL = """
SELECT s.student_id, s.name, s.major, s.study_year, e.course_id, e.course_name, e.student_id AS student_ref
FROM students s JOIN electives e ON s.student_id = e.student_id
"""

COURSE_COUNTS_SQL = """
SELECT e.course_id, min(e.course_name) AS course_name, count(*) AS signups,
       count(DISTINCT CASE WHEN s.student_id IS NOT NULL THEN e.student_id END) AS enrolled_students,
       count(*) FILTER (WHERE s.student_id IS NULL) AS unmatched_rows
FROM electives e LEFT JOIN students s ON e.student_id = s.student_id
GROUP BY e.course_id
"""

ENROLMENT_RUN_SQL = """
SELECT * FROM (VALUES
  ('inner', (SELECT count(*) FROM students JOIN electives USING (student_id))),
  ('left', (SELECT count(*) FROM students LEFT JOIN electives USING (student_id))),
  ('right', (SELECT count(*) FROM students RIGHT JOIN electives USING (student_id))),
  ('full', (SELECT count(*) FROM students FULL OUTER JOIN electives USING (student_id)))
) AS t(join_kind, n_rows)
"""
