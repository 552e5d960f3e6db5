"""Enrolment entry points over a folder holding ``students`` and ``electives``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.jobs.concurrent import run_concurrently
from tablewise.plans import enrolment as plan
from tablewise.session import job_folder
from tablewise.sources.sinks import Run, write_table, written_counts
from tablewise.sources.tables import read_table, validate_schema


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    students = validate_schema(read_table(spark, folder, "students"), "students")
    electives = validate_schema(read_table(spark, folder, "electives"), "electives")
    return students, electives


def inner(spark: SparkSession, folder: str) -> DataFrame:
    return plan.enrolment(*_inputs(spark, folder), "inner")


def left(spark: SparkSession, folder: str) -> DataFrame:
    return plan.enrolment(*_inputs(spark, folder), "left")


def right(spark: SparkSession, folder: str) -> DataFrame:
    return plan.enrolment(*_inputs(spark, folder), "right")


def full(spark: SparkSession, folder: str) -> DataFrame:
    return plan.enrolment(*_inputs(spark, folder), "full")


def join_on_renamed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return plan.join_on_renamed_keys(*_inputs(spark, folder))


def course_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.course_counts(*_inputs(spark, folder))


def enrolment_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four joins and return ``join_kind, n_rows`` for each."""
    students, electives = _inputs(spark, folder)
    run = Run(spark, job_folder(spark, "enrolment_run", folder))
    kinds = ("inner", "left", "right", "full")
    paths = {kind: run.path(kind) for kind in kinds}

    def writer(kind: str):
        return lambda: write_table(plan.enrolment(students, electives, kind), paths[kind])

    run_concurrently(*[writer(k) for k in kinds])
    run.commit()
    return written_counts(spark, paths, label="join_kind")
