"""Staff entry points over a folder holding ``employees.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.plans import staff as plan
from tablewise.session import job_folder
from tablewise.sources.sinks import Run, write_table
from tablewise.sources.tables import read_table, validate_schema


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return validate_schema(read_table(spark, folder, "employees"), "employees")


def salary_rank(spark: SparkSession, folder: str) -> DataFrame:
    return plan.salary_rank(_employees(spark, folder))


def same_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    return plan.same_birth_year(_employees(spark, folder))


def school_avg_salary(spark: SparkSession, folder: str) -> DataFrame:
    return plan.school_avg_salary(_employees(spark, folder))


def gap_to_next_salary(spark: SparkSession, folder: str) -> DataFrame:
    return plan.gap_to_next_salary(_employees(spark, folder))


def salary_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched staff table and return the written copy."""
    run = Run(spark, job_folder(spark, "staff_salary_analytics", folder))
    table = write_table(plan.salary_analytics(_employees(spark, folder)), run.path("employees"))
    run.commit()
    return table


def sector_top_earners(spark: SparkSession, folder: str) -> DataFrame:
    return plan.sector_top_earners(_employees(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return plan.preview_by_name(_employees(spark, folder), n)
