"""Staff register: salary rank, same-year colleagues, school means and salary gaps.

Input is ``employees`` (``employee_id, name, birth_year, school, sector, salary``).
Each analysis keeps every row and column and adds one.  Sectors are few and one may
hold a large share of all staff, so nothing windows raw rows by sector: every added
column is computed on an aggregate (one row per sector and salary, per sector and
birth year, or per school) and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.groups import (
    attach_group_aggregates,
    gap_expression,
    join_back,
    keep_group_max,
    rank_by_value,
    value_steps,
    with_gap_to_next,
)
from tablewise.operators.ordering import preview

EMPLOYEE_COLUMNS = ["employee_id", "name", "birth_year", "school", "sector", "salary"]


def salary_rank(df: DataFrame) -> DataFrame:
    """``salary_rank``: 1 + staff of the same sector with a strictly higher salary."""
    return rank_by_value(df, ["sector"], "salary", name="salary_rank").select(
        *EMPLOYEE_COLUMNS, "salary_rank"
    )


def same_birth_year(df: DataFrame) -> DataFrame:
    """``same_birth_year``: staff of the same sector born the same year, self included."""
    return attach_group_aggregates(
        df, ["sector", "birth_year"], [F.count(F.lit(1)).alias("same_birth_year")]
    ).select(*EMPLOYEE_COLUMNS, "same_birth_year")


def school_avg_salary(df: DataFrame) -> DataFrame:
    """``school_avg_salary``: mean salary of everyone from the same school."""
    return attach_group_aggregates(
        df, ["school"], [F.avg("salary").alias("school_avg_salary")]
    ).select(*EMPLOYEE_COLUMNS, "school_avg_salary")


def gap_to_next_salary(df: DataFrame) -> DataFrame:
    """``salary_gap``: next salary up in the sector minus one's own; 0.0 at the top.

    Order within a sector is salary, then name, then employee id.  Among equal
    salaries every employee but the last gets 0.0, and the last gets the distance to
    the next higher salary, so only one row per (sector, salary) needs a neighbour.
    """
    return with_gap_to_next(
        df, ["sector"], "salary", _TIEBREAK, name="salary_gap"
    ).select(*EMPLOYEE_COLUMNS, "salary_gap")


_TIEBREAK = ["name", "employee_id"]


def salary_analytics(df: DataFrame) -> DataFrame:
    """All four added columns in one table; rank and gap share one aggregate."""
    steps = value_steps(df, ["sector"], "salary", _TIEBREAK).withColumnRenamed(
        "_rank_desc", "salary_rank"
    ).drop("_n")
    peers = df.groupBy("sector", "birth_year").agg(F.count(F.lit(1)).alias("same_birth_year"))
    schools = df.groupBy("school").agg(F.avg("salary").alias("school_avg_salary"))
    out = join_back(df, steps, ["sector", "salary"])
    out = join_back(out, peers, ["sector", "birth_year"])
    out = join_back(out, schools, ["school"])
    return out.select(
        *EMPLOYEE_COLUMNS,
        "salary_rank",
        "same_birth_year",
        "school_avg_salary",
        gap_expression("salary", _TIEBREAK).alias("salary_gap"),
    )


def sector_top_earners(df: DataFrame) -> DataFrame:
    """Per sector, every employee with the sector's highest salary; ties kept.

    Sectors are few, so the sector maxima are broadcast and the rows filtered in
    place rather than gathered per sector.
    """
    return keep_group_max(df, ["sector"], "salary", few_groups=True).select(*EMPLOYEE_COLUMNS)


def preview_by_name(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` employees by name (code-point order), then employee id."""
    return preview(df, [F.col("name").asc(), F.col("employee_id").asc()], n).select(
        *EMPLOYEE_COLUMNS
    )


# --- DuckDB statements of the same results, over the raw table ``employees`` ---

SALARY_RANK_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY sector ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM employees
"""

SAME_BIRTH_YEAR_SQL = """
SELECT *, count(*) OVER (PARTITION BY sector, birth_year) AS same_birth_year FROM employees
"""

SCHOOL_AVG_SALARY_SQL = """
SELECT *, avg(salary) OVER (PARTITION BY school) AS school_avg_salary FROM employees
"""

GAP_TO_NEXT_SALARY_SQL = """
SELECT *, coalesce(lead(salary) OVER (PARTITION BY sector ORDER BY salary, name, employee_id) - salary, 0.0)
         AS salary_gap
FROM employees
"""

SALARY_ANALYTICS_SQL = """
SELECT *,
  CAST(rank() OVER (PARTITION BY sector ORDER BY salary DESC) AS INTEGER) AS salary_rank,
  count(*) OVER (PARTITION BY sector, birth_year) AS same_birth_year,
  avg(salary) OVER (PARTITION BY school) AS school_avg_salary,
  coalesce(lead(salary) OVER (PARTITION BY sector ORDER BY salary, name, employee_id) - salary, 0.0)
    AS salary_gap
FROM employees
"""

SECTOR_TOP_EARNERS_SQL = """
SELECT * FROM employees e
WHERE salary = (SELECT max(salary) FROM employees e2 WHERE e2.sector = e.sector)
"""

PREVIEW_ROWS_SQL = "SELECT * FROM employees ORDER BY name, employee_id LIMIT 20"
