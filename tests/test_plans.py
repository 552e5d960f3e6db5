"""Physical plans: built-in expressions only, pushed-down scans, bounded top-k."""

from __future__ import annotations

import pytest

from tablewise.jobs import enrolment, football, notes, retail, staff, vehicles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    football.drop_header_lines,
    football.rejected_lines,
    football.top_scoring_teams,
    football.tournament_year_stats,
    football.team_year_goals,
    football.team_records,
    football.head_to_head,
    football.tournament_leaders,
    football.year_team_rank,
    vehicles.top_cities_by_substring,
    vehicles.city_counts_for_make,
    vehicles.county_avg_model_year,
    vehicles.county_year_extremes,
    vehicles.model_share_by_county,
    vehicles.top_share_county,
    vehicles.model_avg_age,
    vehicles.city_top_make,
    vehicles.county_make_rank,
    vehicles.range_by_make,
    retail.single_buyer_avg_spend,
    retail.product_top_segment,
    retail.product_top_segment_join,
    retail.occupation_product_counts,
    retail.top_product,
    retail.top_product_labelled,
    retail.top_product_one,
    retail.top_category,
    retail.top_category_and_product,
    retail.gender_gap,
    retail.gender_gap_join,
    retail.category_gender_gap,
    retail.single_share_by_city,
    retail.user_spend_rank,
    retail.category_spend,
    retail.distinct_buyers_approx,
    retail.purchase_median_approx,
    notes.line_count,
    notes.first_line,
    notes.lines_containing,
    notes.keyword_line_counts,
    notes.max_tokens_per_line,
    notes.word_counts,
    notes.word_lookup,
    notes.words_with_count,
    notes.word_or_count,
    notes.top_words,
    staff.salary_rank,
    staff.same_birth_year,
    staff.school_avg_salary,
    staff.gap_to_next_salary,
    staff.sector_top_earners,
    staff.preview_rows,
    enrolment.inner,
    enrolment.left,
    enrolment.right,
    enrolment.full,
    enrolment.join_on_renamed_keys,
    enrolment.course_counts,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: f"{j.__module__.split('.')[-1]}.{j.__name__}")
def test_plans_stay_in_the_jvm_and_windows_are_partitioned(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    for line in text.splitlines():
        if line.lstrip(" :+-").startswith("Window ["):
            assert "], [], [" not in line, line
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_is_a_bounded_take(spark, data_dir):
    df = football.top_scoring_teams(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in plan_text(df)


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    df = vehicles.city_counts_for_make(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(make), EqualTo(make,BMW)]" in text
    assert "ReadSchema: struct<city:string,make:string>" in text


def test_group_winners_limit_before_the_shuffle(spark, data_dir):
    df = retail.top_category(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in plan_text(df)


def test_staff_ranks_do_not_window_raw_rows(spark, data_dir):
    from tablewise.plans import staff as staff_plan
    from tablewise.sources.tables import read_table

    employees = read_table(spark, f"{data_dir}/sf0.001", "employees")
    from tablewise.operators.groups import value_steps

    steps = value_steps(employees, ["sector"], "salary", ["name", "employee_id"])
    opt = steps._jdf.queryExecution().optimizedPlan().toString()
    # the windows run over the per-(sector, salary) aggregate
    assert "Aggregate" in opt.split("Window")[-1]
    final = plan_text(staff_plan.salary_rank(employees))
    assert "Window" not in final and "BroadcastHashJoin" in final
