"""Every analysis with an exact result equals its DuckDB statement, on the regular
tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tablewise.jobs import enrolment, football, notes, retail, staff, vehicles
from tablewise.plans import baskets, league
from tablewise.plans import enrolment as enrolment_sql
from tablewise.plans import football as football_sql
from tablewise.plans import notes as notes_sql
from tablewise.plans import retail as retail_sql
from tablewise.plans import staff as staff_sql
from tablewise.plans import vehicles as vehicles_sql
from tests.conftest import assert_matches_sql

# (job, statement, compare order)
CASES = {
    "drop_header": (football.drop_header_lines, football_sql.DROP_HEADER_SQL, False),
    "parse": (football.parsed_matches, football_sql.PARSE_SQL, False),
    "rejects": (football.rejected_lines, football_sql.REJECTS_SQL, False),
    "top_scoring_teams": (football.top_scoring_teams, football_sql.TOP_SCORING_TEAMS_SQL, True),
    "tournament_year_stats": (
        football.tournament_year_stats,
        football_sql.TOURNAMENT_YEAR_STATS_SQL,
        True,
    ),
    "team_year_goals": (football.team_year_goals, football_sql.TEAM_YEAR_GOALS_SQL, False),
    "head_to_head": (football.head_to_head, football_sql.HEAD_TO_HEAD_SQL, False),
    "team_records": (football.team_records, football_sql.TEAM_RECORDS_SQL, False),
    "tournament_leaders": (football.tournament_leaders, football_sql.TOURNAMENT_LEADERS_SQL, False),
    "year_team_rank": (football.year_team_rank, football_sql.YEAR_TEAM_RANK_SQL, False),
    "results_run": (football.results_run, football_sql.RESULTS_RUN_SQL, True),
    "longest_unbeaten": (football.longest_unbeaten, league.LONGEST_UNBEATEN_SQL, False),
    "goal_scorers_run": (football.goal_scorers_run, football_sql.GOAL_SCORERS_RUN_SQL, False),
    "score_mismatches": (football.score_mismatches, football_sql.SCORE_MISMATCHES_SQL, False),
    "spend_subtotals": (retail.spend_subtotals, retail_sql.SPEND_SUBTOTALS_SQL, False),
    "buyer_suggestions": (retail.buyer_suggestions, baskets.BUYER_SUGGESTIONS_SQL, False),
    "cleaned": (vehicles.cleaned, vehicles_sql.CLEAN_SQL, False),
    "within_reach": (vehicles.within_reach, vehicles_sql.WITHIN_REACH_SQL, False),
    "bought_together": (retail.bought_together, baskets.BOUGHT_TOGETHER_SQL, False),
    "file_word_scores": (notes.file_word_scores, notes_sql.FILE_WORD_SCORES_SQL, False),
    "top_cities": (vehicles.top_cities_by_substring, vehicles_sql.TOP_CITIES_BY_SUBSTRING_SQL, True),
    "city_counts": (vehicles.city_counts_for_make, vehicles_sql.CITY_COUNTS_FOR_MAKE_SQL, True),
    "county_avg": (vehicles.county_avg_model_year, vehicles_sql.COUNTY_AVG_MODEL_YEAR_SQL, True),
    "extremes": (vehicles.county_year_extremes, vehicles_sql.COUNTY_YEAR_EXTREMES_SQL, True),
    "model_share": (vehicles.model_share_by_county, vehicles_sql.MODEL_SHARE_BY_COUNTY_SQL, True),
    "top_share": (vehicles.top_share_county, vehicles_sql.TOP_SHARE_COUNTY_SQL, True),
    "model_avg_age": (vehicles.model_avg_age, vehicles_sql.MODEL_AVG_AGE_SQL, True),
    "city_top_make": (vehicles.city_top_make, vehicles_sql.CITY_TOP_MAKE_SQL, False),
    "county_make_rank": (vehicles.county_make_rank, vehicles_sql.COUNTY_MAKE_RANK_SQL, False),
    "dedupe": (vehicles.deduplicated, vehicles_sql.DEDUPE_SQL, False),
    "range_by_make": (vehicles.range_by_make, vehicles_sql.RANGE_BY_MAKE_SQL, False),
    "registrations_run": (vehicles.registrations_run, vehicles_sql.REGISTRATIONS_RUN_SQL, True),
    "single_avg": (retail.single_buyer_avg_spend, retail_sql.SINGLE_BUYER_AVG_SPEND_SQL, True),
    "top_segment": (retail.product_top_segment, retail_sql.PRODUCT_TOP_SEGMENT_SQL, True),
    "top_segment_join": (
        retail.product_top_segment_join,
        retail_sql.PRODUCT_TOP_SEGMENT_JOIN_SQL,
        True,
    ),
    "occupation_counts": (
        retail.occupation_product_counts,
        retail_sql.OCCUPATION_PRODUCT_COUNTS_SQL,
        True,
    ),
    "top_product": (retail.top_product, retail_sql.TOP_PRODUCT_SQL, True),
    "top_product_labelled": (retail.top_product_labelled, retail_sql.TOP_PRODUCT_LABELLED_SQL, True),
    "top_product_one": (retail.top_product_one, retail_sql.TOP_PRODUCT_ONE_SQL, False),
    "top_category": (retail.top_category, retail_sql.TOP_CATEGORY_SQL, True),
    "category_and_product": (
        retail.top_category_and_product,
        retail_sql.TOP_CATEGORY_AND_PRODUCT_SQL,
        False,
    ),
    "gender_gap": (retail.gender_gap, retail_sql.GENDER_GAP_SQL, True),
    "gender_gap_join": (retail.gender_gap_join, retail_sql.GENDER_GAP_JOIN_SQL, True),
    "category_gender_gap": (retail.category_gender_gap, retail_sql.CATEGORY_GENDER_GAP_SQL, False),
    "single_share": (retail.single_share_by_city, retail_sql.SINGLE_SHARE_BY_CITY_SQL, False),
    "category_spend": (retail.category_spend, retail_sql.CATEGORY_SPEND_SQL, False),
    "user_spend_rank": (retail.user_spend_rank, retail_sql.USER_SPEND_RANK_SQL, False),
    "purchases_run": (retail.purchases_run, retail_sql.PURCHASES_RUN_SQL, True),
    "csv_strings": (retail.csv_roundtrip_strings, retail_sql.CSV_ROUNDTRIP_STRINGS_SQL, False),
    "csv_inferred": (retail.csv_roundtrip_inferred, retail_sql.CSV_ROUNDTRIP_INFERRED_SQL, False),
    "line_count": (notes.line_count, notes_sql.LINE_COUNT_SQL, False),
    "first_line": (notes.first_line, notes_sql.FIRST_LINE_SQL, False),
    "lines_containing": (notes.lines_containing, notes_sql.LINES_CONTAINING_SQL, False),
    "keyword_lines": (notes.keyword_line_counts, notes_sql.KEYWORD_LINE_COUNTS_SQL, False),
    "max_tokens": (notes.max_tokens_per_line, notes_sql.MAX_TOKENS_PER_LINE_SQL, False),
    "word_counts": (notes.word_counts, notes_sql.WORD_COUNTS_SQL, False),
    "word_lookup": (notes.word_lookup, notes_sql.WORD_LOOKUP_SQL, False),
    "words_with_count": (notes.words_with_count, notes_sql.WORDS_WITH_COUNT_SQL, False),
    "word_or_count": (notes.word_or_count, notes_sql.WORD_OR_COUNT_SQL, False),
    "top_words": (notes.top_words, notes_sql.TOP_WORDS_SQL, True),
    "text_roundtrip": (notes.text_roundtrip, notes_sql.TEXT_ROUNDTRIP_SQL, False),
    "notes_run": (notes.notes_run, notes_sql.NOTES_RUN_SQL, True),
    "salary_rank": (staff.salary_rank, staff_sql.SALARY_RANK_SQL, False),
    "same_birth_year": (staff.same_birth_year, staff_sql.SAME_BIRTH_YEAR_SQL, False),
    "school_avg": (staff.school_avg_salary, staff_sql.SCHOOL_AVG_SALARY_SQL, False),
    "salary_gap": (staff.gap_to_next_salary, staff_sql.GAP_TO_NEXT_SALARY_SQL, False),
    "salary_analytics": (staff.salary_analytics, staff_sql.SALARY_ANALYTICS_SQL, False),
    "top_earners": (staff.sector_top_earners, staff_sql.SECTOR_TOP_EARNERS_SQL, False),
    "preview": (staff.preview_rows, staff_sql.PREVIEW_ROWS_SQL, True),
    "inner": (enrolment.inner, enrolment_sql.ENROLMENT_INNER_SQL, False),
    "left": (enrolment.left, enrolment_sql.ENROLMENT_LEFT_SQL, False),
    "right": (enrolment.right, enrolment_sql.ENROLMENT_RIGHT_SQL, False),
    "full": (enrolment.full, enrolment_sql.ENROLMENT_FULL_SQL, False),
    "renamed_keys": (enrolment.join_on_renamed_keys, enrolment_sql.JOIN_ON_RENAMED_KEYS_SQL, False),
    "course_counts": (enrolment.course_counts, enrolment_sql.COURSE_COUNTS_SQL, False),
    "enrolment_run": (enrolment.enrolment_run, enrolment_sql.ENROLMENT_RUN_SQL, True),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql, ordered = CASES[name]
    folder = f"{data_dir}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql, ordered)
