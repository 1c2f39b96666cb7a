"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from matinee.jobs import all_jobs, sql_statements
from tests.support import assert_matches_sql

JOBS, STATEMENTS = all_jobs(), sql_statements()

parametrize_jobs = pytest.mark.parametrize("name", sorted(STATEMENTS))


@pytest.mark.parametrize(
    "name",
    [
        "title_profile",
        "genre_top_movies",
        "user_tendency",
        "stored_model_recommendations",
    ],
)
def test_core_jobs_match_sql_on_medium_data(spark, medium_data, name):
    assert_matches_sql(JOBS[name](spark, medium_data), medium_data, STATEMENTS[name])


@pytest.mark.sweep
@parametrize_jobs
def test_jobs_match_sql_on_small_data(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), small_data, STATEMENTS[name])


@parametrize_jobs
def test_jobs_match_sql_on_edge_cases_with_all_keys_salted_and_split(
    spark, awkward_data, tiny_limits, name
):
    assert_matches_sql(JOBS[name](spark, awkward_data), awkward_data, STATEMENTS[name])
