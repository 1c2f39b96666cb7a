"""Tests that the initial load avoids redundant reads and writes complete, sorted tables."""

import math
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from matinee.operators import joins
from matinee.plans.loading.daily import DeliveryTables, apply_daily_deliveries
from matinee.sources.dataset import Dataset
from matinee.storage import tables
from matinee.storage.scratch import materialize_unless_file_scan
from tests.support import (
    USABLE_RATINGS_SQL,
    assert_matches_sql,
    assert_same_rows,
    record_calls,
    utc,
    write_tables,
)

CURRENT_RATINGS_SQL = f"""
    FROM {USABLE_RATINGS_SQL} QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""
REVIEW_COUNTS_SQL = f"""
    SELECT movie_id, count(*) FILTER (rating >= 4) AS positive_count,
        count(*) FILTER (rating < 4) AS negative_count
    FROM ({CURRENT_RATINGS_SQL}) JOIN movie_tags USING (user_id, movie_id) GROUP BY movie_id"""


def write_initial_input(data_dir, n_repeats=0, **line_tables):
    """Write input with nulls, duplicates and invalid ratings. `n_repeats` makes one pair a hot key."""
    pairs = (
        [(i % 97, i % 5) for i in range(600)]
        + [(7, 1)] * n_repeats
        + [(None, 1), (1, None)]
    )
    rating_values = [1.0, 3.5, 4.0, 5.0, None, math.nan, math.inf]
    timestamps = [None, utc("2020-01-01"), utc("2021-01-01")]
    return write_tables(
        data_dir,
        movies=[(9, "Film", "Drama")],
        ratings=[
            (*pair, rating_values[i % 7], timestamps[i % 3])
            for i, pair in enumerate(pairs)
        ]
        + [(500, 9, 5.0, None)] * 2,
        movie_tags=[(*pair, None, None) for pair in [*pairs[300:], (500, 9), (500, 9)]],
        **line_tables,
    )


def test_input_is_probed_for_skew_once_and_not_materialized(
    spark, tmp_path, monkeypatch, tiny_limits
):
    # The input line is synthetic test data.
    data_dir = write_initial_input(tmp_path, rating_lines=[(1, 1, "500,9,2.0,100")])
    probe_calls = record_calls(monkeypatch, joins, "_largest_keys")
    materialize_calls = record_calls(monkeypatch, tables, "materialize")
    assert_same_rows(apply_daily_deliveries(spark, data_dir), [(1, 9, 0, 2, -2, 2)])
    # One skew probe each for ratings, tags and the three raw line tables.
    assert len({probe_df.semanticHash() for probe_df, _ in probe_calls}) == 5
    assert not materialize_calls


@pytest.mark.parametrize("n_repeats", [0, 400])
def test_initial_tables_are_complete_and_sorted_by_user(
    spark, tmp_path, tiny_limits, n_repeats
):
    data_dir = write_initial_input(tmp_path / "in", n_repeats)
    output_dir = tmp_path / "out"
    assert apply_daily_deliveries(spark, data_dir, str(output_dir)).isEmpty()
    output_tables = DeliveryTables(spark, str(output_dir))
    assert_matches_sql(output_tables.read("ratings"), data_dir, CURRENT_RATINGS_SQL)
    assert_matches_sql(output_tables.read("tags"), data_dir, "FROM movie_tags")
    assert_matches_sql(output_tables.read("review_counts"), data_dir, REVIEW_COUNTS_SQL)
    for name in ("ratings", "tags"):
        files = sorted(output_dir.glob(f"{name}/*/*.parquet"))
        users = [
            user
            for file in files
            for user in pq.read_table(file)["user_id"].drop_null()
        ]
        assert users and all(a.as_py() <= b.as_py() for a, b in pairwise(users))


def test_deliveries_apply_to_empty_tables(spark, tmp_path, tiny_limits):
    # The input lines are synthetic test data.
    data_dir = write_tables(
        tmp_path,
        movie_lines=[(1, 1, "9,Film,Drama")],
        rating_lines=[(1, 1, "1,9,4.0,100")],
        tag_lines=[(1, 2, "1,9,,100")],
    )
    assert_same_rows(apply_daily_deliveries(spark, data_dir), [(2, 9, 1, 0, 1, 0)])


def test_materializes_derived_data_but_not_file_scans(spark, tmp_path):
    ratings_df = Dataset(spark, write_initial_input(tmp_path)).ratings
    assert materialize_unless_file_scan(ratings_df) is ratings_df
    assert not set(
        materialize_unless_file_scan(ratings_df.distinct()).inputFiles()
    ) & set(ratings_df.inputFiles())
