"""Tests for neighbour recommendations: edge-case ratings and shuffle-free candidate scoring."""

import math
import random

import pytest

from matinee.jobs import sql_statements
from matinee.plans.similarity import by_overlap
from matinee.plans.similarity.by_overlap import neighbour_recommendations
from matinee.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_rows,
    write_tables,
)

MOVIES = [(movie, None, None) for movie in range(60)]


def make_recommendation_requests(users):
    return [
        (i, None, "/recommendation", None, None, user) for i, user in enumerate(users)
    ]


def test_candidates_are_scored_in_small_partitions_without_shuffle(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr("matinee.operators.partitioning.ROWS_PER_TASK", 500)
    rng = random.Random(2)
    ratings = [
        (u, movie, 5.0, None) for u in range(100) for movie in rng.sample(range(60), 5)
    ]
    data_dir = write_tables(
        tmp_path,
        movies=MOVIES,
        ratings=ratings,
        requests=make_recommendation_requests(range(100)),
    )
    result = neighbour_recommendations(spark, data_dir)
    assert max(count_shuffled_rows(result)) <= len(ratings)
    assert result.rdd.getNumPartitions() == 20
    assert not set(result.inputFiles()) & set(
        Dataset(spark, data_dir).ratings.inputFiles()
    )
    assert_matches_sql(result, data_dir, sql_statements()["neighbour_recommendations"])


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_rated_movies_are_excluded_and_only_finite_ratings_count_as_likes(
    spark, tmp_path, monkeypatch, no_broadcast, max_broadcast
):
    monkeypatch.setattr(by_overlap, "MAX_BROADCAST_NEIGHBOURS", max_broadcast)
    other_user_rows = [(2, movie, 5.0) for movie in (1, 2, 3, 4, 5, 6, 99)]
    liked_rows = [(1, 1, 4.0), (1, 1, 4.0), (1, 1, math.nan), (1, 2, 1.0), (1, 2, 5.0)]
    edge_case_rows = [
        (1, 3, None),
        (1, 4, math.inf),
        (1, None, 5.0),
        (1, 99, 5.0),
        (None, 5, 5.0),
    ]
    ratings = [(*row, None) for row in other_user_rows + liked_rows + edge_case_rows]
    requests = make_recommendation_requests([1, 1, 2, 3, None])
    data_dir = write_tables(tmp_path, movies=MOVIES, ratings=ratings, requests=requests)
    assert_same_rows(
        neighbour_recommendations(spark, data_dir), [(1, 1, 5, 2, 1), (1, 2, 6, 2, 1)]
    )


def test_returns_no_recommendations_without_ratings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, movies=MOVIES, requests=make_recommendation_requests([1])
    )
    assert neighbour_recommendations(spark, data_dir).isEmpty()
