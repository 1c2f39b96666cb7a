"""Scalability tests: model fits share work, and task count, not task size, grows with the ratings."""

import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.analysis.recommend import SeedGenreRecommender
from matinee.analysis.reviews import review_counts
from matinee.jobs import sql_statements
from matinee.models import factors, online, training
from matinee.models.blocks import RatingBlock, BlockSide, PairWeights
from matinee.models.solver import LeastSquaresSolver
from matinee.models.viewing import ViewingSettings, fit_viewings
from matinee.plans.audience.profiles import user_genre_profile, user_seed_genres
from matinee.plans.loading.validation import validate_ratings
from matinee.plans.scoring.evaluation import cold_start_report
from matinee.plans.scoring.lists import movie_target_users, recommend_all_users
from matinee.plans.training import next_movies
from matinee.plans.training.rating_model import fold_in_new_users, train_rating_model
from matinee.plans.training.release import release_rating_model
from matinee.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    record_calls,
    create_df,
    run_sql,
    utc,
    write_tables,
)

N_RATINGS, ROWS_PER_TASK = 2_000, 50


@pytest.fixture(scope="module")
def rated_data(tmp_path_factory):
    """Write skewed ratings: 20% from one user and another 20% from users with a single rating."""
    rng = np.random.default_rng(5)

    def make_rating(i):
        user = {0: 0, 1: 1_000 + i}.get(i % 5, rng.integers(1, 300))
        return (
            user,
            rng.integers(40),
            rng.integers(1, 11) / 2,
            utc(f"{2020 + i % 9 // 2}-06-01"),
        )

    return write_tables(
        tmp_path_factory.mktemp("rated"),
        ratings=[make_rating(i) for i in range(N_RATINGS)],
        movies=[
            (i, f"Film {i}", ["Drama", "Drama|War", None][i % 3]) for i in range(38)
        ],
        user_factors=[(i, rng.integers(4, size=10).tolist()) for i in range(250)],
        movie_factors=[(i, rng.integers(4, size=10).tolist()) for i in range(2, 40)],
    )


def assert_same_model(actual, expected):
    for actual_df, expected_df in (
        (actual.users, expected.users),
        (actual.movies, expected.movies),
    ):
        assert dict(actual_df.collect()) == {
            i: pytest.approx(x, abs=1e-4) for i, x in expected_df.collect()
        }


def test_viewing_model_tuning_builds_training_set_once(spark, rated_data, monkeypatch):
    for choices in ("REGULARISATION_CHOICES", "CONFIDENCE_CHOICES"):
        monkeypatch.setattr(next_movies, choices, (0.5,))
    init_calls = record_calls(monkeypatch, training.TrainingSet, "__init__")
    assert next_movies.tune_viewing_model(spark, rated_data).count() == 2
    assert len(init_calls) == 1


def test_viewing_weights_match_in_block_and_join_paths(spark, rated_data, monkeypatch):
    viewings_df = (
        Dataset(spark, rated_data).ratings.select("user_id", "movie_id").distinct()
    )
    monkeypatch.setattr(
        "matinee.models.viewing.Settings", partial(training.Settings, iterations=2)
    )
    block_model = fit_viewings(viewings_df, ViewingSettings(0.1, 7.0, 2.0))
    monkeypatch.setattr(training, "MAX_BROADCAST_MOVIES", 0)
    assert_same_model(
        block_model, fit_viewings(viewings_df, ViewingSettings(0.1, 7.0, 2.0))
    )


def test_scores_models_of_different_ranks_in_one_pass(spark, rated_data, monkeypatch):
    dataset = Dataset(spark, rated_data)
    high_rank = factors.FactorModel.stored_in(dataset)
    sliced_features = {"features": F.slice("features", 2, 3)}
    low_rank = factors.FactorModel(
        high_rank.users.withColumns(sliced_features),
        high_rank.movies.withColumns(sliced_features),
        3,
    )
    join_calls = record_calls(monkeypatch, factors, "skew_join")
    scored_df = factors.score_models([low_rank, high_rank], dataset.ratings)
    assert len(join_calls) == 2
    for index, model in enumerate([low_rank, high_rank]):
        assert_same_rows(
            scored_df.filter(f"model = {index}").drop("model"),
            model.score(dataset.ratings),
        )


@pytest.fixture
def small_tasks(spark, monkeypatch, no_broadcast, request):
    """Force small tasks and yield a check that a stage had far more than the session's default eight."""
    monkeypatch.setattr("matinee.operators.partitioning.ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr("matinee.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("matinee.operators.joins.HOT_KEY_ROWS", 100)
    sc = spark.sparkContext
    job_group = request.node.name
    sc.setLocalProperty("spark.jobGroup.id", job_group)

    def used_small_tasks():
        tracker = sc.statusTracker()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        )
        stages = filter(
            None, (tracker.getStageInfo(i) for job in jobs for i in job.stageIds)
        )
        return (
            max(stage.numTasks for stage in stages) >= 0.8 * N_RATINGS / ROWS_PER_TASK
        )

    yield used_small_tasks
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_seen_movie_exclusion_uses_small_tasks(spark, rated_data, small_tasks):
    result_df = recommend_all_users(spark, rated_data)
    assert_matches_sql(result_df, rated_data, sql_statements()["recommend_all_users"])
    assert small_tasks()


def test_past_rater_exclusion_uses_small_tasks(spark, rated_data, small_tasks):
    result_df = movie_target_users(spark, rated_data)
    assert_matches_sql(result_df, rated_data, sql_statements()["movie_target_users"])
    assert small_tasks()


def test_new_user_fold_in_uses_small_tasks(spark, rated_data, small_tasks):
    query = """
        SELECT user_id, count(*) AS n_ratings
        FROM ratings ANTI JOIN user_factors USING (user_id) JOIN movie_factors USING (movie_id)
        GROUP BY user_id"""
    fitted_df = fold_in_new_users(spark, rated_data)
    assert_matches_sql(fitted_df.select("user_id", "n_ratings"), rated_data, query)
    assert small_tasks()


def test_model_release_uses_small_tasks(spark, rated_data, tmp_path, small_tasks):
    factors.FactorModel.stored_in(Dataset(spark, rated_data)).save(str(tmp_path))
    release_df = release_rating_model(spark, rated_data, model_dir=str(tmp_path))
    assert release_df.filter("side = 'model'").first().n_ratings == N_RATINGS
    assert small_tasks()


def test_recommending_for_few_users_does_not_rescan_ratings(spark, rated_data):
    dataset = Dataset(spark, rated_data)
    users_df = create_df(spark, "user_id bigint", [(7,)])
    recommender = SeedGenreRecommender(
        factors.FactorModel.stored_in(dataset),
        dataset.ratings,
        dataset.movies,
        users_df,
    )
    assert not set(recommender.seen.inputFiles()) & set(dataset.ratings.inputFiles())
    assert [row.user_id for row in recommender.top_movies().collect()] == [7] * 5


def test_users_with_identical_single_rating_are_solved_once():
    user_idx = np.array([0, 1, 2, 3, 3])
    movie_idx = np.array([0, 0, 0, 0, 1])
    sums = 1 + np.array([4, 4, 2, 4, 1]) * 1j
    block, vector_idx = RatingBlock.of(
        user_idx, movie_idx, sums, np.full(4, -1), np.empty(0), 100
    )
    _, vectors = block.fit_users(
        np.array([[1.0], [2.0]]), LeastSquaresSolver(1, 1.0), PairWeights()
    )
    assert len(vectors) == 3
    assert vectors[vector_idx, 0] == pytest.approx([2, 2, 1, 6 / 7])


def test_viewing_history_uses_small_tasks(spark, rated_data, small_tasks):
    query = """
        SELECT DISTINCT user_id, movie_id FROM ratings SEMI JOIN movies USING (movie_id)
        WHERE rated_at < '2024-01-01'"""
    viewings_df = next_movies._count_views_before(
        Dataset(spark, rated_data), "2024-01-01"
    )
    assert_matches_sql(viewings_df, rated_data, query)
    assert small_tasks()


def test_padding_does_not_affect_normal_equations():
    rng = np.random.default_rng(6)
    target_idx = rng.zipf(1.1, 30_000) % 6_000
    fixed_idx = rng.integers(300, size=30_000)
    counts = rng.integers(1, 4, 30_000)
    totals = rng.normal(size=30_000)
    fixed_factors = rng.random((300, 3))
    x = fixed_factors[fixed_idx]
    contributions = counts, totals[:, None] * x, np.einsum("p,pi,pj->pij", counts, x, x)
    side = BlockSide.of(
        target_idx, fixed_idx, counts + totals * 1j, np.zeros(30_000, bool)
    )
    targets, *sums = map(
        np.concatenate,
        zip(*side.equations(fixed_factors, PairWeights(), 500), strict=True),
    )
    assert sorted(targets) == sorted(set(target_idx))
    for actual, contribution in zip(sums, contributions, strict=True):
        expected = np.zeros((6_000, *contribution.shape[1:]))
        np.add.at(expected, target_idx, contribution)
        assert np.allclose(actual, expected[targets])


def test_online_update_does_not_shuffle_per_user_equations(
    spark, rated_data, tmp_path, monkeypatch
):
    dataset = Dataset(spark, rated_data)

    def run_update(name):
        model = online.OnlineModel(spark, str(tmp_path / name))
        model.start_from(factors.FactorModel.stored_in(dataset))
        model.learn(dataset.ratings, 1)
        return model.current()

    equation_calls = record_calls(monkeypatch, online, "normal_equations")
    block_model = run_update("blocks")
    assert all("user_id" in fixed_df.columns for _, fixed_df, _ in equation_calls)
    monkeypatch.setattr(training, "MAX_BROADCAST_MOVIES", 0)
    assert_same_model(block_model, run_update("joins"))


def test_duplicate_detection_uses_small_tasks(spark, rated_data, small_tasks):
    result_df = validate_ratings(spark, rated_data)
    assert_matches_sql(result_df, rated_data, sql_statements()["validate_ratings"])
    assert small_tasks()


def test_genre_profile_aggregation_uses_small_tasks(spark, rated_data, small_tasks):
    result_df = user_genre_profile(spark, rated_data)
    assert_matches_sql(result_df, rated_data, sql_statements()["user_genre_profile"])
    assert small_tasks()


def test_cold_start_rating_counts_use_small_tasks(spark, rated_data, small_tasks):
    result_df = cold_start_report(spark, rated_data)
    assert_matches_sql(result_df, rated_data, sql_statements()["cold_start_report"])
    assert small_tasks()


def test_seed_genre_counts_use_small_tasks(spark, rated_data, small_tasks):
    result_df = user_seed_genres(spark, rated_data)
    assert_matches_sql(result_df, rated_data, sql_statements()["user_seed_genres"])
    assert small_tasks()


@pytest.mark.parametrize("n_repeats", [0, 300])
def test_review_counts_use_small_tasks(spark, rated_data, small_tasks, n_repeats):
    """The nonzero `n_repeats` case makes one (user, movie) pair a hot key."""
    tag_rows = (
        [(i % 90, i % 41) for i in range(400)]
        + [(0, 1)] * n_repeats
        + [(None, 1), (0, None)]
    )
    tags_df = create_df(spark, "user_id bigint, movie_id bigint", tag_rows)
    query = """
        SELECT movie_id, count(*) FILTER (rating >= 4) AS positive_count,
            count(*) FILTER (rating < 4) AS negative_count
        FROM ratings JOIN tags USING (user_id, movie_id) GROUP BY movie_id"""
    counts_df = review_counts(Dataset(spark, rated_data).ratings, tags_df)
    assert_same_rows(counts_df, run_sql(rated_data, query, tags=tags_df.toArrow()))
    assert small_tasks()


def test_builds_rating_blocks_without_materializing_pairs(
    spark, rated_data, monkeypatch
):
    ratings_df = Dataset(spark, rated_data).ratings
    settings = training.Settings(iterations=2)
    model_from_pairs = training.TrainingSet(training.rated_pairs(ratings_df)).fit(
        settings
    )
    materialize_calls = record_calls(monkeypatch, training, "materialize")
    assert_same_model(training.fit_ratings(ratings_df, settings), model_from_pairs)
    assert not any(
        {"user_id", "movie_id"} <= set(df.columns) for (df,) in materialize_calls
    )


def test_aggregates_hot_user_duplicates_before_building_blocks(
    spark, rated_data, small_tasks, monkeypatch
):
    ratings_df = Dataset(spark, rated_data).ratings
    block_calls = record_calls(monkeypatch, training.HistoryBlocks, "of")
    training.TrainingSet.of_ratings(ratings_df)
    assert (
        block_calls[0][0].count()
        == ratings_df.select("user_id", "movie_id").distinct().count()
    )


def find_fixed_user_shuffles(df, capsys):
    """Find planned shuffles on `user_id` that use the session's partition count regardless of size."""
    df.explain()
    return re.findall(
        r"hashpartitioning.*user_id.*ENSURE_REQUIREMENTS", capsys.readouterr().out
    )


def test_trained_user_rating_counts_use_small_tasks(
    spark, rated_data, small_tasks, capsys
):
    query = """
        SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings FROM ratings GROUP BY id
        UNION ALL SELECT 'movie', movie_id, count(*) FROM ratings GROUP BY movie_id"""
    trained_df = train_rating_model(spark, rated_data)
    assert not find_fixed_user_shuffles(trained_df, capsys)
    assert_matches_sql(trained_df.drop("features"), rated_data, query)


def test_distinct_cold_start_user_counts_use_small_tasks(
    spark, rated_data, small_tasks, capsys
):
    result_df = cold_start_report(spark, rated_data)
    assert not find_fixed_user_shuffles(result_df, capsys)
    assert_matches_sql(result_df, rated_data, sql_statements()["cold_start_report"])
