"""Model tests. Exact values are unspecified, so these check coverage, invariants and accuracy."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from matinee.functions.stars import is_valid_rating
from matinee.jobs import sql_statements
from matinee.models import solver, training
from matinee.models.factors import FactorModel, rmse, load_settings
from matinee.models.online import ANCHOR_WEIGHT, OnlineModel
from matinee.plans.scoring.lists import stored_model_recommendations
from matinee.plans.training.next_movies import (
    implicit_recommendations,
    tune_viewing_model,
)
from matinee.plans.training.rating_model import (
    fold_in_new_users,
    holdout_predictions,
    model_quality,
    train_rating_model,
    tune_rating_model,
    user_recommendations,
)
from matinee.plans.training.release import release_rating_model
from matinee.session import session_defaults
from matinee.sources.dataset import Dataset
from matinee.storage.tables import Output
from matinee.streaming.model import stream_model_updates
from tests.awkward import generate_edge_case_tables
from tests.support import (
    USABLE_RATINGS_SQL,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    fetch_sql_row,
    fail_after_writes,
    utc,
    write_tables,
)

TRAIN_SQL = (
    f"(FROM {USABLE_RATINGS_SQL} WHERE rated_at ISNULL OR rated_at < '2024-01-01')"
)
HOLDOUT_SQL = f"""(
    FROM {USABLE_RATINGS_SQL} SEMI JOIN {TRAIN_SQL} USING (user_id) SEMI JOIN {TRAIN_SQL} USING (movie_id)
    WHERE rated_at >= '2024-01-01')"""
RATING_COUNTS_SQL = f"""
    SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings FROM {USABLE_RATINGS_SQL} GROUP BY ALL
    UNION ALL SELECT 'movie', movie_id, count(*) FROM {USABLE_RATINGS_SQL} GROUP BY ALL"""
BASELINE_RMSE_SQL = f"""
    SELECT sqrt(avg((rating - (SELECT avg(rating) FROM {TRAIN_SQL})) ** 2)) FROM {HOLDOUT_SQL}"""


def assert_optimal(vector, fixed_factors, ratings, regularisation=0.1, anchor=None):
    """Assert the KKT conditions: zero gradient at positive entries, non-negative at zero entries."""
    vector = np.array(vector)
    fixed_factors = np.array(fixed_factors)
    gradient = (
        fixed_factors.T @ (fixed_factors @ vector - ratings) / len(ratings)
        + regularisation * vector
    )
    if anchor is not None:
        gradient += ANCHOR_WEIGHT * (vector - anchor) / len(ratings)
    assert vector.min() >= 0 and gradient.min() > -1e-4
    assert np.abs(gradient * vector).max() < 1e-4


def test_every_id_has_factors_and_saved_model_serves_recommendations(
    spark, awkward_data, tmp_path
):
    vectors = train_rating_model(spark, awkward_data, str(tmp_path))
    assert_matches_sql(vectors.drop("features"), awkward_data, RATING_COUNTS_SQL)
    features = np.array([row.features for row in vectors.collect()])
    assert (
        features.shape[1] == 10 and np.isfinite(features).all() and features.min() >= 0
    )

    model_dir = str(tmp_path / "rating_model")
    model = FactorModel.load(spark, model_dir)
    expected = run_sql(
        awkward_data,
        sql_statements()["stored_model_recommendations"],
        user_factors=model.users.toArrow(),
        movie_factors=model.movies.toArrow(),
    )
    assert expected.num_rows
    assert_same_rows(
        user_recommendations(spark, awkward_data, model_dir=model_dir), expected
    )
    assert_same_rows(
        user_recommendations(spark, awkward_data), expected, tolerance=1e-4
    )


def test_model_has_low_training_error_over_all_ratings(spark, medium_data):
    n, stddev = fetch_sql_row(
        medium_data, f"SELECT count(*), stddev_pop(rating) FROM {USABLE_RATINGS_SQL}"
    )
    metrics = model_quality(spark, medium_data).first()
    assert (
        metrics.n == n and 0 < metrics.train_mae <= metrics.train_rmse <= 0.5 * stddev
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_model_is_independent_of_execution_plan_and_partitioning(
    spark, monkeypatch, implicit
):
    rng = np.random.default_rng(0)
    rows = [
        (
            rng.integers(400),
            rng.integers(1, 30) if i % 3 else 0,
            rng.integers(1, 11) / 2,
        )
        for i in range(1800)
    ]
    ratings = create_df(spark, "user_id bigint, movie_id bigint, rating double", rows)

    def fit_factors(seed=1):
        settings = training.Settings(4, iterations=2, seed=seed, implicit=implicit)
        model = training.fit_ratings(ratings, settings)
        return dict(model.users.collect()), dict(model.movies.collect())

    user_factors, movie_factors = fit_factors()
    if not implicit:
        hot_movie_samples = [
            (user_factors[user], rating) for user, movie, rating in rows if movie == 0
        ]
        assert_optimal(movie_factors[0], *zip(*hot_movie_samples, strict=True))
        assert fit_factors(seed=2)[1] != movie_factors
    monkeypatch.setattr(training, "PAIRS_PER_STEP", 7)
    monkeypatch.setattr(training, "MIN_PAIRS_PER_TASK", 5)
    for limit in (1000, 30, 5):
        monkeypatch.setattr(training, "MAX_BROADCAST_MOVIES", limit)
        for actual, expected in zip(
            fit_factors(), (user_factors, movie_factors), strict=True
        ):
            assert actual == {
                key: pytest.approx(x, abs=1e-4) for key, x in expected.items()
            }


@pytest.mark.parametrize("size", [5, 20])
def test_scoring_uses_stored_vector_dimension_and_rejects_mismatches(
    spark, tmp_path, size
):
    user_factors = [(1, [1.0] * size), (2, [1.0] * 10)]
    movie_factors = [(7, [1.0] * size)]
    dataset = Dataset(
        spark,
        write_tables(tmp_path, user_factors=user_factors, movie_factors=movie_factors),
    )
    model = FactorModel.stored_in(dataset)
    pair_schema = "user_id bigint, movie_id bigint"
    assert (
        model.score(create_df(spark, pair_schema, [(1, 7)])).first().prediction == size
    )
    with pytest.raises(PySparkException, match=f"must have {size} factors"):
        model.score(create_df(spark, pair_schema, [(2, 7)])).collect()


def test_release_is_reproducible_from_saved_model(spark, awkward_data, tmp_path):
    released = release_rating_model(spark, awkward_data, str(tmp_path)).toArrow()
    model_dir = str(tmp_path / "rating_model")
    assert_same_rows(
        release_rating_model(spark, awkward_data, model_dir=model_dir), released
    )
    metrics_sql = f"""
        SELECT CASE WHEN user_id NOTNULL THEN 'user' WHEN movie_id NOTNULL THEN 'movie'
               ELSE 'model' END, coalesce(user_id, movie_id),
               count(*), sqrt(avg(e * e)), avg(abs(e))
        FROM (
            SELECT user_id, movie_id, list_dot_product(u.features, m.features) - rating AS e
            FROM {USABLE_RATINGS_SQL}
            JOIN released u ON u.side = 'user' AND u.id = user_id
            JOIN released m ON m.side = 'movie' AND m.id = movie_id
        ) GROUP BY GROUPING SETS (user_id, movie_id, ())"""
    expected = run_sql(awkward_data, metrics_sql, released=released)
    assert_same_rows(
        released.drop(["features", "recommended"]), expected, tolerance=1e-5
    )

    recs_by_user = {
        row["id"]: row["recommended"]
        for row in released.to_pylist()
        if row["side"] == "user"
    }
    requested_recs = stored_model_recommendations(
        spark, awkward_data, model_dir=model_dir
    ).collect()
    assert requested_recs and all(
        recs_by_user[row.user_id][row.rank - 1] == row.movie_id
        for row in requested_recs
    )


def test_online_update_preserves_accuracy_on_historical_ratings(
    spark, medium_data, tmp_path
):
    ratings = Dataset(spark, medium_data).ratings.filter(is_valid_rating())
    is_new = "pmod(xxhash64(user_id, movie_id), 50) = 0"
    old_ratings = ratings.filter(f"NOT {is_new}")
    new_ratings = ratings.filter(is_new)
    base_model = training.fit_ratings(old_ratings)
    scorable = base_model.score(new_ratings).drop("prediction")

    def compute_rmses(model):
        return [
            model.score(df).agg(rmse()).first()[0] for df in (old_ratings, scorable)
        ]

    old_rmse_before, new_rmse_before = compute_rmses(base_model)
    for name, history in (("anchored", None), ("with_history", old_ratings)):
        online_model = OnlineModel(spark, str(tmp_path / name))
        online_model.start_from(base_model, history)
        online_model.learn(new_ratings, 1)
        old_rmse_after, new_rmse_after = compute_rmses(online_model.current())
        assert (
            old_rmse_after < 1.1 * old_rmse_before and new_rmse_after < new_rmse_before
        )


def test_holdout_predictions_beat_mean_baseline(spark, medium_data):
    predictions = holdout_predictions(spark, medium_data)
    assert_matches_sql(
        predictions.drop("prediction"), medium_data, f"FROM {HOLDOUT_SQL}"
    )
    assert predictions.agg(rmse()).first() < fetch_sql_row(
        medium_data, BASELINE_RMSE_SQL
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, tmp_path):
    def predict(holdout_rating):
        pairs = list(itertools.product(range(6), range(5)))
        ratings = [
            (user, movie, 1.0 + user * movie % 5, None) for user, movie in pairs[::2]
        ]
        ratings += [
            (user, movie, holdout_rating, utc("2024-01-01"))
            for user, movie in pairs[1::2]
        ]
        data_dir = write_tables(tmp_path / str(holdout_rating), ratings=ratings)
        return holdout_predictions(spark, data_dir).drop("rating")

    assert_same_rows(predict(0.5), predict(5.0), tolerance=1e-5)


def test_tuning_saves_model_with_lowest_holdout_rmse(spark, medium_data, tmp_path):
    trials = sorted(tune_rating_model(spark, medium_data, str(tmp_path)).collect())
    assert [trial[:2] for trial in trials] == list(
        itertools.product([5, 10], [0.03, 0.1, 0.3])
    )
    split_sizes = fetch_sql_row(
        medium_data,
        f"SELECT (SELECT count(*) FROM {TRAIN_SQL}), count(*) FROM {HOLDOUT_SQL}",
    )
    assert {(trial.n_train, trial.n_test) for trial in trials} == {split_sizes}
    for a, b, c in (trials[:3], trials[3:]):
        assert a.train_rmse < b.train_rmse < c.train_rmse

    (best,) = [trial for trial in trials if trial.is_best]
    assert best.test_rmse == min(trial.test_rmse for trial in trials)
    assert best.test_rmse < fetch_sql_row(medium_data, BASELINE_RMSE_SQL)[0]
    model_dir = str(tmp_path / "best_rating_model")
    assert load_settings(spark, model_dir)["regularisation"] == best.regularisation
    holdout_df = spark.createDataFrame(run_sql(medium_data, f"FROM {HOLDOUT_SQL}"))
    (holdout_rmse,) = (
        FactorModel.load(spark, model_dir).score(holdout_df).agg(rmse()).first()
    )
    assert holdout_rmse == pytest.approx(best.test_rmse)


@pytest.mark.parametrize("block_pivots", [0, 12])
def test_nnls_solver_matches_exhaustive_active_set_search(monkeypatch, block_pivots):
    monkeypatch.setattr(solver, "_BLOCK_PIVOTS", block_pivots)
    rng = np.random.default_rng(1)
    design_matrices = rng.normal(size=(100, 3, 5))
    targets = rng.normal(size=(100, 5))
    targets[0] = 0
    gram_matrices = design_matrices.transpose(
        0, 2, 1
    ) @ design_matrices + 0.01 * np.eye(5)
    solutions = solver.solve_nnls(gram_matrices, targets)
    for gram, target, x in zip(gram_matrices, targets, solutions, strict=True):
        candidates = np.zeros((32, 5))
        for candidate, free_mask in zip(
            candidates, itertools.product([False, True], repeat=5), strict=True
        ):
            candidate[list(free_mask)] = np.linalg.solve(
                gram[np.ix_(free_mask, free_mask)], target[list(free_mask)]
            )
        feasible = candidates[candidates.min(axis=1) >= 0]
        losses = ((feasible @ gram - 2 * target) * feasible).sum(axis=1)
        assert np.allclose(x, feasible[losses.argmin()])


def test_folded_in_vectors_minimise_loss(spark, awkward_data, tmp_path, tiny_limits):
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        new_factors = fold_in_new_users(spark, awkward_data, str(tmp_path))
    statement = f"""
        SELECT user_id, list(features), list(rating)
        FROM {USABLE_RATINGS_SQL} ANTI JOIN user_factors USING (user_id) JOIN movie_factors USING (movie_id)
        GROUP BY user_id"""
    inputs_by_user = {
        user: inputs
        for user, *inputs in collect_sorted_rows(run_sql(awkward_data, statement))
    }
    assert inputs_by_user and sorted(
        row.user_id for row in new_factors.collect()
    ) == sorted(inputs_by_user)
    for user, n_ratings, vector, loss in new_factors.collect():
        movie_factors, ratings = inputs_by_user[user]
        assert_optimal(vector, movie_factors, ratings)
        residuals = np.dot(movie_factors, vector) - ratings
        assert n_ratings == len(ratings)
        assert loss == pytest.approx(
            residuals @ residuals + 0.1 * n_ratings * np.dot(vector, vector)
        )

    existing_factors = Dataset(spark, awkward_data).table("user_factors")
    written_factors = Output(spark, str(tmp_path)).table("user_factors").read()
    assert_same_rows(
        written_factors,
        existing_factors.union(new_factors.select("user_id", "features")),
    )


def test_online_model_updates_and_recovers_from_write_failure(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    ratings = tables.pop("ratings")
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", **tables, ratings=ratings[:600])
    first_run_vectors = stream_model_updates(spark, data_dir, output_dir).toArrow()
    model = OnlineModel(spark, f"{output_dir}/online_model")

    write_tables(data_dir, ratings=ratings[600:640])
    fail_after_writes(monkeypatch, 3)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        stream_model_updates(spark, data_dir, output_dir)
    assert_same_rows(model.vectors(), first_run_vectors)

    vectors = stream_model_updates(spark, data_dir, output_dir)
    assert {row.version for row in vectors.collect()} == {0, 1, 2}
    assert_matches_sql(
        vectors.filter("n_ratings > 0").drop("version", "features"),
        data_dir,
        RATING_COUNTS_SQL,
    )
    statement = f"""
        SELECT any_value(m.features), list(u.features), list(rating), any_value(stored.features)
        FROM {USABLE_RATINGS_SQL} LEFT JOIN movie_factors stored USING (movie_id)
        JOIN vectors u ON u.side = 'user' AND u.id = user_id
        JOIN vectors m ON m.side = 'movie' AND m.id = movie_id
        GROUP BY movie_id"""
    for *fit_args, anchor in collect_sorted_rows(
        run_sql(data_dir, statement, vectors=vectors.toArrow())
    ):
        assert_optimal(*fit_args, anchor=anchor)
    first_batch, second_batch = sorted(model.errors().collect())
    assert second_batch.rmse_before < first_batch.rmse_before


VIEWINGS_SQL = """
    WITH viewings AS (
        SELECT user_id, movie_id, bool_or(rated_at ISNULL OR rated_at < '2024-01-01') AS is_past
        FROM ratings SEMI JOIN movies USING (movie_id) WHERE user_id NOTNULL GROUP BY ALL
    ), past AS (FROM viewings WHERE is_past), unseen AS (
        FROM (
            FROM (SELECT DISTINCT user_id FROM past),
                (SELECT movie_id, count(*) AS n FROM past GROUP BY ALL)
        ) ANTI JOIN past USING (user_id, movie_id)
    )"""


def test_every_user_with_viewing_history_gets_top_k_unseen_movies(spark, awkward_data):
    recommendations = implicit_recommendations(spark, awkward_data).toArrow()
    statement = f"""{VIEWINGS_SQL}
        SELECT user_id, row_number() OVER (
            PARTITION BY user_id ORDER BY score DESC NULLS LAST, movie_id) AS place, movie_id, score
        FROM unseen LEFT JOIN lists USING (user_id, movie_id) QUALIFY place <= 5"""
    assert_same_rows(
        recommendations, run_sql(awkward_data, statement, lists=recommendations)
    )


def test_implicit_recommendations_beat_popularity_baseline(spark, medium_data):
    def count_hits(recommendations: pa.Table) -> tuple:
        statement = f"{VIEWINGS_SQL} SELECT count(*) FROM lists JOIN viewings USING (user_id, movie_id)"
        return fetch_sql_row(medium_data, statement, lists=recommendations)

    statement = f"""{VIEWINGS_SQL}
        SELECT user_id, unnest(arg_max(movie_id, n, 5)) AS movie_id FROM unseen GROUP BY user_id"""
    popularity_baseline = run_sql(medium_data, statement)
    assert count_hits(
        implicit_recommendations(spark, medium_data).toArrow()
    ) > count_hits(popularity_baseline)


def test_viewing_model_tuning_does_not_leak_holdout_data(spark, tmp_path, monkeypatch):
    for grid_name in ("REGULARISATION_CHOICES", "ONE_TIME_CONFIDENCE_CHOICES"):
        monkeypatch.setattr(f"matinee.plans.training.next_movies.{grid_name}", (0.5,))
    # Each user has seen one of three movies, so any model recommends the other two.
    train_rows = [(n, n, 3.0, utc("2022-06-01")) for n in (1, 2, 3)]
    validation_rows = [
        (user, movie, None, utc("2023-06-01"))
        for user, movie in [(1, 2), (1, 2), (2, 2)]
    ]
    holdout_rows = [(user, 1, 5.0, utc("2024-06-01")) for user in (2, 3)]
    movies = [(n, "A", "Drama") for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, movies=movies, ratings=train_rows + validation_rows + holdout_rows
    )
    trials = sorted(tune_viewing_model(spark, data_dir).collect())
    assert trials == [(0.5, 5.0, 0.5, 6, 1), (0.5, 20.0, 0.5, 6, 1)]
