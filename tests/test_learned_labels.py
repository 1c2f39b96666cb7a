"""Accuracy and invariant tests for the classifiers, user segmentation and campaign detection."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from matinee.plans.audience.campaigns import campaign_impact, coordinated_rater_groups
from matinee.plans.audience.segments import user_taste_segments
from matinee.plans.training.genres import infer_missing_genres
from matinee.plans.written.wording import classify_review_sentiment
from tests.support import (
    GENRE_NAMES_SQL,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    fetch_sql_row,
    utc,
    write_tables,
)


def test_review_sentiment_held_out_accuracy(spark, medium_data):
    held_out = (
        classify_review_sentiment(spark, medium_data)
        .where("subset = 'test'")
        .toPandas()
    )
    assert len(held_out) >= 500
    assert (held_out.label == held_out.predicted_label).mean() >= 0.75


def test_every_review_is_scored_from_text_only(spark, awkward_data):
    result_df = classify_review_sentiment(spark, awkward_data)
    query = """
        SELECT DISTINCT id,
            if(label IN (0, 1), if(id % 5 = 0, 'test', 'train'), 'unlabelled') AS subset, label
        FROM reviews"""
    assert_matches_sql(result_df.select("id", "subset", "label"), awkward_data, query)
    query = """
        SELECT DISTINCT count(DISTINCT probability), bool_and(probability BETWEEN 0 AND 1),
            bool_and(predicted_label = (probability > 0.5)::INT)
        FROM result JOIN reviews USING (id) GROUP BY document"""
    assert fetch_sql_row(awkward_data, query, result=result_df.toArrow()) == (
        1,
        True,
        True,
    )


@pytest.mark.parametrize(("label", "chance"), [(0, 0.0), (1, 1.0), (None, 0.5)])
def test_probability_is_constant_without_both_classes(spark, tmp_path, label, chance):
    data_dir = write_tables(
        tmp_path, reviews=[(1, "made up", label), (5, "made up", 1)]
    )
    assert_same_rows(
        classify_review_sentiment(spark, data_dir).select("probability"),
        [(chance,)] * 2,
    )


def test_genre_classifier_beats_majority_class_baseline(spark, medium_data):
    query = f"""
        SELECT count(DISTINCT movie_id) AS n,
            count(*) FILTER (genre = predicted_genre) / n, count(*) FILTER (genre = commonest) / n
        FROM result JOIN {GENRE_NAMES_SQL} USING (movie_id), (
            SELECT mode(genre) AS commonest FROM result JOIN {GENRE_NAMES_SQL} USING (movie_id)
            WHERE subset = 'train')
        WHERE subset = 'test'"""
    result = infer_missing_genres(spark, medium_data).toArrow()
    n_test_movies, accuracy, baseline_accuracy = fetch_sql_row(
        medium_data, query, result=result
    )
    assert n_test_movies >= 250 and accuracy >= baseline_accuracy + 0.1


def test_genre_classifier_fits_on_training_split_only(spark, tmp_path):
    genres = {
        1: "Horror",
        2: "Horror",
        3: "Drama",
        4: "Drama",
        6: "Drama",
        10: "Western",
    }
    genres |= {11: "(none)", 12: None, 13: "Drama"}
    tags = {
        1: "Scary",
        2: "scary ",
        3: "sad",
        4: "sad",
        6: "sad",
        10: "dust",
        11: "SCARY",
    }
    tags |= {12: "dust", 13: " ", 99: "sad"}
    data_dir = write_tables(
        tmp_path,
        movies=[(movie, None, names) for movie, names in genres.items()],
        movie_tags=[(None, movie, tag, None) for movie, tag in tags.items()],
    )
    assert_same_rows(
        infer_missing_genres(spark, data_dir).where("movie_id > 6"),
        [
            (10, "test", "Drama"),
            (11, "unlabelled", "Horror"),
            (12, "unlabelled", "Drama"),
        ],
    )


def segments_with_profiles(spark, data_dir):
    query = f"""
        WITH watched AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM (
                SELECT DISTINCT user_id, movie_id FROM ratings SEMI JOIN movies USING (movie_id)))
        SELECT user_id, genre, count(*) / n AS share
        FROM watched JOIN {GENRE_NAMES_SQL} USING (movie_id)
        WHERE n >= 10 AND user_id NOTNULL GROUP BY user_id, genre, n"""
    genre_shares = run_sql(data_dir, query).to_pandas()
    profiles = genre_shares.pivot(
        index="user_id", columns="genre", values="share"
    ).fillna(0)
    result = (
        user_taste_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result.index.equals(profiles.index)
    centroids = profiles.groupby(result.segment).mean()
    expected_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result.segment].to_numpy(), axis=1
    )
    assert np.allclose(result.distance, expected_distances, rtol=0, atol=1e-7)
    return result, profiles.to_numpy(), centroids.to_numpy()


def test_segments_are_compact_and_converged(spark, medium_data):
    result, profiles, centroids = segments_with_profiles(spark, medium_data)
    assert set(result.segment) == set(range(8))
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == result.segment).mean() >= 0.95


def test_segment_distances_on_edge_case_data(spark, awkward_data, tiny_limits):
    segments_with_profiles(spark, awkward_data)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic ratings from 300 regular users and two coordinated groups.

    One group targets two movies and the other review-bombs a third. They share one user,
    which is not enough overlap to merge them.
    """
    rng, start = random.Random(1), utc("2024-01-01")

    def make_timestamp(day):
        return start + timedelta(days=day, hours=rng.randrange(24))

    ratings = [
        (
            user,
            movie,
            rng.choice([1.0, 3.0, 4.0, 5.0]),
            make_timestamp(rng.randrange(120)),
        )
        for user in range(300)
        for movie in rng.sample(range(20), 12)
    ]
    ratings += [
        (user, 1, 5.0, make_timestamp(40 + user % 2)) for user in range(1000, 1040)
    ]
    ratings += [(user, 2, 0.5, make_timestamp(70)) for user in range(1030, 1060)]
    ratings += [
        (user, 3, 1.0, make_timestamp(90)) for user in [1000, *range(2000, 2025)]
    ]
    coincidental_ratings = [
        (0, 1, 5.0, make_timestamp(40)),
        (2999, 3, 1.0, make_timestamp(90)),
    ]
    premiere_ratings = [(user, 50, 5.0, make_timestamp(10)) for user in range(100)]
    steady_new_user_ratings = [
        (user, 60, 5.0, make_timestamp(user % 120)) for user in range(3000, 5400)
    ]
    single_user_burst = [(6000, 4, 5.0, make_timestamp(20))] * 100
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        ratings=ratings
        + coincidental_ratings
        + premiere_ratings
        + steady_new_user_ratings
        + single_user_burst,
        movie_tags=[(2999, movie, "engaged", None) for movie in range(5, 10)],
    )


def test_detects_injected_campaigns_without_false_positives(spark, planted):
    groups_df = coordinated_rater_groups(spark, planted)
    assert {row.user_id for row in groups_df.collect()} == {
        *range(1000, 1060),
        *range(2000, 2025),
    }
    assert_same_rows(
        groups_df.drop("user_id", "focus").distinct(),
        [
            ("2024-02-10/1/up", 60, 1, "up", date(2024, 2, 10), date(2024, 2, 11)),
            ("2024-02-10/1/up", 60, 2, "down", date(2024, 3, 11), date(2024, 3, 11)),
            ("2024-03-31/3/down", 26, 3, "down", date(2024, 3, 31), date(2024, 3, 31)),
        ],
    )


def test_screening_removes_campaign_ratings(spark, planted):
    impact_df = campaign_impact(spark, planted)
    changes_df = impact_df.selectExpr("movie_id", "n_ratings - n_screened", "shift > 0")
    assert_same_rows(changes_df, [(1, 40, True), (2, 30, False), (3, 26, False)])
