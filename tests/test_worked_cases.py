"""Tests against small hand-computed examples, plus query plan checks for two reports."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from matinee.plans.audience.campaigns import _build_campaign_edges
from matinee.plans.audience.segments import user_taste_segments
from matinee.plans.estimates.sketches import approx_frequent_tags
from matinee.plans.graph.structure import movie_walk_rank, rating_bias_baseline
from matinee.plans.loading.daily import DeliveryTables, apply_daily_deliveries
from matinee.plans.reception.sentiment import refresh_movie_sentiment, tagged_reviews
from matinee.plans.reception.star_ratings import rating_bursts
from matinee.plans.scoring.evaluation import recommendation_hit_rate
from matinee.plans.service.reports import genre_top_movies_lenient, title_report_lenient
from matinee.plans.similarity.bundles import frequent_liked_sets, watch_next_rules
from tests.support import (
    assert_same_rows,
    create_df,
    fail_after_writes,
    utc,
    write_tables,
)

EARLY, LATE = utc("2020-01-01"), utc("2024-12-01")
MOVIES = [(1, "A", "Drama"), (2, "B", "Drama"), (3, "C", "Drama")]


def test_lenient_reports_count_three_and_a_half_stars_as_positive(spark, tmp_path):
    data = write_tables(
        tmp_path,
        movies=MOVIES,
        ratings=[(1, 1, 3.5, EARLY), (2, 1, 3.0, EARLY), (1, 2, 5.0, EARLY)],
        movie_tags=[
            (user, movie, "t", EARLY)
            for user, movie in [(1, 1), (1, 1), (2, 1), (1, 2)]
        ],
        requests=[
            (1, EARLY, "/movie", "A", None, None),
            (2, EARLY, "/genre", None, "ram", None),
        ],
    )
    report_df = title_report_lenient(spark, data)
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("Join LeftSemi", plan.rpartition("Aggregate")[2])) == 2
    texts_df = report_df.select("title", "positive_text", "negative_text")
    assert_same_rows(texts_df, [("A", "2 (66.67%)", "1 (33.33%)")])
    top_movies_df = genre_top_movies_lenient(spark, data).select(
        "rank", "title", "positive_count"
    )
    assert_same_rows(top_movies_df, [(1, "A", 2), (2, "B", 1), (3, "C", None)])


def test_support_confidence_and_lift(spark, tmp_path):
    liked_by = {1: range(16), 2: range(8), 3: range(16, 20)}
    ratings = [
        (user, movie, 5.0, EARLY) for movie, users in liked_by.items() for user in users
    ]
    data = write_tables(tmp_path, movies=MOVIES, ratings=ratings)
    assert_same_rows(frequent_liked_sets(spark, data), [([1, 2], 2, 8, 0.4)])
    expected_rules = [([1], 2, 8, 0.5, 1.25), ([2], 1, 8, 1.0, 1.25)]
    assert_same_rows(watch_next_rules(spark, data), expected_rules)


def test_first_iterations_of_bias_baseline_and_pagerank(spark, tmp_path):
    data = write_tables(
        tmp_path, ratings=[(1, 1, 5.0, None), (2, 1, 4.5, None), (1, 2, 4.0, None)]
    )
    baselines_df = rating_bias_baseline(spark, data, iterations=1, damping=1.0).drop(
        "n_ratings"
    )
    biases = [
        ("movie", 1, 1 / 6),
        ("movie", 2, -1 / 4),
        ("user", 1, 1 / 36),
        ("user", 2, -1 / 12),
    ]
    assert_same_rows(
        baselines_df, [(entity, key, 4.5 + bias) for entity, key, bias in biases]
    )

    user1_rank = 0.15 + 0.85 * 1.5
    user2_rank = 0.15 + 0.85 * 0.5
    scores = [
        (1, 2, 0.15 + 0.85 * (user1_rank / 2 + user2_rank)),
        (2, 1, 0.15 + 0.85 * user1_rank / 2),
    ]
    assert_same_rows(movie_walk_rank(spark, data, iterations=2), scores)


def test_detects_rating_burst(spark, tmp_path):
    spike = [(user, 1, 1.0, utc("2020-01-29")) for user in range(10)]
    history = [(0, 1, 5.0, EARLY), (0, 2, 3.0, EARLY), (1, 1, 2.0, utc("2019-12-31"))]
    bursts_df = rating_bursts(spark, write_tables(tmp_path, ratings=spike + history))
    assert_same_rows(bursts_df, [(1, date(2020, 1, 29), 10, 1, 1.0, 5.0, 9)])


def test_recommendation_metrics_for_hit_at_rank_two(spark, tmp_path):
    data = write_tables(
        tmp_path,
        movies=MOVIES,
        ratings=[(7, 1, 2.0, EARLY), (7, 3, 4.0, LATE), (7, 1, 5.0, LATE)],
        user_factors=[(7, [1.0])],
        movie_factors=[(1, [9.0]), (2, [3.0]), (3, [2.0])],
    )
    assert_same_rows(
        recommendation_hit_rate(spark, data), [(7, 1, 2, 1, 1 / math.log2(3))]
    )


def test_campaign_edges_link_pushes_with_shared_users_despite_other_activity(spark):
    memberships = [
        (user, push_id) for user in range(40) for push_id in (user, 100, 200)
    ]
    edges_df = _build_campaign_edges(
        create_df(spark, "user_id bigint, push bigint", memberships)
    )
    assert_same_rows(edges_df.filter("a < b"), [(100, 200)])


@pytest.mark.parametrize("min_share", [3.2e-5, 1e-6])
def test_small_min_share_returns_all_frequent_tags(spark, tmp_path, min_share):
    data = write_tables(
        tmp_path, movie_tags=[(1, 1, f"tag {i}", None) for i in range(30_000)]
    )
    assert approx_frequent_tags(spark, data, min_share).count() == 30_000


def test_segmentation_handles_high_cardinality_genres(spark, tmp_path):
    movies = [(i, "T", f"genre {i}|half {i // 750}") for i in range(1500)]
    ratings = [
        (user, user * 375 + i, 3.0, None) for user in range(4) for i in range(10)
    ]
    data = write_tables(tmp_path, movies=movies, ratings=ratings)
    user0, user1, user2, user3 = sorted(
        user_taste_segments(spark, data, n_segments=2).collect()
    )
    assert user0.segment == user1.segment != user2.segment == user3.segment
    assert user0.distance == pytest.approx(math.sqrt(20 * 0.05**2))


def test_reviews_with_skewed_join_keys_are_spread_across_partitions(spark, tmp_path):
    ratings = [(1, 1, 1.0 + i % 5, None) for i in range(3000)] + [(2, 2, 4.0, None)]
    tags = [(user, user, f"tag {i % 7}", None) for user in (1, 2) for i in range(3000)]
    data = write_tables(tmp_path, movies=MOVIES, ratings=ratings, movie_tags=tags)
    reviews_df = tagged_reviews(spark, data)
    sizes = [
        size for _, size in reviews_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3000 * 3001 and max(sizes) < sum(sizes) / 4


def test_repeated_sentiment_refresh_reflects_added_and_deleted_files(spark, tmp_path):
    data = tmp_path / "in put"
    output = str(tmp_path / "out")

    def refresh(**new_rows):
        return refresh_movie_sentiment(spark, write_tables(data, **new_rows), output)

    first_df = refresh(
        movies=MOVIES, ratings=[(1, 1, 5.0, EARLY)], movie_tags=[(1, 1, "t", LATE)]
    )
    assert_same_rows(first_df, [(1, 0, 0, 1, 0)])
    assert_same_rows(refresh(movie_tags=[(1, 1, "late", EARLY)]), [(1, 1, 0, 2, 0)])
    assert_same_rows(refresh(ratings=[(1, 1, 1.0, LATE)]), [(1, 2, 0, 2, 2)])
    assert_same_rows(refresh(), [(1, 2, 0, 2, 2)])
    (data / "movie_tags.parquet" / "part-000.parquet").unlink()
    assert_same_rows(refresh(), [(1, 2, 2, 1, 1)])


def test_deliveries_are_applied_atomically_and_exactly_once(
    spark, tmp_path, monkeypatch
):
    # All lines, including the malformed one, are synthetic test data.
    def make_lines(*entries):
        return [(10 * day + i, day, line) for i, (day, line) in enumerate(entries)]

    output = str(tmp_path / "out")
    data = write_tables(
        tmp_path / "in",
        movies=MOVIES[:1],
        ratings=[(1, 1, 5.0, EARLY), (1, 1, 2.0, None), (2, 9, 4.0, EARLY)],
        movie_tags=[
            (1, 1, None, utc("1970-01-01")),
            (2, 9, "t", EARLY),
            (2, 9, "t", EARLY),
        ],
        rating_lines=make_lines(
            (1, "1,1,3.0,1700000000"), (2, "1,1,5.0,5"), (2, "broken")
        ),
        tag_lines=make_lines((1, "1,1,,0"), (2, "1,1,new,9"), (2, "1,1,new,9")),
    )
    changes = [(1, 1, 0, 1, -1, 1), (2, 1, 0, 2, 0, 1)]
    assert_same_rows(apply_daily_deliveries(spark, data, output), changes)

    more_tags = make_lines((3, "1,1,new,9"), (3, "2,9,u,9"))
    write_tables(data, movie_lines=make_lines((4, "9,I,Drama")), tag_lines=more_tags)
    fail_after_writes(monkeypatch, 5)
    with pytest.raises(OSError, match="made-up stop"):
        apply_daily_deliveries(spark, data, output)
    tables = DeliveryTables(spark, output)
    names = ("catalogue", "ratings", "tags", "quarantine")
    assert [tables.read(name).count() for name in names] == [1, 2, 4, 1]

    assert_same_rows(
        apply_daily_deliveries(spark, data, output), [*changes, (4, 9, 3, 0, 3, 0)]
    )
    assert [tables.read(name).count() for name in names] == [2, 2, 5, 1]
    assert_same_rows(tables.read("review_counts"), [(1, 0, 2), (9, 3, 0)])
