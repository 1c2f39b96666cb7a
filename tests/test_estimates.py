"""Tests that compare approximate query results with exact results."""

import numpy as np
import pytest

from matinee.plans.estimates.sketches import (
    PERCENTILES,
    approx_frequent_tags,
    approx_genre_audience,
    approx_genre_overlap,
    approx_user_quantiles,
)
from matinee.plans.similarity.by_factors import approx_similar_users
from tests.support import (
    GENRE_NAMES_SQL,
    USABLE_RATINGS_SQL,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

RATINGS_BY_GENRE_SQL = (
    f"(FROM {USABLE_RATINGS_SQL} JOIN {GENRE_NAMES_SQL} USING (movie_id))"
)


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def data(request, awkward_data, tmp_path_factory):
    """Return an input directory. "crowded" has too many users and tags for any sketch to be exact."""
    if request.param == "awkward":
        return awkward_data
    rng, n = np.random.default_rng(1), 300_000
    users = rng.integers(0, 150_000, n)
    movies = rng.zipf(1.5, n) % 5
    rating_values = rng.uniform(3, 5, n)
    timestamps = rng.integers(0, 10**13, n)
    tags = [f"Tag {number} " for number in rng.zipf(1.1, n)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        movies=[
            (i, None, genres) for i, genres in enumerate(["A", "A|B", "B|C", "C", "D"])
        ],
        ratings=zip(
            users.tolist(),
            movies.tolist(),
            rating_values.tolist(),
            timestamps.tolist(),
            strict=True,
        ),
        movie_tags=[(None, None, tag, None) for tag in tags],
    )


def index_by_key(result, n_key_columns):
    return {
        row[:n_key_columns]: row[n_key_columns:] for row in collect_sorted_rows(result)
    }


def test_genre_audiences(spark, data):
    query = f"""
        SELECT genre, date_trunc('month', rated_at)::DATE AS month,
            count(*), count(DISTINCT user_id)
        FROM {RATINGS_BY_GENRE_SQL} WHERE rated_at NOTNULL GROUP BY genre, ROLLUP (month)"""
    approx = index_by_key(approx_genre_audience(spark, data), 2)
    exact = index_by_key(run_sql(data, query), 2)
    assert approx.keys() == exact.keys()
    for key, (n_ratings, n_users) in exact.items():
        assert approx[key] == (n_ratings, pytest.approx(n_users, rel=0.05, abs=2))


def test_genre_overlaps(spark, data):
    query = f"SELECT genre, list(user_id) FROM {RATINGS_BY_GENRE_SQL} WHERE rating >= 4 GROUP BY genre"
    fans = {
        genre: set(users) for genre, users in collect_sorted_rows(run_sql(data, query))
    }
    approx = index_by_key(approx_genre_overlap(spark, data), 2)
    assert approx.keys() == {(a, b) for a in fans for b in fans if a < b}
    for (a, b), (union_size, jaccard) in approx.items():
        assert union_size == pytest.approx(len(fans[a] | fans[b]), rel=0.04, abs=3)
        assert jaccard == pytest.approx(
            len(fans[a] & fans[b]) / len(fans[a] | fans[b]), abs=0.03
        )


def test_user_quantiles(spark, data):
    query = f"""
        SELECT count(*) AS n_ratings, avg(rating) AS mean_rating FROM {USABLE_RATINGS_SQL} GROUP BY user_id"""
    user_stats = run_sql(data, query)
    approx = index_by_key(approx_user_quantiles(spark, data), 2)
    assert approx.keys() == {
        (name, p) for name in user_stats.column_names for p in PERCENTILES
    }
    for (measure, percentile), (n_users, value) in approx.items():
        values = user_stats[measure].to_numpy()
        min_rank = (values < value - 1e-9).sum() + 1
        max_rank = (values <= value + 1e-9).sum()
        tolerance = 0.001 * n_users + 1
        assert n_users == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_users * percentile / 100 <= max_rank + tolerance
        )


def test_frequent_tags(spark, data):
    query = """
        SELECT lower(trim(tag, ' ')) AS t, count(*) FROM movie_tags WHERE t <> '' GROUP BY t"""
    exact = dict(collect_sorted_rows(run_sql(data, query)))
    total = sum(exact.values())
    approx = {
        tag: rest
        for tag, *rest in collect_sorted_rows(approx_frequent_tags(spark, data))
    }
    assert {tag for tag, n in exact.items() if n >= 0.002 * total} <= approx.keys()
    for tag, (estimate, n_total) in approx.items():
        assert n_total == total and exact[tag] >= 0.001 * total
        assert estimate == pytest.approx(exact[tag], abs=0.0005 * total + 1)


def test_similar_users_are_exact_on_small_dataset(spark, awkward_data):
    query = """
        WITH users AS (FROM user_factors WHERE list_max(features) > 0)
        SELECT a.user_id, b.user_id,
            list_cosine_similarity(a.features::DOUBLE[], b.features::DOUBLE[])
        FROM users a JOIN users b ON a.user_id <> b.user_id
        WHERE a.user_id IN (SELECT user_id FROM requests WHERE route = '/recommendation')"""
    cosines = {
        (a, b): cosine
        for a, b, cosine in collect_sorted_rows(run_sql(awkward_data, query))
    }
    approx = approx_similar_users(spark, awkward_data).toPandas().sort_values("rank")
    assert set(approx.user_id) == {user for user, _ in cosines}
    for user, neighbors in approx.groupby("user_id"):
        exact = sorted(
            (cosine for pair, cosine in cosines.items() if pair[0] == user),
            reverse=True,
        )
        assert neighbors.similarity.tolist() == pytest.approx(exact[:10])
        assert [
            cosines[user, neighbor] for neighbor in neighbors.similar_user_id
        ] == pytest.approx(exact[:10])
        assert neighbors.similar_user_id.is_unique
