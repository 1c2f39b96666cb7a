"""Test the projection forest's approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from matinee.llm.forest import ProjectionForest
from matinee.llm.neighbours import ForestSettings, nearest_neighbours
from matinee.llm.queries import embedding_neighbours
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import assert_same_rows, create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result, points, k):
    """Return recall@k and assert that scores are exact and sorted. IDs are indices into `points`."""
    points, n_hits = points.astype(np.float64), 0
    neighbours_by_query = result.toPandas().sort_values("rank").groupby("query_id")
    assert list(neighbours_by_query.groups) == list(range(0, len(points), 20))
    for query_id, neighbours in neighbours_by_query:
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(neighbours["rank"]) == list(range(1, k + 1))
        assert list(neighbours.vec_id) == sorted(
            set(neighbours.vec_id), key=lambda i: (-scores[i], i)
        )
        assert list(neighbours.score) == pytest.approx(
            scores[neighbours.vec_id], rel=1e-12
        )
        n_hits += len(
            set(neighbours.vec_id) & set(np.argsort(-scores, kind="stable")[:k])
        )
    return n_hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark, medium_data):
    points = np.stack(
        read_sample_table(medium_data, "embeddings").sort_by("vec_id")["embedding"]
    )
    assert recall(embedding_neighbours(spark, medium_data), points, 20) >= 0.9


def test_recall_with_varying_norms_duplicate_vectors_and_many_cells(spark, monkeypatch):
    monkeypatch.setattr("matinee.llm.neighbours.CELL_VALUES", 16 * 200)
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(6000, 16)) * rng.lognormal(0, 0.4, (6000, 1))).astype(
        "f4"
    )
    points[::3] = 3 * points[0]
    vectors = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, enumerate(points))
    )
    settings = ForestSettings(sample_size=2000)
    result = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10, settings)
    assert recall(result, points, 10) >= 0.9


def test_search_starts_at_query_leaves_and_visits_all_leaves():
    points = np.random.default_rng(2).normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest.grow(points[1:], radius=1.0, n_trees=3, depth=4, seed=0)
    visit_order = list(forest.search(points[0]))
    assert visit_order[:3] == forest.leaves_of(points[:1])[0].tolist()
    assert sorted(visit_order) == list(range(48))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 9]),
        (3, [2, 9]),
        (4, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 9],
        [math.nan, 9],
        [math.inf, 9],
        [9, 9, 9],
    ]
    vectors = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 10"))
    assert_same_rows(result, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)])


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
