"""Nearest neighbours by cosine similarity of stored factor vectors. Zero vectors are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import filter_to_catalogue
from matinee.analysis.requests import get_requesting_users
from matinee.functions.vectors import is_nonzero_vector
from matinee.models.factors import FactorModel
from matinee.operators.nearest_cells import approximate_neighbours
from matinee.operators.vector_search import find_top_k_matches
from matinee.sources.dataset import Dataset


def similar_movies_by_factors(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return each movie's exact `k` nearest neighbours in the stored model."""
    data = Dataset(spark, data_dir)
    model = FactorModel.stored_in(data, model_dir)
    movies = filter_to_catalogue(model.movies.filter(is_nonzero_vector()), data.movies)
    queries = movies.toDF("query_id", "features")
    items = movies.toDF("item_id", "features")
    self_pairs = queries.select("query_id", F.col("query_id").alias("item_id"))
    return _format_matches(
        find_top_k_matches(queries, items, k, self_pairs, cosine=True, decimals=9),
        "movie_id",
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return each requesting user's `k` approximate nearest neighbours among all the model's users.

    Similarity scores are exact, but the search may miss some of the true top `k`.
    """
    data = Dataset(spark, data_dir)
    users = FactorModel.stored_in(data, model_dir).users.filter(is_nonzero_vector())
    requesting_users = users.join(
        get_requesting_users(data.requests), "user_id", "left_semi"
    )
    queries = requesting_users.toDF("query_id", "features")
    items = users.toDF("item_id", "features")
    return _format_matches(approximate_neighbours(queries, items, k), "user_id")


def _format_matches(matches: DataFrame, key: str) -> DataFrame:
    selected = matches.select("query_id", "rank", "item_id", "score")
    return selected.toDF(key, "rank", f"similar_{key}", "similarity")
