"""Iterative graph jobs: rating biases, centrality and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.users import get_liked_pairs
from matinee.functions.stars import PAIR_KEYS, is_valid_rating
from matinee.models.factors import union_users_and_movies
from matinee.operators.components import bipartite_components
from matinee.operators.joins import skew_join
from matinee.operators.propagation import RatingGraph
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize


def rating_bias_baseline(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit a baseline predictor with movie and user biases.

    A rating is modelled as the global mean plus a movie bias plus a user bias. Each iteration
    refits the movie biases and then the user biases, regularized as if each had `damping` extra
    ratings with zero bias. `baseline` is the global mean plus the final bias.
    """
    ratings = Dataset(spark, data_dir).ratings.filter(is_valid_rating())
    global_mean = F.lit(ratings.agg(F.avg("rating")).first()[0]).cast("double")
    graph = RatingGraph(
        ratings.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("n"),
            F.sum(F.col("rating") - global_mean).alias("surplus"),
        )
    )
    damped_count = F.sum("n") + damping
    bias = F.sum(F.col("surplus") - F.col("n") * F.col("value")) / damped_count
    movie_biases = graph.alternate(
        F.sum("surplus") / damped_count, bias, bias, iterations - 1
    )

    n_ratings = F.sum("n").alias("n_ratings")
    edges = skew_join(graph.edges, movie_biases, "movie_id")
    return union_users_and_movies(
        edges.groupBy("user_id").agg(n_ratings, (global_mean + bias).alias("baseline")),
        edges.groupBy("movie_id").agg(
            n_ratings, (global_mean + F.first("value")).alias("baseline")
        ),
    )


def movie_walk_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Rank movies by PageRank in the graph of users and the movies they like.

    All scores start at 1 and are updated synchronously. Movie scores depend only on the previous
    iteration's user scores, and vice versa, so half the updates can be skipped.
    """
    if iterations % 2:
        raise ValueError(
            "A walk from movies ends on movies only after an even number of steps."
        )
    graph = RatingGraph(get_liked_pairs(Dataset(spark, data_dir).ratings))
    degree = F.count("*")
    score_per_edge = (restart_prob + (1 - restart_prob) * F.sum("value")) / degree
    movie_contributions = graph.alternate(
        1 / degree, score_per_edge, score_per_edge, iterations // 2
    )
    movie_degrees = graph.edges.groupBy("movie_id").agg(degree.alias("n_likers"))
    return movie_degrees.join(movie_contributions, "movie_id").select(
        "movie_id", "n_likers", (F.col("value") * F.col("n_likers")).alias("score")
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    A factor model shares no information between components, so its cross-component predictions
    are meaningless. Each component is identified by its lowest movie id.
    """
    edges = (
        Dataset(spark, data_dir).ratings.filter(is_valid_rating()).select(*PAIR_KEYS)
    )
    nodes = union_users_and_movies(*bipartite_components(edges, "user_id", "movie_id"))
    is_user = F.col("side") == "user"
    component_sizes = nodes.groupBy("component").agg(
        F.count_if(is_user).alias("n_users"), F.count_if(~is_user).alias("n_movies")
    )
    return skew_join(nodes, materialize(component_sizes), "component").select(
        "side", "id", F.col("component").alias("component_id"), "n_users", "n_movies"
    )
