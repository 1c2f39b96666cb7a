"""Iterative message passing on the bipartite user-movie graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join
from matinee.operators.partitioning import shuffle_partition_count
from matinee.storage.scratch import cached, materialize, materialize_with_count

MAX_BROADCAST_MOVIES = 500_000
EDGES_PER_TASK = 2_000_000


class RatingGraph:
    """A stored table of edges with one row for each `(user_id, movie_id)`."""

    def __init__(self, edges: DataFrame):
        self.edges, self.n_edges = materialize_with_count(edges)

    def alternate(
        self,
        initial_agg: Column,
        user_agg: Column,
        movie_agg: Column,
        n_iterations: int,
    ) -> DataFrame:
        """Alternate user and movie updates `n_iterations` times and return `(movie_id, value)`.

        The expressions aggregate over a node's edges. `initial_agg` initialises the movie values;
        `user_agg` and `movie_agg` compute a node's next value from its neighbours' `value` column.

        Up to `MAX_BROADCAST_MOVIES`, the movie values are broadcast and the edges stay partitioned
        by user, so an iteration shuffles only partial aggregates per movie; no user can then have
        more edges than that limit. Above it, both directions use salted shuffle joins.
        """
        movies, n_movies = materialize_with_count(
            _aggregate_messages(self.edges, "movie_id", initial_agg)
        )
        if n_movies > MAX_BROADCAST_MOVIES:
            for _ in range(n_iterations):
                users = _aggregate_messages(
                    skew_join(self.edges, movies, "movie_id"), "user_id", user_agg
                )
                messages = skew_join(self.edges, materialize(users), "user_id")
                movies = materialize(
                    _aggregate_messages(messages, "movie_id", movie_agg)
                )
            return movies

        n_partitions = max(
            shuffle_partition_count(self.edges.sparkSession),
            self.n_edges // EDGES_PER_TASK,
        )
        with cached(self.edges.repartition(n_partitions, "user_id")) as edges:
            for _ in range(n_iterations):
                users = _aggregate_messages(
                    edges.join(F.broadcast(movies), "movie_id"), "user_id", user_agg
                )
                messages = edges.join(users.hint("shuffle_hash"), "user_id")
                movies = materialize(
                    _aggregate_messages(messages, "movie_id", movie_agg)
                )
        return movies


def _aggregate_messages(edges: DataFrame, node_col: str, agg_expr: Column) -> DataFrame:
    return edges.groupBy(node_col).agg(agg_expr.alias("value"))
