"""Top-k recommendations from a factor model. Any ratings row marks a movie as seen by that user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K, filter_to_catalogue
from matinee.analysis.users import (
    filter_by_users,
    get_seed_genres,
    get_seen_with_genres,
)
from matinee.functions.stars import PAIR_KEYS, has_ids
from matinee.models.factors import FactorModel
from matinee.operators.joins import Spread, skew_join
from matinee.operators.vector_search import find_top_k_matches
from matinee.storage.scratch import materialize

_MOVIES_FOR_USERS_COLUMNS = {
    "user_id": "query_id",
    "movie_id": "item_id",
    "movie_ids": "item_ids",
    "genres": "pool",
}
_USERS_FOR_MOVIES_COLUMNS = {"movie_id": "query_id", "user_id": "item_id"}


class SeedGenreRecommender:
    """Recommend movies within each user's seed genres: the full `genres` string they rated most often.

    Users and movies with no factor vector are dropped before ranking, so lists may be shorter than k.
    """

    def __init__(
        self,
        model: FactorModel,
        ratings: DataFrame,
        movies: DataFrame,
        users: DataFrame | None = None,
    ):
        history = _rated_pairs(ratings)
        if users is not None:
            history = materialize(filter_by_users(history, users))
        self.seen = get_seen_with_genres(history, movies)
        seed_genres = get_seed_genres(self.seen, keys_from=history)
        self.users = materialize(seed_genres.join(model.users, "user_id"))
        self.movies = model.movies.join(movies.select("movie_id", "genres"), "movie_id")

    def top_movies(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return `(user_id, rank, movie_id, prediction)` for each user's top `k` unseen movies."""
        return _search_top_k(
            self.users, self.movies, self.seen, k, _MOVIES_FOR_USERS_COLUMNS
        )

    def eligible_users(self) -> DataFrame:
        """Return `(movie_id, n_eligible)`, counting users with matching seed genres minus past viewers."""
        user_counts = self.users.groupBy("genres").agg(F.count("*").alias("n_seeded"))
        seed_genres = self.users.select("user_id", "genres")
        viewer_counts = (
            skew_join(self.seen, seed_genres, ["user_id", "genres"], "left_semi")
            .groupBy("movie_id")
            .agg(F.count_distinct("user_id").alias("n_viewers"))
        )
        candidates = skew_join(
            self.movies.select("movie_id", "genres"), user_counts, "genres"
        )
        n_eligible = F.col("n_seeded") - F.zeroifnull("n_viewers")
        return candidates.join(viewer_counts, "movie_id", "left").select(
            "movie_id", n_eligible.alias("n_eligible")
        )


def recommendations(
    model: FactorModel,
    ratings: DataFrame,
    tagged_movies: DataFrame,
    users: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each user's top `k` unseen movies in their seed genres, with title, genres and tags.

    `tagged_movies` is the catalogue returned by `with_sample_tags`. It is scanned several times.
    """
    top_movies = materialize(
        SeedGenreRecommender(model, ratings, tagged_movies, users).top_movies(k)
    )
    movie_columns = ["movie_id", "title", "genres", "tags"]
    enriched = skew_join(top_movies, tagged_movies.select(movie_columns), "movie_id")
    return enriched.select("user_id", "rank", *movie_columns, "prediction")


def recommend_unseen_movies(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each known user's top `k` unseen catalogue movies as `(user_id, rank, movie_id, prediction)`.

    If several models share `ratings`, materialized `collect_seen_movies` output can be passed instead.
    """
    movie_factors = filter_to_catalogue(model.movies, movies)
    seen = ratings if "movie_ids" in ratings.columns else _rated_pairs(ratings)
    return _search_top_k(model.users, movie_factors, seen, k, _MOVIES_FOR_USERS_COLUMNS)


def collect_seen_movies(ratings: DataFrame) -> DataFrame:
    """Collect seen movies as `(user_id, movie_ids)`, splitting very large histories across rows."""
    pairs = _rated_pairs(ratings)
    spread = Spread(pairs, "user_id")
    by_user = spread.deal(pairs).groupBy("user_id", *spread.salt)
    return by_user.agg(F.collect_set("movie_id").alias("movie_ids")).drop(*spread.salt)


def recommend_new_viewers(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return `(movie_id, rank, user_id, prediction)` for each movie's top `k` users who haven't rated it."""
    movie_factors = filter_to_catalogue(model.movies, movies)
    return _search_top_k(
        movie_factors, model.users, _rated_pairs(ratings), k, _USERS_FOR_MOVIES_COLUMNS
    )


def _rated_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.filter(has_ids()).select(*PAIR_KEYS)


def _search_top_k(
    queries: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    column_mapping: dict[str, str],
) -> DataFrame:
    queries, items, seen = (
        df.withColumnsRenamed(column_mapping) for df in (queries, items, seen)
    )
    matches = find_top_k_matches(queries, items, k, excluded=seen)
    predictions = matches.select(
        "query_id", "rank", "item_id", F.col("score").alias("prediction")
    )
    return predictions.withColumnsRenamed(
        {alias: name for name, alias in column_mapping.items()}
    )
