"""Diagnostics for exact-match title lookups: duplicate and unmatched titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.requests import TITLE_ROUTE, filter_by_route
from matinee.functions.text import normalize_text, strip_year
from matinee.operators.text_joins import edit_distance_join
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate titles with ids and rating counts of the movies a lookup returns and omits."""
    data = Dataset(spark, data_dir)
    counts = data.ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    movies = data.movies.filter(F.col("title").isNotNull()).join(
        counts, "movie_id", "left"
    )
    n_ratings = F.zeroifnull("n_ratings")
    titles = movies.groupBy("title").agg(
        F.sort_array(F.collect_list("movie_id")).alias("ids"),
        F.min_by(n_ratings, "movie_id").alias("chosen_ratings"),
        F.sum(n_ratings).alias("all_ratings"),
    )
    return titles.filter(F.size("ids") > 1).select(
        "title",
        F.col("ids")[0].alias("chosen_movie_id"),
        F.slice("ids", 2, F.size("ids")).alias("hidden_movie_ids"),
        "chosen_ratings",
        (F.col("all_ratings") - F.col("chosen_ratings")).alias("hidden_ratings"),
    )


def missed_title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each requested title that has no exact match.

    The suggestion is the closest title within an edit distance of two, with or without its year,
    ignoring case and surrounding spaces. Ties are broken by lowest movie id. The suggestion is
    null if no title is close enough.
    """
    data = Dataset(spark, data_dir)
    unmatched = materialize(
        filter_by_route(data.requests, TITLE_ROUTE)
        .groupBy("title")
        .agg(F.count_distinct("request_id").alias("n_requests"))
        .join(data.movies, "title", "left_anti")
    )
    variants = F.array_distinct(
        F.array(normalize_text("title"), strip_year(normalize_text("title")))
    )
    candidates = (
        data.movies.select("movie_id", F.explode(variants).alias("spelling"))
        .groupBy("spelling")
        .agg(F.min("movie_id").alias("movie_id"))
    )
    queries = unmatched.select("title", normalize_text("title").alias("typed"))
    best_matches = (
        edit_distance_join(queries, "typed", candidates, "spelling")
        .groupBy("title")
        .agg(F.min(F.struct("distance", "movie_id")).alias("best"))
        .select("title", "best.*")
    )
    titles = data.movies.select("movie_id", F.col("title").alias("suggested_title"))
    suggestions = unmatched.join(best_matches.join(titles, "movie_id"), "title", "left")
    return suggestions.select(
        "title", "n_requests", "movie_id", "suggested_title", "distance"
    )
