"""Movie lookups by title and genre, and tag enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import normalize_text, split_genres
from matinee.operators.joins import skew_join
from matinee.operators.ranking import first_per_group, collect_list_by_rank, top_k
from matinee.operators.text_joins import substring_join

DEFAULT_TOP_K = 5
MAX_SAMPLE_TAGS = 3


def filter_to_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rows whose `movie_id` is in the catalogue."""
    return skew_join(df, movies.select("movie_id"), "movie_id", "left_semi").select(
        df.columns
    )


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one `(movie_id, genre)` row per movie and individual genre."""
    return movies.select("movie_id", F.explode(split_genres()).alias("genre"))


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Lowercase and trim tags, dropping rows with a blank tag."""
    return tags.filter(F.trim("tag") != "").withColumn("tag", normalize_text("tag"))


def with_sample_tags(
    movies: DataFrame, tags: DataFrame, max_tags: int = MAX_SAMPLE_TAGS
) -> DataFrame:
    """Add a `tags` array of up to `max_tags` raw tags per movie, empty if the movie has none.

    The choice of tags is arbitrary. Ordering by user and tag makes it deterministic.
    """
    sampled = top_k(
        tags,
        ["movie_id"],
        [F.asc_nulls_last("user_id"), F.asc_nulls_last("tag")],
        max_tags,
    )
    tag_lists = sampled.groupBy("movie_id").agg(
        collect_list_by_rank("tag").alias("tags")
    )
    tags_or_empty = F.coalesce("tags", F.array().cast("array<string>"))
    return movies.join(tag_lists, "movie_id", "left").select(
        *movies.columns, tags_or_empty.alias("tags")
    )


def find_movies_by_title(
    movies: DataFrame, titles: DataFrame | None = None
) -> DataFrame:
    """Return the movie with the lowest id for each exact title, optionally limited to `titles`."""
    titled_movies = movies.filter(F.col("title").isNotNull())
    matches = first_per_group(titled_movies, ["title"], ["movie_id"])
    if titles is not None:
        matches = matches.join(titles, "title", "left_semi")
    return matches.select(
        "title", *(name for name in movies.columns if name != "title")
    )


def top_movies_by_genre(
    sentiment: DataFrame, genres: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` matching movies by positive review count for each distinct `genre`.

    A movie matches if `genre` is a literal, case-sensitive substring of its `genres`. Only the top
    `k` movies per distinct `genres` string can qualify, so the rest are pruned before the join.
    """
    order_by = [F.desc_nulls_last("positive_count"), "movie_id"]
    candidates = top_k(sentiment, ["genres"], order_by, k).drop("rank")
    top_movies = top_k(
        substring_join(genres, "genre", candidates, "genres"), ["genre"], order_by, k
    )
    return top_movies.select("genre", "rank", *sentiment.columns)
