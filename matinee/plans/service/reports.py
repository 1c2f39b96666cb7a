"""Title and genre reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import (
    DEFAULT_TOP_K,
    find_movies_by_title,
    top_movies_by_genre,
    filter_to_catalogue,
    with_sample_tags,
)
from matinee.analysis.requests import get_requested_genres, get_requested_titles
from matinee.analysis.reviews import compute_catalogue_sentiment
from matinee.functions.stars import LENIENT_THRESHOLD, format_count_with_percent
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.tables import open_table


def title_profile(
    spark: SparkSession, data_dir: str, sentiment_table: str | None = None
) -> DataFrame:
    """Return genres, review counts, percentages and up to three tags for each requested title.

    Titles must match exactly; unmatched titles are omitted. If `sentiment_table` is set, counts are
    read from the table that `movie_sentiment` wrote to that path.
    """
    data = Dataset(spark, data_dir)
    movies = (
        open_table(spark, sentiment_table).read() if sentiment_table else data.movies
    )
    matched, ratings, tags = _filter_to_requested_titles(data, movies)
    return with_sample_tags(
        (
            matched
            if sentiment_table
            else compute_catalogue_sentiment(matched, ratings, tags)
        ),
        tags,
    )


def genre_top_movies(
    spark: SparkSession,
    data_dir: str,
    sentiment_table: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top `k` movies per requested genre by positive reviews, with up to three tags.

    Genres match as literal substrings, so 'Music' also matches 'Musical'. If `sentiment_table` is
    set, counts are read from the table that `movie_sentiment` wrote to that path.
    """
    data = Dataset(spark, data_dir)
    top_movies = top_movies_by_genre(
        _get_sentiment(data, sentiment_table), get_requested_genres(data.requests), k
    )
    return with_sample_tags(top_movies, data.tags)


def title_report_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment per requested title at the 3.5-star threshold, with percentages as text."""
    data = Dataset(spark, data_dir)
    sentiment = compute_catalogue_sentiment(
        *_filter_to_requested_titles(data, data.movies), LENIENT_THRESHOLD
    )
    text_columns = {
        f"{polarity}_text": format_count_with_percent(
            F.col(f"{polarity}_count"), F.col(f"{polarity}_percentage")
        )
        for polarity in ("positive", "negative")
    }
    return sentiment.withColumns(text_columns).drop(
        "positive_percentage", "negative_percentage"
    )


def genre_top_movies_lenient(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` movies per requested genre by count of reviews with at least 3.5 stars."""
    data = Dataset(spark, data_dir)
    sentiment = compute_catalogue_sentiment(
        data.movies, data.ratings, data.tags, LENIENT_THRESHOLD
    )
    return top_movies_by_genre(sentiment, get_requested_genres(data.requests), k)


def _filter_to_requested_titles(
    data: Dataset, movies: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the movies matching the requested titles, along with their ratings and tags."""
    matched = materialize(
        find_movies_by_title(movies, get_requested_titles(data.requests))
    )
    return (
        matched,
        filter_to_catalogue(data.ratings, matched),
        filter_to_catalogue(data.tags, matched),
    )


def _get_sentiment(data: Dataset, table_path: str | None) -> DataFrame:
    if table_path:
        return open_table(data.spark, table_path).read()
    return compute_catalogue_sentiment(data.movies, data.ratings, data.tags)
