"""Load the CSV dataset, TSV reviews and JSON review pages from files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.stars import has_rating, sum_if
from matinee.sources.dataset import Dataset
from matinee.sources.review_pages import (
    extract_page_entries,
    read_page_files,
    get_unreadable_pages,
)
from matinee.storage.tables import Output


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load `movies.csv`, `ratings.csv` and `tags.csv` into typed tables and return control totals.

    Each source may be a file or a directory. All three headers are validated before any write, and
    no rows are dropped. Per-movie totals are computed from the written `movies`, `ratings` and
    `movie_tags` tables for reconciliation with the source system.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    sources = {
        name: data.text_table(name) for name in ("movies", "ratings", "movie_tags")
    }
    movies, ratings, tags = output.replace_tables(**sources)

    rating_totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        sum_if(has_rating(), "rating").alias("rating_sum"),
    )
    tag_totals = tags.groupBy("movie_id").agg(
        F.count("tag").alias("n_tags"), F.sum(F.length("tag")).alias("tag_chars")
    )
    totals = movies.join(rating_totals, "movie_id", "left").join(
        tag_totals, "movie_id", "left"
    )
    return totals.fillna(0, ["n_ratings", "rating_sum", "n_tags", "tag_chars"])


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled text reviews from `reviews.tsv`, preserving tabs, quotes and line breaks."""
    return Dataset(spark, data_dir).text_table("reviews")


def load_review_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Parse JSON review pages into one typed row per review and quarantine malformed pages.

    Reads the JSON files in `pages_dir` if given, otherwise the `review_dumps` table, and writes to
    `review_entries`. A page that is not a single complete JSON array yields no rows, even if it is
    partially parseable, and goes to `review_pages_quarantine`.
    """
    if pages_dir:
        pages = read_page_files(spark, pages_dir)
    else:
        pages = Dataset(spark, data_dir).table("review_dumps")
    entries, _ = Output(spark, output_dir).replace_tables(
        review_entries=extract_page_entries(pages),
        review_pages_quarantine=get_unreadable_pages(pages),
    )
    return entries
