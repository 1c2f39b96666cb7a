"""Merge labelled reviews with fetched review pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.sources.dataset import Dataset
from matinee.sources.delimited import TEXT_LAYOUTS, read_delimited
from matinee.sources.review_pages import (
    extract_page_entries,
    read_page_files,
    get_unreadable_pages,
)
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output


def merge_review_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reviews_path: str | None = None,
    pages_path: str | None = None,
) -> DataFrame:
    """Merge labelled reviews and raw JSON pages into one table, deduplicated by review id.

    `reviews_path` (a TSV file) and `pages_path` (a JSON file or folder) override the `reviews` and
    `review_dumps` tables. A review's first entry, ordered by page and position, supplies its movie,
    author and date, and also its text if the labelled text is null or empty.
    The result is written to `merged_reviews`. Unparseable pages go to `review_pages_quarantine`
    and entries without a valid id to `review_entries_quarantine`.
    """
    data = Dataset(spark, data_dir)
    pages = (
        read_page_files(spark, pages_path) if pages_path else data.table("review_dumps")
    )
    if reviews_path:
        reviews = read_delimited(spark, reviews_path, TEXT_LAYOUTS["reviews"])
    else:
        reviews = data.reviews
    has_id = F.col("id").isNotNull()

    entries = materialize(extract_page_entries(pages))
    first_entry = F.min(
        F.struct("dump_id", "position", "movie_id", "author", "review_date", "text")
    )
    deduped_entries = (
        entries.filter(has_id)
        .groupBy("id")
        .agg(F.count("*").alias("n"), first_entry.alias("entry"))
    )
    review = F.max(F.struct("label", "document")).alias("review")
    source = F.when(F.isnull("entry"), "reviews").when(F.isnull("review"), "pages")
    text_cols = (
        F.nullif(F.col(name), F.lit("")) for name in ("review.document", "entry.text")
    )
    merged = (
        reviews.filter(has_id)
        .groupBy("id")
        .agg(review)
        .join(deduped_entries, "id", "full")
    )
    saved_reviews, *_ = Output(spark, output_dir).replace_tables(
        merged_reviews=merged.select(
            "id",
            source.otherwise("both").alias("source"),
            "review.label",
            F.zeroifnull("n").alias("n_entries"),
            "entry.movie_id",
            "entry.author",
            "entry.review_date",
            F.coalesce(*text_cols).alias("document"),
        ),
        review_pages_quarantine=get_unreadable_pages(pages),
        review_entries_quarantine=entries.filter(~has_id),
    )
    return saved_reviews
