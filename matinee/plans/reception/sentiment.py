"""Compute and store the review counts used by the title and genre reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import filter_to_catalogue, with_sample_tags
from matinee.analysis.reviews import (
    REVIEW_COUNT_COLUMNS,
    compute_review_deltas,
    combine_with_totals,
    compute_catalogue_sentiment,
    count_reviews,
    pair_activity,
    build_review_rows,
)
from matinee.functions.dates import is_at_or_after
from matinee.functions.stars import PAIR_KEYS, POSITIVE_THRESHOLD
from matinee.operators.totals import totals_by
from matinee.sources.dataset import Dataset
from matinee.storage.files import SharedPath
from matinee.storage.scratch import materialize, scratch_scope
from matinee.storage.tables import Output

PROFILE_KEYS = [
    "movie_id",
    "title",
    "genres",
    "positive_count",
    "positive_percentage",
    "negative_count",
    "negative_percentage",
    "tags",
]


def movie_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Write positive and negative review counts and percentages for each catalogue movie.

    Each run overwrites the `movie_sentiment` table in the output directory. The title and genre
    reports read this table when given its path.
    """
    data = Dataset(spark, data_dir)
    sentiment = compute_catalogue_sentiment(
        data.movies, data.ratings, data.tags, threshold
    )
    return Output(spark, output_dir).table("movie_sentiment").replace(sentiment)


def tagged_reviews(
    spark: SparkSession, data_dir: str, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Return one row per review: a rating with its movie, polarity and one of the user's tags."""
    data = Dataset(spark, data_dir)
    return build_review_rows(data.movies, data.ratings, data.tags, threshold)


def export_profiles_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all movie profiles as JSON Lines and return the records read back from the export.

    Null fields are included in the JSON. Each run overwrites the plain `profiles` directory under
    the output directory.
    """
    data = Dataset(spark, data_dir)
    sentiment = compute_catalogue_sentiment(data.movies, data.ratings, data.tags)
    profiles = with_sample_tags(sentiment, data.tags).select(*PROFILE_KEYS)
    lines = spark.read.text(Output(spark, output_dir).export_json("profiles", profiles))
    records = lines.select(
        F.inline(F.array(F.from_json("value", profiles.schema))), "value"
    )
    return records.select(
        *sentiment.columns,
        F.size("tags").alias("n_tags"),
        F.col("value").alias("record")
    )


class IncrementalReviewCounts:
    """Stored review counts, updated incrementally from new ratings and tags.

    Totals per user-movie pair are stored alongside the per-movie counts, because a new tag forms
    reviews with ratings of any age. An update shuffles only the totals of the affected pairs.
    """

    def __init__(self, output: Output):
        self._pairs = output.keyed_table(
            "pair_activity",
            "user_id bigint, movie_id bigint, n_positive bigint, n_negative bigint, n_tags bigint",
            PAIR_KEYS,
            sorted_by="user_id",
        )
        self._counts = output.table(
            "review_counts",
            "movie_id bigint, positive_count bigint, negative_count bigint",
        )

    def next_update(self) -> int:
        return self._counts.versions.next_number()

    def counts(self, after: int | None = None) -> DataFrame:
        """Return the latest counts, or the counts as of version `after` if given."""
        return self._counts.read(None if after is None else after + 1)

    def apply(
        self,
        version: int,
        ratings: DataFrame,
        tags: DataFrame,
        full_refresh: bool = False,
    ) -> None:
        """Merge a batch, or rebuild from it if `full_refresh` is set. Idempotent per version."""
        if self._counts.has(version):
            return
        incoming = pair_activity(ratings, tags)
        if full_refresh or not self._counts.exists():
            self._counts.replace(
                count_reviews(self._pairs.replace(incoming, version)), version
            )
            return
        with scratch_scope(incoming.sparkSession):
            incoming = materialize(incoming)
            existing = self._pairs.near(incoming, before=version).join(
                incoming, PAIR_KEYS, "left_semi"
            )
            totals = self._pairs.upsert(
                totals_by(existing.unionByName(incoming), *PAIR_KEYS), version
            )
            counts = self._counts.read().union(
                compute_review_deltas(combine_with_totals(incoming, totals))
            )
            self._counts.replace(totals_by(counts, "movie_id"), version)


def refresh_movie_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: str = "2024-07-01",
) -> DataFrame:
    """Incrementally refresh the stored review counts with new ratings and tags.

    The first run initializes the counts from rows before `new_from`, then merges the rest. Later
    runs merge new input files regardless of their row timestamps, and are a no-op if there are
    none. A modified or deleted processed file triggers a full refresh. Returns each reviewed
    catalogue movie's counts before and after the latest update.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    count_store = IncrementalReviewCounts(output)
    sources = ("ratings", "movie_tags")
    manifest_table = output.table(
        "merged_files", "source string, path string, stamp string"
    )
    current_files = {
        (source, path, SharedPath(spark, path).stamp())
        for source in sources
        for path in data.files(source)
    }

    # Write the manifest first so that an interrupted update resumes with the same files.
    while True:
        version = max(1, count_store.next_update())
        processed_files = set(manifest_table.read(before=version).collect())
        if version > 1 and processed_files == current_files:
            break
        manifest = manifest_table.replace(
            spark.createDataFrame(sorted(current_files), manifest_table.schema), version
        )
        manifest_files = set(manifest.collect())
        full_refresh = not processed_files <= manifest_files
        pending_files = (
            manifest_files if full_refresh else manifest_files - processed_files
        ) & current_files
        ratings, tags = (
            data.part(
                name, [path for source, path, _ in pending_files if source == name]
            )
            for name in sources
        )
        if version == 1:
            is_new_rating = is_at_or_after("rated_at", new_from)
            is_new_tag = is_at_or_after("tagged_at", new_from)
            count_store.apply(
                0, ratings.filter(~is_new_rating), tags.filter(~is_new_tag)
            )
            ratings = ratings.filter(is_new_rating)
            tags = tags.filter(is_new_tag)
        count_store.apply(version, ratings, tags, full_refresh)

    before_columns = ["positive_before", "negative_before"]
    counts_before = count_store.counts(after=version - 2).toDF(
        "movie_id", *before_columns
    )
    counts_after = filter_to_catalogue(count_store.counts(), data.movies)
    comparison = counts_after.join(counts_before, "movie_id", "left").fillna(
        0, before_columns
    )
    return comparison.select("movie_id", *before_columns, *REVIEW_COUNT_COLUMNS)
