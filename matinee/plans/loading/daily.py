"""Incrementally apply whole deliveries to the catalogue, ratings, tags and review counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from matinee.analysis.current import current_ratings, get_rating_upserts
from matinee.analysis.reviews import REVIEW_COUNT_COLUMNS, review_counts
from matinee.functions.stars import PAIR_KEYS, POSITIVE_THRESHOLD, has_ids
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import is_large, partition_count_for_rows
from matinee.operators.ranking import first_per_group
from matinee.operators.totals import totals_by
from matinee.sources.dataset import DELIVERED_LINES_SCHEMA, SCHEMAS, Dataset
from matinee.sources.lines import PARSERS, TAG_COLUMNS, get_rejected_lines
from matinee.storage.scratch import (
    materialize,
    materialize_unless_file_scan,
    scratch_scope,
)
from matinee.storage.tables import Output

CHANGE_COLUMNS = ["positive_change", "negative_change"]

# Sentinel delivery id that sorts stored rows before every real delivery.
_STORED_DELIVERY_ID = -(2**31)


class DeliveryTables:
    """A set of tables under one path that are versioned together.

    An update logs its deliveries first and commits by writing the review counts last. `read`
    returns only committed versions, and an interrupted update resumes with the logged deliveries.
    """

    def __init__(self, spark: SparkSession, path: str | None):
        folder = Output(spark, path)
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("movie_id", *REVIEW_COUNT_COLUMNS)
        )
        changes_schema = ", ".join(f"{name} bigint" for name in CHANGE_COLUMNS)
        self._spark = spark
        # Source ratings and tags already probed for skew; valid until an update changes the tables.
        self._probed: dict[str, DataFrame] = {}
        self._tables = {
            "deliveries": folder.table("deliveries", "delivery int, version int"),
            "catalogue": folder.table("catalogue"),
            "ratings": folder.keyed_table(
                "ratings", SCHEMAS["ratings"], PAIR_KEYS, "user_id"
            ),
            "tags": folder.keyed_table("tags", SCHEMAS["movie_tags"], [], "user_id"),
            "quarantine": folder.keyed_table(
                "quarantine", f"source string, {DELIVERED_LINES_SCHEMA}", []
            ),
            "changes": folder.keyed_table(
                "changes", f"delivery int, {counts_schema}, {changes_schema}", []
            ),
            "review_counts": folder.table("review_counts", counts_schema),
        }

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed update.

        `review_counts` also includes movies that are not in the catalogue.
        """
        return self._tables[name].read(before=self._next_version())

    def start_from(self, data: Dataset) -> None:
        """Run the initial load of movies, ratings and tags, unless a version is already committed.

        Ratings and tags are each probed for skew once, and the results are reused to plan the
        shuffles of the first update.
        """
        if self._next_version():
            return
        initial_metadata = {
            "delivery": F.lit(_STORED_DELIVERY_ID),
            "line_id": F.lit(None).cast("bigint"),
        }
        self._tables["catalogue"].replace(data.movies.withColumns(initial_metadata), 0)
        ratings = materialize_unless_file_scan(data.ratings)
        tags = materialize_unless_file_scan(data.tags)
        self._probed = {
            "ratings": ratings.filter(has_ids()),
            "tags": tags.filter(has_ids()),
        }
        rating_spread = Spread(self._probed["ratings"], *PAIR_KEYS)
        # Stored ratings are deduplicated per user-movie pair, so only tags can cause a hot key.
        review_spread = Spread(self._probed["tags"], *PAIR_KEYS).with_room_for(
            rating_spread.n_rows
        )

        ratings = _get_latest_ratings_sorted(ratings, rating_spread)
        ratings = self._tables["ratings"].upsert(ratings, 0, is_sorted=True)
        tags = self._tables["tags"].upsert(
            self._tables["tags"].in_order(tags), 0, is_sorted=True
        )
        self._tables["review_counts"].replace(
            review_counts(ratings, tags, spread=review_spread), 0
        )

    def apply_pending(self, data: Dataset) -> bool:
        """Apply pending deliveries as a single update, and return whether there were any."""
        version = self._next_version()
        received = reduce(
            DataFrame.union, (data.table(name).select("delivery") for name in PARSERS)
        )
        applied = self.read("deliveries")
        pending = received.distinct().join(applied, "delivery", "left_anti")
        if pending.isEmpty():
            return False
        delivery_log = applied.union(pending.withColumn("version", F.lit(version)))
        to_apply = (
            self._tables["deliveries"]
            .replace(delivery_log, version)
            .filter(F.col("version") == version)
        )
        with scratch_scope(self._spark):
            parsed = {
                name: materialize(
                    parse(
                        skew_join(data.table(name), to_apply, "delivery", "left_semi")
                    )
                )
                for name, parse in PARSERS.items()
            }
            rejected = (
                get_rejected_lines(parsed[source]).withColumn("source", F.lit(source))
                for source in parsed
            )
            self._tables["quarantine"].upsert(
                reduce(DataFrame.union, rejected), version
            )
            self._apply(
                version, **{name: df.filter("is_valid") for name, df in parsed.items()}
            )
        return True

    def _next_version(self) -> int:
        return self._tables["review_counts"].versions.next_number()

    def _rows_of(self, name: str, pairs: DataFrame, version: int) -> DataFrame:
        stored = self._tables[name].near(pairs, version)
        keys_from = self._probed.pop(name, None)
        return materialize(skew_join(stored, pairs, PAIR_KEYS, "left_semi", keys_from))

    def _apply(
        self,
        version: int,
        rating_lines: DataFrame,
        tag_lines: DataFrame,
        movie_lines: DataFrame,
    ) -> None:
        affected_pairs = materialize(
            rating_lines.select(PAIR_KEYS).union(tag_lines.select(PAIR_KEYS)).distinct()
        )
        ratings, tags = (
            self._rows_of(name, affected_pairs, version) for name in ("ratings", "tags")
        )
        new_tags = materialize(
            _union_stored_and_delivered(tags, tag_lines)
            .groupBy(TAG_COLUMNS)
            .agg(F.min("delivery").alias("delivery"))
            .filter(F.col("delivery") > _STORED_DELIVERY_ID)
        )
        deltas = materialize(
            _compute_review_deltas(
                _union_stored_and_delivered(ratings, rating_lines),
                _union_stored_and_delivered(tags, new_tags),
            )
        )
        movies = self.read("catalogue")
        movies = movies.union(movie_lines.select(movies.columns))
        counts = _union_stored_and_delivered(self.read("review_counts"), deltas)

        latest_movies = first_per_group(
            movies, ["movie_id"], [F.desc("delivery"), F.desc("line_id")]
        )
        self._tables["catalogue"].replace(latest_movies, version)
        self._tables["ratings"].upsert(
            get_rating_upserts(current_ratings(rating_lines), ratings), version
        )
        self._tables["tags"].upsert(new_tags, version)
        self._tables["changes"].upsert(
            _compute_catalogue_changes(counts, movies), version
        )
        totals = totals_by(counts.drop("delivery"), "movie_id")
        self._tables["review_counts"].replace(totals, version)


def apply_daily_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each day's movie, rating and tag lines exactly once, and log review count changes.

    Movies and ratings are upserted as in `upsert_catalogue` and `upsert_ratings`, and a tag is
    inserted unless an identical row exists. Reviews join a catalogue movie's current ratings with
    the same users' tags, so a replaced rating no longer counts and a movie added to the catalogue
    picks up its earlier reviews.

    Use `DeliveryTables` to read the output folder. Subsequent runs apply only new deliveries.
    Returns the full change log, with one row per delivery and movie whose counts it changed.
    """
    data = Dataset(spark, data_dir)
    tables = DeliveryTables(spark, output_dir)
    tables.start_from(data)
    while tables.apply_pending(data):
        pass
    return tables.read("changes")


def _get_latest_ratings_sorted(ratings: DataFrame, spread: Spread) -> DataFrame:
    """Return the latest rating per user and movie, deduplicated and sorted in one range shuffle."""
    if spread.salt:
        # Range partitioning cannot split a hot key, so deduplicate hot keys first.
        is_hot_key = spread.n_pieces > 1
        ratings = ratings.filter(~is_hot_key).union(
            materialize(current_ratings(ratings.filter(is_hot_key)))
        )
    if is_large(spread.n_rows):
        partitioned = ratings.repartitionByRange(
            partition_count_for_rows(ratings.sparkSession, spread.n_rows), *PAIR_KEYS
        )
    else:
        partitioned = ratings.repartitionByRange(*PAIR_KEYS)
    return current_ratings(partitioned).sortWithinPartitions(*PAIR_KEYS)


def _union_stored_and_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    stored = stored.withColumn("delivery", F.lit(_STORED_DELIVERY_ID))
    return stored.union(delivered.select(stored.columns))


def _compute_review_deltas(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute review count deltas per movie and delivery, including movies not in the catalogue."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("delivery")
    latest_rating = F.max("latest").over(pair_window)["rating"]
    n_tags = F.sum("n_tags").over(pair_window)
    conditions = zip(
        REVIEW_COUNT_COLUMNS,
        (latest_rating >= POSITIVE_THRESHOLD, latest_rating < POSITIVE_THRESHOLD),
        strict=True,
    )
    rating_events = ratings.select(
        *PAIR_KEYS, "delivery", F.struct("rated_at", "rating").alias("latest")
    )
    return (
        rating_events.unionByName(
            tags.select(*PAIR_KEYS, "delivery"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEYS, "delivery")
        .agg(
            F.max("latest").alias("latest"),
            F.count_if(F.isnull("latest")).alias("n_tags"),
        )
        .withColumns(
            {
                name: F.when(condition, n_tags).otherwise(0)
                for name, condition in conditions
            }
        )
        .select(
            "movie_id",
            "delivery",
            *(
                _diff_from_previous(name, pair_window).alias(name)
                for name in REVIEW_COUNT_COLUMNS
            ),
        )
        .filter(F.col("delivery") > _STORED_DELIVERY_ID)
        .transform(totals_by, "movie_id", "delivery")
    )


def _compute_catalogue_changes(deltas: DataFrame, movies: DataFrame) -> DataFrame:
    movie_window = Window.partitionBy("movie_id").orderBy("delivery")
    catalogue_events = movies.select("movie_id", "delivery", F.lit(1).alias("n_lines"))
    in_catalogue = F.sum("n_lines").over(movie_window) > 0
    running_counts = {
        name: F.zeroifnull(F.when(in_catalogue, F.sum(name).over(movie_window)))
        for name in REVIEW_COUNT_COLUMNS
    }
    return (
        totals_by(
            deltas.unionByName(catalogue_events, allowMissingColumns=True),
            "movie_id",
            "delivery",
        )
        .withColumns(running_counts)
        .withColumns(
            {
                change_col: _diff_from_previous(name, movie_window)
                for name, change_col in zip(
                    REVIEW_COUNT_COLUMNS, CHANGE_COLUMNS, strict=True
                )
            }
        )
        .filter(F.col("delivery") > _STORED_DELIVERY_ID)
        .filter((F.col("positive_change") != 0) | (F.col("negative_change") != 0))
    )


def _diff_from_previous(col_name: str, window: WindowSpec) -> Column:
    return F.col(col_name) - F.lag(col_name, default=0).over(window)
