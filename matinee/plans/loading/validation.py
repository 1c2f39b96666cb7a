"""Validate ratings before aggregation or model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.stars import STAR_SCALE, has_ids, has_rating
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import repeat_rows
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import cached
from matinee.storage.tables import Output


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ratings, then quarantine and return rejected rows with their first failed check.

    Rejection reasons are 'missing_id', 'missing_rating', 'off_scale', 'unknown_movie' and 'repeat'
    (each extra copy of a valid row). Together, `accepted_ratings` and `ratings_quarantine` contain
    exactly the input rows.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    columns = data.ratings.columns
    known_movies = data.movies.select("movie_id", F.lit(True).alias("is_known"))
    reason = (
        F.when(~has_ids(), "missing_id")
        .when(F.isnull("rating") | ~has_rating(), "missing_rating")
        .when(~F.col("rating").isin(STAR_SCALE), "off_scale")
        .when(F.isnull("is_known"), "unknown_movie")
    )
    checked = skew_join(data.ratings, known_movies, "movie_id", "left")
    checked = checked.select(*columns, reason.alias("reason"))
    salting = Spread(data.ratings.filter(has_ids()), *columns)
    row_counts = salting.totals(
        salting.deal(checked.filter(F.isnull("reason"))), n_copies=F.count("*")
    )
    deduplicated = row_counts.select(*columns, (F.col("n_copies") - 1).alias("extra"))
    with cached(deduplicated):
        output.table("accepted_ratings").replace(deduplicated.drop("extra"))
        duplicates = repeat_rows(deduplicated.filter("extra > 0"), "extra").select(
            "*", F.lit("repeat")
        )
        invalid = checked.filter(F.isnotnull("reason"))
        return output.table("ratings_quarantine").replace(invalid.union(duplicates))
