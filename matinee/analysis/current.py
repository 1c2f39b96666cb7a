"""Deduplicate ratings to the latest record per user and movie.

Null timestamps sort as oldest, and timestamp ties are broken by the highest rating, so the result
never depends on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import PAIR_KEYS, is_valid_rating


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-movie pair."""
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    latest_per_pair = ratings.filter(is_valid_rating()).groupBy(*PAIR_KEYS).agg(latest)
    return latest_per_pair.select(*PAIR_KEYS, "latest.rating", "latest.rated_at")


def get_rating_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated `incoming` ratings to upsert, with any previous rating in `replaced`.

    The existing table is first filtered to the incoming keys, so a small batch never shuffles it.
    """
    version = F.struct("rated_at", "rating")
    matched = existing.join(incoming, PAIR_KEYS, "left_semi").select(
        *PAIR_KEYS, version.alias("stored")
    )
    joined = incoming.join(matched, PAIR_KEYS, "left")
    upserts = joined.filter(F.isnull("stored") | (version > F.col("stored")))
    return upserts.select(*incoming.columns, F.col("stored.rating").alias("replaced"))
