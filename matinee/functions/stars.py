"""Column expressions for star ratings: validation, polarity and percentage formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_THRESHOLD = 4.0
LENIENT_THRESHOLD = 3.5
STAR_SCALE = [step / 2 for step in range(1, 11)]
PAIR_KEYS = ["user_id", "movie_id"]


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null for null. Spark sorts NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def has_rating() -> Column:
    """Check whether the rating is finite. It does not have to be on the star scale."""
    return is_finite(F.col("rating"))


def has_ids() -> Column:
    """Check whether both `user_id` and `movie_id` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Check whether the row has both ids and a finite rating, as counting and training require."""
    return has_ids() & has_rating()


def is_valid_dated_rating() -> Column:
    """Check whether the row is a valid rating with a non-null `rated_at`."""
    return is_valid_rating() & F.col("rated_at").isNotNull()


def is_positive(threshold: float = POSITIVE_THRESHOLD) -> Column:
    """Check whether the rating is at least `threshold`. The caller must ensure it is finite."""
    return F.col("rating") >= threshold


def polarity(threshold: float = POSITIVE_THRESHOLD) -> Column:
    """Label the rating 'positive' or 'negative', or return null if it is missing or not finite."""
    return F.when(
        has_rating(), F.when(is_positive(threshold), "positive").otherwise("negative")
    )


def tendency(mean: Column, threshold: float = POSITIVE_THRESHOLD) -> Column:
    """Label a mean rating 'high' or 'low', or return null if it is null."""
    return F.when(mean >= threshold, "high").when(mean < threshold, "low")


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage (0 to 100) of `total`, or null if `total` is zero or null."""
    return F.try_divide(part, total) * 100


def format_count_with_percent(count: Column, percent: Column) -> Column:
    """Format a count with its percentage, such as `3 (75.00%)`, using half-even rounding."""
    return F.concat(
        count.cast("string"), F.lit(" ("), F.format_number(percent, 2), F.lit("%)")
    )


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows that match `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))
