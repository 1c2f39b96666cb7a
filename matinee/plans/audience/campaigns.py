"""Detect coordinated campaigns that inflate or deflate movie ratings.

Pairwise account comparison would not scale to campaigns with millions of accounts, so detection
starts from the movies instead:

1. A *surge* is a UTC day on which a movie's count of high or low raters far exceeds its baseline.
   The baseline is the median of the surrounding days, which is robust to the surge itself.
2. Closely spaced surges in the same direction form a *campaign* (the `push` column).
3. A participant is a *suspect* if it has little other activity or repeatedly joins campaigns.
   A regular user who happens to rate the movie that week meets neither condition.
4. Campaigns belong to one *group* if they share more suspect accounts than expected by chance.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.dates import period_index
from matinee.functions.stars import (
    PAIR_KEYS,
    has_ids,
    is_positive,
    is_valid_rating,
    is_valid_dated_rating,
)
from matinee.operators.components import connected_components
from matinee.operators.joins import skew_join
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output

MAX_LOW_RATING = 2.0
SURROUNDING_DAYS = 28
MAX_GAP_DAYS = 1
SINGLE_PURPOSE_FOCUS = 0.5
MIN_REPEAT_CAMPAIGNS = 3
MIN_REPEAT_FOCUS = 0.1
MIN_LINK_OVERLAP = 0.05

_TARGET_KEYS = ["movie_id", "direction"]


def coordinated_rater_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_accounts: int = 10,
    surge_factor: float = 4.0,
) -> DataFrame:
    """Detect groups of coordinated accounts so they can be excluded from counts and training.

    Returns one row per suspect account and campaign, and writes it to `coordinated_raters` in the
    output folder. `group_id` identifies the group's earliest campaign and `n_accounts` is the group
    size. `focus` is the fraction of the account's rated or tagged movies that it targeted in
    campaigns. A surge of legitimate new users looks the same, so treat the results as evidence to
    review rather than proof.
    """
    data = Dataset(spark, data_dir)
    groups = find_coordinated_groups(
        data.ratings, data.tags, min_accounts, surge_factor
    )
    return Output(spark, output_dir).table("coordinated_raters").replace(groups)


def campaign_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out ratings from coordinated accounts and report their impact on each movie.

    Writes the remaining ratings to `screened_ratings` in the output folder. Returns one row per
    movie rated by a coordinated account; `shift` is the change in mean rating caused by those
    accounts, or null if the movie has no other ratings.
    """
    data = Dataset(spark, data_dir)
    suspects = materialize(
        find_coordinated_groups(data.ratings, data.tags).select("user_id").distinct()
    )
    screened = skew_join(data.ratings, suspects, "user_id", "left_anti")
    screened = Output(spark, output_dir).table("screened_ratings").replace(screened)

    def summarize_ratings(
        ratings: DataFrame, count_col: str, mean_col: str
    ) -> DataFrame:
        by_movie = ratings.filter(is_valid_rating()).groupBy("movie_id")
        return by_movie.agg(
            F.count("*").alias(count_col), F.avg("rating").alias(mean_col)
        )

    return (
        summarize_ratings(data.ratings, "n_ratings", "mean_rating")
        .join(
            summarize_ratings(screened, "n_screened", "mean_screened"),
            "movie_id",
            "left",
        )
        .fillna(0, "n_screened")
        .filter(F.col("n_screened") < F.col("n_ratings"))
        .withColumn("shift", F.col("mean_rating") - F.col("mean_screened"))
    )


def find_coordinated_groups(
    ratings: DataFrame,
    tags: DataFrame,
    min_accounts: int = 10,
    surge_factor: float = 4.0,
) -> DataFrame:
    """Compute the result of `coordinated_rater_groups` without writing the output table."""
    direction = F.when(is_positive(), "up").when(
        F.col("rating") <= MAX_LOW_RATING, "down"
    )
    day = period_index("rated_at", timedelta(days=1)).cast("int")
    votes = (
        ratings.filter(is_valid_dated_rating() & direction.isNotNull())
        .select(*PAIR_KEYS, direction.alias("direction"), day.alias("day"))
        .distinct()
    )
    campaign_days = materialize(_find_campaign_days(votes, min_accounts, surge_factor))
    participants = materialize(
        skew_join(votes, campaign_days, [*_TARGET_KEYS, "day"]).drop("day").distinct()
    )
    suspects = materialize(
        skew_join(
            participants, _find_suspect_users(participants, ratings, tags), "user_id"
        ).select(
            "user_id",
            "focus",
            *_TARGET_KEYS,
            F.date_from_unix_date("first_day").alias("started_on"),
            F.date_from_unix_date("last_day").alias("ended_on"),
            F.xxhash64(*_TARGET_KEYS, "first_day").alias("push"),
        )
    )

    components = connected_components(_build_campaign_edges(suspects)).toDF(
        "push", "component"
    )
    members = skew_join(suspects, components, "push")
    groups = members.groupBy("component").agg(
        F.min(F.concat_ws("/", "started_on", *_TARGET_KEYS)).alias("group_id"),
        F.count_distinct("user_id").alias("n_accounts"),
    )
    groups = materialize(groups.filter(F.col("n_accounts") >= min_accounts))
    group_members = skew_join(members, groups, "component")
    return group_members.select("group_id", "n_accounts", *suspects.columns).drop(
        "push"
    )


def _find_campaign_days(
    votes: DataFrame, min_accounts: int, surge_factor: float
) -> DataFrame:
    """Return each surge day with the first and last day of its campaign."""
    n_accounts = F.col("n_accounts")
    target_window = Window.partitionBy(*_TARGET_KEYS)
    day_window = target_window.orderBy("day")
    surrounding_counts = F.collect_list(n_accounts).over(
        day_window.rangeBetween(-SURROUNDING_DAYS, SURROUNDING_DAYS)
    )
    # Days without votes have no row, so sort descending to find the median at a fixed index.
    baseline = F.get(F.sort_array("nearby", asc=False), SURROUNDING_DAYS)
    surges = (
        votes.groupBy(*_TARGET_KEYS, "day")
        .agg(F.count("*").alias("n_accounts"))
        .withColumn("peak", F.max(n_accounts).over(target_window))
        .filter(F.col("peak") > surge_factor)
        .withColumn("nearby", surrounding_counts)
        .filter(n_accounts > surge_factor * (F.zeroifnull(baseline) + 1))
        .withColumn(
            "opens", F.col("day") - F.lag("day").over(day_window) > MAX_GAP_DAYS + 1
        )
        .withColumn("run", F.count_if("opens").over(day_window))
    )
    campaign_window = Window.partitionBy(*_TARGET_KEYS, "run")
    campaign_days = surges.select(
        *_TARGET_KEYS,
        "day",
        F.min("day").over(campaign_window).alias("first_day"),
        F.max("day").over(campaign_window).alias("last_day"),
        F.sum(n_accounts).over(campaign_window).alias("n_votes"),
    )
    return campaign_days.filter(F.col("n_votes") >= min_accounts).drop("n_votes")


def _find_suspect_users(
    participants: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return `(user_id, focus)` for single-purpose accounts and repeat campaign participants."""
    target_counts = participants.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("n_pushed")
    )
    activity = (
        ratings.select(*PAIR_KEYS).union(tags.select(*PAIR_KEYS)).filter(has_ids())
    )
    movie_counts = (
        skew_join(activity, target_counts.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count_distinct("movie_id").alias("n_movies"))
    )
    focus = F.col("n_pushed") / F.col("n_movies")
    is_repeat = (F.col("n_pushed") >= MIN_REPEAT_CAMPAIGNS) & (
        focus >= MIN_REPEAT_FOCUS
    )
    suspects = target_counts.join(movie_counts, "user_id").filter(
        (focus >= SINGLE_PURPOSE_FOCUS) | is_repeat
    )
    return suspects.select("user_id", focus.alias("focus"))


def _build_campaign_edges(suspects: DataFrame) -> DataFrame:
    """Return edges `(a, b)` between campaigns that share enough accounts, plus a self-loop each.

    Accounts with the same set of campaigns are pre-aggregated before campaign pairs are generated.
    """
    campaign_sizes = suspects.groupBy("push").agg(F.count("*").alias("size"))
    user_campaigns = suspects.groupBy("user_id").agg(
        F.sort_array(F.collect_set("push")).alias("pushes")
    )
    overlaps = (
        user_campaigns.groupBy("pushes")
        .count()
        .withColumn("a", F.explode("pushes"))
        .withColumn("b", F.explode("pushes"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_shared"))
        .join(campaign_sizes.toDF("a", "size_a"), "a")
        .join(campaign_sizes.toDF("b", "size_b"), "b")
        .filter(F.col("n_shared") > 1 + MIN_LINK_OVERLAP * F.least("size_a", "size_b"))
    )
    return overlaps.select("a", "b").union(campaign_sizes.select("push", "push"))
