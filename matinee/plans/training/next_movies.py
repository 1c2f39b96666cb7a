"""Implicit-feedback recommendations: predict what users will watch, ignoring rating values."""

from dataclasses import asdict
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K, filter_to_catalogue
from matinee.analysis.recommend import collect_seen_movies, recommend_unseen_movies
from matinee.functions.dates import is_at_or_after
from matinee.functions.stars import PAIR_KEYS, has_ids
from matinee.models.viewing import ViewingSet, ViewingSettings, fit_viewings
from matinee.operators.joins import Spread
from matinee.session import run_concurrently
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize

TRIAL_FROM = "2023-01-01"
FUTURE_FROM = "2024-01-01"
REGULARISATION_CHOICES = (0.05, 0.2)
CONFIDENCE_CHOICES = (5.0, 20.0)
ONE_TIME_CONFIDENCE_CHOICES = (0.5, 5.0)


def implicit_recommendations(
    spark: SparkSession,
    data_dir: str,
    future_from: str = FUTURE_FROM,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Train an implicit-feedback model and predict each user's next `k` movies.

    Training uses only ratings of catalogue movies with a null timestamp or one before `future_from`.
    """
    data = Dataset(spark, data_dir)
    views = _count_views_before(data, future_from)
    recommendations = recommend_unseen_movies(
        fit_viewings(views), views, data.movies, k
    )
    return recommendations.withColumnRenamed("prediction", "score")


def tune_viewing_model(
    spark: SparkSession,
    data_dir: str,
    trial_from: str = TRIAL_FROM,
    future_from: str = FUTURE_FROM,
    k: int = DEFAULT_TOP_K,
    parallel_fits: int = 4,
) -> DataFrame:
    """Grid search the viewing model's hyperparameters on a time-based validation split.

    Each combination is trained on views before `trial_from` and validated on views from then until
    `future_from`. Later views stay held out. Returns recommendation and hit counts per combination.
    """
    data = Dataset(spark, data_dir)
    train_views = _count_views_before(data, trial_from)
    # Training views are never recommended, so only views from `trial_from` onwards can be hits.
    validation_views = _count_views_before(data, future_from, trial_from).withColumn(
        "watched", F.lit(True)
    )
    training = ViewingSet(train_views)
    seen = materialize(collect_seen_movies(train_views))
    pair_spread = Spread(train_views, *PAIR_KEYS)

    def run_trial(settings: ViewingSettings) -> DataFrame:
        recommendations = recommend_unseen_movies(
            fit_viewings(training, settings), seen, data.movies, k
        )
        joined = pair_spread.gather(recommendations).join(
            validation_views, list(PAIR_KEYS), "left"
        )
        metrics = joined.agg(
            *(F.lit(value).alias(name) for name, value in asdict(settings).items()),
            F.count("*").alias("n_listed"),
            F.count("watched").alias("n_hits"),
        )
        return materialize(metrics)

    grid = product(
        REGULARISATION_CHOICES, CONFIDENCE_CHOICES, ONE_TIME_CONFIDENCE_CHOICES
    )
    trials = run_concurrently(
        spark, run_trial, starmap(ViewingSettings, grid), parallel_fits
    )
    return reduce(DataFrame.union, trials)


def _count_views_before(
    data: Dataset, end_date: str, start_date: str | None = None
) -> DataFrame:
    ratings = (
        data.ratings.filter(is_at_or_after("rated_at", start_date))
        if start_date
        else data.ratings
    )
    views = ratings.filter(has_ids() & ~is_at_or_after("rated_at", end_date)).select(
        *PAIR_KEYS
    )
    spread = Spread(views, "user_id")
    catalogue_views = spread.deal(filter_to_catalogue(views, data.movies))
    return materialize(
        spread.totals(catalogue_views, "movie_id", n_rows=F.count("*")).select(
            *PAIR_KEYS
        )
    )
