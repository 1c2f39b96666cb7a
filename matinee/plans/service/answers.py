"""Batch entry point that builds JSON responses for all service request types."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import (
    find_movies_by_title,
    top_movies_by_genre,
    with_sample_tags,
)
from matinee.analysis.recommend import recommendations
from matinee.analysis.requests import (
    GENRE_ROUTE,
    RECOMMENDATION_ROUTE,
    ROUTE_ARGUMENTS,
    TITLE_ROUTE,
    get_requested_genres,
    get_requested_titles,
    get_requesting_users,
)
from matinee.analysis.reviews import compute_catalogue_sentiment
from matinee.functions.text import to_json_with_nulls
from matinee.models.factors import FactorModel
from matinee.models.training import fit_ratings
from matinee.operators.joins import skew_join
from matinee.operators.ranking import collect_list_by_rank
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Process title, genre and recommendation requests and write the responses as JSON Lines.

    Input movies, ratings and tags may be Parquet or CSV. Responses are written atomically to
    `responses` in the output directory, so rerunning an interrupted job leaves one response per
    request. If `model_dir` is set, the saved model is loaded instead of training a new one.
    """
    data = Dataset(spark, data_dir)
    model = FactorModel.load(spark, model_dir) if model_dir else None
    responses = build_responses(
        data.requests, data.movies, data.ratings, data.tags, model
    )
    export_dir = Output(spark, output_dir).export_json("responses", responses)
    return spark.read.json(export_dir, responses.schema)


def build_responses(
    requests: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    model: FactorModel | None = None,
) -> DataFrame:
    """Return `(request_id, route, status, n_results, response)` for each distinct request.

    `response` is a JSON array of results in rank order. `status` is 'ok', 'empty' or 'bad_request'
    (unknown route or missing argument, with a null response). Counts, tags and the results of each
    distinct query are computed once. A model is trained only if none is given and there are
    recommendation requests.
    """
    profiles = materialize(
        with_sample_tags(compute_catalogue_sentiment(movies, ratings, tags), tags)
    )
    results = {
        TITLE_ROUTE: find_movies_by_title(profiles, get_requested_titles(requests)),
        GENRE_ROUTE: top_movies_by_genre(profiles, get_requested_genres(requests)),
    }
    users = get_requesting_users(requests)
    if not users.isEmpty():
        model = model or fit_ratings(ratings)
        results[RECOMMENDATION_ROUTE] = recommendations(model, ratings, profiles, users)
    responses = materialize(
        reduce(
            DataFrame.union,
            (_format_answers(df, route) for route, df in results.items()),
        )
    )

    distinct_requests = requests.select(
        "request_id", "route", _route_argument().alias("argument")
    ).distinct()
    is_valid = F.col("argument").isNotNull()
    status = (
        F.when(~is_valid, "bad_request")
        .when(F.col("n_results") > 0, "ok")
        .otherwise("empty")
    )
    return skew_join(
        distinct_requests, responses, ["route", "argument"], "left"
    ).select(
        "request_id",
        "route",
        status.alias("status"),
        F.zeroifnull("n_results").alias("n_results"),
        F.when(is_valid, F.coalesce("response", F.lit("[]"))).alias("response"),
    )


def _route_argument() -> Column:
    """Return the argument for the request's route as a string, or null for an unknown route."""
    return F.coalesce(
        *(
            F.when(F.col("route") == route, F.col(name).cast("string"))
            for route, name in ROUTE_ARGUMENTS.items()
        )
    )


def _format_answers(results: DataFrame, route: str) -> DataFrame:
    record = F.struct(*results.columns)
    ranked = (
        results if "rank" in results.columns else results.withColumn("rank", F.lit(1))
    )
    responses = ranked.groupBy(F.col(ROUTE_ARGUMENTS[route]).alias("argument")).agg(
        F.count("*").cast("int").alias("n_results"),
        to_json_with_nulls(collect_list_by_rank(record)).alias("response"),
    )
    return responses.withColumns(
        {"argument": responses.argument.cast("string"), "route": F.lit(route)}
    )
