"""Extract arguments from the requests table, deduplicated so that each is processed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TITLE_ROUTE = "/movie"
GENRE_ROUTE = "/genre"
RECOMMENDATION_ROUTE = "/recommendation"

ROUTE_ARGUMENTS = {
    TITLE_ROUTE: "title",
    GENRE_ROUTE: "genre",
    RECOMMENDATION_ROUTE: "user_id",
}


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests for `route` whose required argument is not null."""
    return requests.filter(
        (F.col("route") == route) & F.col(ROUTE_ARGUMENTS[route]).isNotNull()
    )


def get_requested_titles(requests: DataFrame) -> DataFrame:
    """Return the distinct `title` values from movie sentiment requests."""
    return filter_by_route(requests, TITLE_ROUTE).select("title").distinct()


def get_requested_genres(requests: DataFrame) -> DataFrame:
    """Return the distinct `genre` values from requests for a genre's top movies."""
    return filter_by_route(requests, GENRE_ROUTE).select("genre").distinct()


def get_requesting_users(requests: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values from recommendation requests."""
    return filter_by_route(requests, RECOMMENDATION_ROUTE).select("user_id").distinct()
