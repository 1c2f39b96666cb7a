"""Parse daily batches of raw CSV lines and merge them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.current import current_ratings, get_rating_upserts
from matinee.functions.stars import PAIR_KEYS
from matinee.operators.ranking import first_per_group
from matinee.sources.dataset import SCHEMAS, Dataset
from matinee.sources.lines import (
    PARSERS,
    RATING_COLUMNS,
    TAG_COLUMNS,
    get_rejected_lines,
)
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output


def load_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw rating lines into typed rows, flagging malformed values instead of failing.

    Writes valid rows to `delivered_ratings` and invalid rows, with their raw text, to
    `rating_lines_quarantine`. Returns all rows, with whichever fields could be parsed.
    """
    output = Output(spark, output_dir)
    parsed = _parse_and_quarantine(Dataset(spark, data_dir), output, "rating_lines")
    ratings = parsed.select("line_id", *RATING_COLUMNS, "is_valid")
    output.table("delivered_ratings").replace(
        ratings.filter("is_valid").drop("is_valid")
    )
    return ratings


def load_tag_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw tag lines into typed rows, preserving quoted free text.

    Writes valid rows to `delivered_tags` and returns them. Invalid rows go to
    `tag_lines_quarantine`.
    """
    output = Output(spark, output_dir)
    valid = _parse_and_quarantine(Dataset(spark, data_dir), output, "tag_lines").filter(
        "is_valid"
    )
    return output.table("delivered_tags").replace(valid.select("line_id", *TAG_COLUMNS))


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rating lines into the table of current ratings per user and movie.

    The first run initializes `current_ratings` from the input ratings. Each run then writes only
    the incoming ratings that supersede stored ones, so late, duplicate and out-of-order batches
    are safe. Invalid lines go to `rating_lines_quarantine`.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    table = output.keyed_table(
        "current_ratings", SCHEMAS["ratings"], PAIR_KEYS, sorted_by="user_id"
    )
    if not table.exists():
        table.upsert(current_ratings(data.ratings))
    incoming = materialize(
        current_ratings(
            _parse_and_quarantine(data, output, "rating_lines").filter("is_valid")
        )
    )
    table.upsert(get_rating_upserts(incoming, table.near(incoming)))
    return table.read()


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming movie lines into the stored catalogue.

    The latest valid line for a movie overwrites both its title and its genres. The `catalogue`
    table is initialized from the input movies and tracks each row's source line, so replaying an
    old batch does not revert newer changes. `outcome` marks each movie as inserted, updated or
    unchanged relative to the input movies. Invalid lines go to `movie_lines_quarantine`.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    table = output.table("catalogue")
    existing = table.read() if table.exists() else data.movies
    valid = (
        _parse_and_quarantine(data, output, "movie_lines")
        .filter("is_valid")
        .drop("line", "is_valid")
    )
    versions = existing.unionByName(valid, allowMissingColumns=True)
    latest = first_per_group(
        versions, ["movie_id"], [F.desc("delivery"), F.desc("line_id")]
    )
    merged = table.replace(latest).select(data.movies.columns)

    values = F.struct("title", "genres")
    original = data.movies.select("movie_id", values.alias("before"))
    outcome = F.when(F.isnull("before"), "inserted").when(
        F.col("before") == values, "unchanged"
    )
    return merged.join(original, "movie_id", "left").select(
        *merged.columns, outcome.otherwise("updated").alias("outcome")
    )


def _parse_and_quarantine(data: Dataset, output: Output, table_name: str) -> DataFrame:
    """Parse and materialize raw lines, quarantine the invalid ones and return all parsed rows."""
    parsed = PARSERS[table_name](data.table(table_name))
    parsed = materialize(
        parsed.withColumn("line", F.when(~F.col("is_valid"), F.col("line")))
    )
    output.table(f"{table_name}_quarantine").replace(get_rejected_lines(parsed))
    return parsed
