"""Schemas and readers for the input tables shared by all jobs."""

from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.delimited import TEXT_LAYOUTS, read_delimited
from matinee.storage.files import SharedPath, escape_glob

DELIVERED_LINES_SCHEMA = "line_id bigint, delivery int, line string"

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at timestamp",
    "requests": (
        "request_id bigint, requested_at timestamp, route string, "
        "title string, genre string, user_id bigint"
    ),
    "reviews": "id bigint, document string, label int",
    "review_dumps": "dump_id bigint, body string",
    "rating_lines": DELIVERED_LINES_SCHEMA,
    "tag_lines": DELIVERED_LINES_SCHEMA,
    "movie_lines": DELIVERED_LINES_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
}


class Dataset:
    """A folder of input tables, each stored as a Parquet file or folder named `<name>.parquet`.

    If the Parquet table is missing, movies, ratings, tags and reviews fall back to
    `movies.csv`, `ratings.csv`, `tags.csv` and `reviews.tsv` respectively.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self._is_text(name):
            return self.text_table(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def files(self, name: str) -> list[str]:
        """Return the sorted paths of a table's input files."""
        return sorted(map(unquote, self.table(name).inputFiles()))

    def part(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read only the given `files` of a table."""
        if files and self._is_text(name):
            return read_delimited(
                self.spark, list(map(escape_glob, files)), TEXT_LAYOUTS[name]
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(*map(escape_glob, files))

    def text_table(self, name: str) -> DataFrame:
        """Read a table from its delimited text file or folder."""
        layout = TEXT_LAYOUTS[name]
        return read_delimited(self.spark, f"{self.folder}/{layout.file_name}", layout)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving Parquet files as a streaming DataFrame."""
        path = f"{self.folder}/{name}.parquet"
        if SharedPath(self.spark, path).is_file():
            # The file stream source requires a directory or glob, so match a single file by glob.
            path = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    def _is_text(self, name: str) -> bool:
        parquet_path = f"{self.folder}/{name}.parquet"
        return (
            name in TEXT_LAYOUTS and not SharedPath(self.spark, parquet_path).exists()
        )

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("movie_tags")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")
