"""Read and write CSV and TSV files with a header row."""

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.sources.records import read_records


class Field(NamedTuple):
    """Target name and type of a source column. Source timestamps are in epoch seconds."""

    name: str
    type: str


class FileLayout(NamedTuple):
    """Layout of a delimited file: default file name, fields keyed by header name, and separator."""

    file_name: str
    fields: Mapping[str, Field]
    separator: str = ","


_USER_FIELD = {"userId": Field("user_id", "bigint")}
_MOVIE_FIELD = {"movieId": Field("movie_id", "bigint")}

TEXT_LAYOUTS = {
    "movies": FileLayout(
        "movies.csv",
        {
            **_MOVIE_FIELD,
            "title": Field("title", "string"),
            "genres": Field("genres", "string"),
        },
    ),
    "ratings": FileLayout(
        "ratings.csv",
        {
            **_USER_FIELD,
            **_MOVIE_FIELD,
            "rating": Field("rating", "double"),
            "timestamp": Field("rated_at", "timestamp"),
        },
    ),
    "movie_tags": FileLayout(
        "tags.csv",
        {
            **_USER_FIELD,
            **_MOVIE_FIELD,
            "tag": Field("tag", "string"),
            "timestamp": Field("tagged_at", "timestamp"),
        },
    ),
    "reviews": FileLayout(
        "reviews.tsv",
        {
            "id": Field("id", "bigint"),
            "document": Field("document", "string"),
            "label": Field("label", "int"),
        },
        separator="\t",
    ),
}

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Valid range of epoch seconds, covering years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def read_delimited(
    spark: SparkSession, path: str | Sequence[str], layout: FileLayout
) -> DataFrame:
    """Read UTF-8 files or folders into typed columns; empty and malformed values become null.

    Columns are resolved by header name, so column order and extra columns are ignored. Raises
    `ValueError` if a column is missing or headers differ between files. Empty lines and repeated
    headers are skipped. Parsing runs in parallel and behaves the same for any file size.
    """
    headers, records = read_records(spark, path, layout.separator)
    if len(headers) > 1:
        raise ValueError(
            f"In {path}, one header does not conform to another: {headers}."
        )
    names = next(csv.reader(headers, delimiter=layout.separator), [])
    missing = [name for name in layout.fields if name not in names]
    if missing:
        raise ValueError(f"The header of {path} lacks {missing}; it has {names}.")

    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    values = F.from_csv("record", schema, {**_CSV_OPTIONS, "sep": layout.separator})
    raw = records.filter(F.col("record") != headers[0]).select(
        F.inline(F.array(values))
    )
    columns = (
        _cast_field(raw[f"_{names.index(name)}"], field)
        for name, field in layout.fields.items()
    )
    return raw.select(*columns)


def write_delimited(df: DataFrame, path: str, layout: FileLayout) -> None:
    """Write a DataFrame to a new or empty folder, in the format that `read_delimited` expects."""
    columns = [
        (
            F.unix_seconds(field.name)
            if field.type == "timestamp"
            else F.col(field.name)
        ).alias(name)
        for name, field in layout.fields.items()
    ]
    df.select(*columns).write.csv(
        path, "append", sep=layout.separator, header=True, **_CSV_OPTIONS
    )


def _cast_field(raw_col: Column, field: Field) -> Column:
    if field.type != "timestamp":
        return raw_col.try_cast(field.type).alias(field.name)
    seconds = raw_col.try_cast("bigint")
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds)).alias(
        field.name
    )
