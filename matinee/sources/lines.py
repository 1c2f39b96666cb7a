"""Parse delivered CSV lines, one record per line, into typed rows.

The parsers are stateless projections, so they also work on streaming DataFrames. Each drops headers
and empty lines, keeps the input columns, and adds the typed fields and `is_valid`. They use regexes
rather than `from_csv`, which repairs an unclosed quote instead of reporting it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.sources.delimited import TEXT_LAYOUTS

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
TAG_COLUMNS = ["user_id", "movie_id", "tag", "tagged_at"]

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"

# Matches a quoted field with inner quotes doubled, or an unquoted field with balanced quotes.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")(?:[^,"]++|"[^,"]*+")*+)'


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse `user_id`, `movie_id`, `rating` and `rated_at`; all four are required.

    A malformed field becomes null without affecting the others. Rating lines are never quoted.
    """
    fields = F.split("line", ",")
    rating = _parse_number(_get_field(2), _DECIMAL_PATTERN, "double")
    columns = {
        "user_id": _parse_number(_get_field(0), _INTEGER_PATTERN),
        "movie_id": _parse_number(_get_field(1), _INTEGER_PATTERN),
        "rating": F.when(F.abs(rating) < math.inf, rating),
        "rated_at": F.timestamp_seconds(
            _parse_number(_get_field(3), _EPOCH_SECONDS_PATTERN)
        ),
    }
    return _parse_lines(
        lines, "ratings", F.when(F.size(fields) == 4, fields), columns, RATING_COLUMNS
    )


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse `user_id`, `movie_id`, `tag` and `tagged_at`; only `tag` is optional."""
    columns = {
        "user_id": _parse_number(_get_field(0), _INTEGER_PATTERN),
        "movie_id": _parse_number(_get_field(1), _INTEGER_PATTERN),
        "tag": F.nullif(_get_field(2), F.lit("")),
        "tagged_at": F.timestamp_seconds(
            _parse_number(_get_field(3), _EPOCH_SECONDS_PATTERN)
        ),
    }
    required = ["user_id", "movie_id", "tagged_at"]
    return _parse_lines(lines, "movie_tags", _split_quoted_fields(4), columns, required)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse `movie_id`, `title` and `genres`; only `movie_id` is required."""
    columns = {
        "movie_id": _parse_number(_get_field(0), _INTEGER_PATTERN),
        "title": F.nullif(_get_field(1), F.lit("")),
        "genres": F.nullif(_get_field(2), F.lit("")),
    }
    return _parse_lines(lines, "movies", _split_quoted_fields(3), columns, ["movie_id"])


PARSERS = {
    "rating_lines": parse_rating_lines,
    "tag_lines": parse_tag_lines,
    "movie_lines": parse_movie_lines,
}


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, for quarantine."""
    return parsed_df.filter(~F.col("is_valid")).select("line_id", "delivery", "line")


def _parse_lines(
    lines: DataFrame,
    table: str,
    fields: Column,
    columns: dict[str, Column],
    required: list[str],
) -> DataFrame:
    header = ",".join(TEXT_LAYOUTS[table].fields)
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    # Exploding single-element arrays stops the optimiser inlining the regexes into every filter.
    return (
        lines.filter(~F.col("line").isin("", header))
        .withColumn("_fields", F.explode(F.array(fields)))
        .select(*lines.columns, F.inline(F.array(record)))
        .withColumn(
            "is_valid", F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required))
        )
    )


def _get_field(index: int) -> Column:
    return F.col("_fields")[index]


def _split_quoted_fields(n_fields: int) -> Column:
    """Split the line into unquoted fields, or return null unless it has exactly `n_fields`."""
    line = F.concat("line", F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(line, F.lit(f"{_FIELD_PATTERN},")), _unquote
    )
    return F.when(line.rlike(rf"\A(?:{_FIELD_PATTERN},){{{n_fields}}}\z"), fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_number(field: Column, pattern: str, data_type: str = "bigint") -> Column:
    return F.when(field.rlike(rf"\A *{pattern} *\z"), field.try_cast(data_type))
