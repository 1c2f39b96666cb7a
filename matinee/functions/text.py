"""String expressions for tags, titles, genre lists and review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRE = "(none)"


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, preserving inner spaces and Unicode composition."""
    return F.lower(F.trim(text))


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a `|`-delimited string into distinct genres, dropping empty values and `NO_GENRE`."""
    genre_names = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.array_except(genre_names, F.lit(["", NO_GENRE]))


def release_decade(title: Column | str = "title") -> Column:
    """Extract the decade, such as '1990s' for a title ending in `(1994)`, or 'unknown' if absent."""
    decade_prefix = F.regexp_extract(title, r"\(([0-9]{3})[0-9]\) *\z", 1)
    return F.when(decade_prefix != "", F.concat(decade_prefix, F.lit("0s"))).otherwise(
        "unknown"
    )


def strip_year(title: Column) -> Column:
    """Remove a trailing year, such as ` (1994)`, from a title."""
    return F.regexp_replace(title, r" \([0-9]{4}\)\z", "")


def distinct_words(document: Column | str = "document") -> Column:
    """Tokenize text in any script into distinct lowercase alphanumeric words; empty array for null."""
    text = F.lower(F.coalesce(document, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
