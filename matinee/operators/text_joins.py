"""Exact substring and edit-distance joins, implemented as equi-joins on n-grams and segments."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join

NGRAM_LENGTH = 4
MAX_EDIT_DISTANCE = 2
N_SEGMENTS = 5


def substring_join(
    queries: DataFrame, query_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Join each query to the texts that contain it as a literal substring; nulls never match.

    Each text is indexed by its n-grams of up to `NGRAM_LENGTH` characters, including the empty
    string. Queries are joined to that index on their prefix, then filtered on the full substring.
    """
    starts = F.sequence(F.lit(1), F.length(text_col) + 1)

    def extract_ngrams(length: Column) -> Column:
        return F.transform(starts, lambda start: F.col(text_col).substr(start, length))

    lengths = F.sequence(F.lit(0), F.lit(NGRAM_LENGTH))
    ngrams = F.array_distinct(F.flatten(F.transform(lengths, extract_ngrams)))
    ngram_index = texts.filter(F.col(text_col).isNotNull()).withColumn(
        "_gram", F.explode(ngrams)
    )
    keyed_queries = queries.withColumn("_gram", F.substring(query_col, 1, NGRAM_LENGTH))
    return (
        skew_join(keyed_queries, ngram_index, "_gram")
        .filter(F.col(text_col).contains(F.col(query_col)))
        .drop("_gram")
    )


def edit_distance_join(
    queries: DataFrame, query_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Join each query to the texts at edit distance 2 or less, adding `distance`.

    Each text is split into `N_SEGMENTS` segments. Two edits affect at most two of them, and the rest
    appear unchanged in the query: those before the first edited segment are its prefix, those after
    the second are its suffix, and those in between shift by at most one position. Both sides get a
    join key from the remaining segments for every segment pair, and only candidates that share a key
    are compared. No match is missed, but the result may contain duplicate pairs.
    """
    segment_pairs = list(combinations(range(N_SEGMENTS), 2))
    text_key_specs = [(first, second, 0, 0) for first, second in segment_pairs]
    query_key_specs = [
        (first, second, length_delta, shift)
        for first, second in segment_pairs
        for length_delta in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
        for shift in (-1, 0, 1)
        if (shift == 0 if second == first + 1 else abs(length_delta - shift) <= 1)
    ]
    candidates = skew_join(
        _add_segment_join_keys(queries, query_col, query_key_specs),
        _add_segment_join_keys(texts, text_col, text_key_specs),
        "_key",
    )
    with_distance = candidates.withColumn(
        "distance", F.levenshtein(query_col, text_col, MAX_EDIT_DISTANCE)
    )
    return with_distance.filter(F.col("distance") >= 0).drop("_key")


def _add_segment_join_keys(
    df: DataFrame, text_col: str, key_specs: list[tuple]
) -> DataFrame:
    """Explode each row into one row per distinct join key.

    Each key spec gives the two edited segments, the length difference and the middle part's shift.
    """
    text = F.col(text_col)

    def build_join_key(spec: Column) -> Column:
        first, second, length_delta, shift = (spec[i] for i in range(4))
        length = F.length(text) - length_delta

        def segment_start(segment: Column) -> Column:
            return F.floor(segment * length / N_SEGMENTS).cast("int")

        prefix = text.substr(F.lit(1), segment_start(first))
        middle = text.substr(
            segment_start(first + 1) + shift + 1,
            segment_start(second) - segment_start(first + 1),
        )
        suffix = F.right(text, length - segment_start(second + 1))
        return F.xxhash64(length, first, second, prefix, middle, suffix)

    spec_array = F.expr(
        "array(" + ", ".join(f"array{spec}" for spec in key_specs) + ")"
    )
    keys = F.array_distinct(F.transform(spec_array, build_join_key))
    return df.filter(text.isNotNull()).withColumn("_key", F.explode(keys))
