"""Licence detection by hashing canonical text, based on the SPDX matching guidelines."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import document_key
from matinee.llm.known_licences import CATEGORIES, known_licences
from matinee.llm.sieve import bloom_prefilter
from matinee.operators.joins import skew_join
from matinee.storage.scratch import materialize

SCOPES = ("text", "paragraph", "line")

# Maps equivalent words and word prefixes to their canonical spelling.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A line starting with "copyright" and one of these words is wrapped licence text, not a notice.
_IN_PROSE = (
    r"(?:notices?|holders?|owners?|statements?|laws?|licen[cs]es?|interest|and|or|in)\b"
)
_COPYRIGHT = (
    rf"(?:copyright\b(?!\W*{_IN_PROSE})|©|\(c\) *\d).*?(?=all rights reserved|$)"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?=\s)"
_IGNORED_LINE_START = (
    rf"(?md)\n[^\p{{L}}\p{{N}}\n]{{0,80}}?(?:{_COPYRIGHT}|{_LIST_NUMBER})"
)


def find_licence_matches(
    docs: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return `(document, scope, licence, category)` for each known licence found in a document.

    A match must span an entire `text`, `paragraph` or `line`, so a passing mention or a modified
    licence text does not match. Matching ignores case, whitespace, punctuation, comment markers,
    list numbers, copyright lines and `SPELLING_VARIANTS`. The catalogue has
    `(licence, category, text)` rows, may be of any size, and defaults to `known_licences`.
    """
    if catalogue is None:
        catalogue = docs.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(known_licences()))
        )
    digest = F.sha2("canonical", 256).alias("digest")
    lookup = materialize(
        catalogue.select(
            "licence", "category", canonical_text("text").alias("canonical")
        )
        .filter(F.col("canonical") != "")
        .distinct()
    )
    segments = docs.select(document_key(), _canonical_lines("text").alias("lines"))
    segments = segments.select(
        "document",
        F.posexplode(_split_by_scope(F.col("lines"))).alias("level", "units"),
    )
    segments = segments.select(
        "document", "level", F.explode_outer("units").alias("canonical")
    )
    candidates = materialize(
        bloom_prefilter(segments, lookup, "canonical").select(
            "document", "level", digest
        )
    )
    return (
        skew_join(candidates, lookup.select("licence", "category", digest), "digest")
        .groupBy("document", "licence", "category")
        .agg(F.get(F.lit(list(SCOPES)), F.min("level")).alias("scope"))
        .select("document", "scope", "licence", "category")
    )


def identify_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return `(doc_id, licence, category, scope, licences)` per row, using `find_licence_matches`.

    `licences` lists all matches. The primary licence is a full-text match if there is one,
    otherwise the most restrictive, with ties broken by name. "All rights reserved" applies only if
    no licence is granted. Rows with no match, including null and empty texts, get the category
    `unknown`.

    Long texts are not truncated, and every row gets a result, even if it is a duplicate or has no
    id. Other columns are ignored, and empty input produces empty output.
    """
    precedence = F.struct(
        F.col("scope") != "text",
        F.col("category") == "reserved",
        -F.array_position(F.lit(list(CATEGORIES)), F.col("category")),
        "licence",
    )
    matches = (
        find_licence_matches(docs, catalogue)
        .groupBy("document")
        .agg(
            F.min_by(F.struct("licence", "category", "scope"), precedence).alias(
                "governing"
            ),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )
    return (
        docs.select(document_key())
        .join(matches, "document", "left")
        .select(
            "document.doc_id",
            "governing.licence",
            F.coalesce("governing.category", F.lit("unknown")).alias("category"),
            "governing.scope",
            F.coalesce("licences", F.array()).alias("licences"),
        )
    )


def canonical_text(text: Column | str) -> Column:
    """Normalise text to the letters and digits that are significant for licence matching."""
    return _join_lines(_canonical_lines(text))


def _canonical_lines(text: Column | str) -> Column:
    lines = F.concat(F.lit("\n"), F.lower(text))
    lines = F.regexp_replace(lines, _IGNORED_LINE_START, "\n")
    for variant, replacement in SPELLING_VARIANTS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(F.replace(lines, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _split_by_scope(lines: Column) -> Column:
    """Return an array of canonical text segments for each scope in `SCOPES`."""
    paragraphs = F.split(_join_lines(F.replace(lines, F.lit("\n\n"), F.lit(" "))), " ")
    return F.array(F.array(_join_lines(lines)), paragraphs, F.split(lines, "\n"))


def _join_lines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))
