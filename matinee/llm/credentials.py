"""Detect and redact credentials using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are
always reported. Weak candidates, such as user names or random-looking strings, are reported only
when a complementary part appears nearby in the same paragraph.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import document_key, with_document_key
from matinee.storage.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex detection rule. The span is capture group `group`, which must end where the match ends."""

    name: str
    part: str
    pattern: str
    group: int = 0
    min_length: int = 1
    max_length: int = 2**31 - 1


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_USER = rf"(?i)(?:user(?:_?name)?|login|client_?id|account_?name){_ASSIGNMENT_OPERATOR}([\w.@-]{{3,}})"
_HOST = rf"(?i)(?:://(?:[^\s/@]{{1,256}}@)?|host{_ASSIGNMENT_OPERATOR}(?!\w+://))([a-z0-9.-]*[a-z0-9](?::\d+)?)"
_OPAQUE_TOKEN = r"(?<![\w+/.-])(?=[\w+/-]{24})(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])(?=[\w+/-]*\d)[\w+/-]+={0,2}"

STRONG_PATTERNS = (
    SecretPattern("assign", "secret", _ASSIGNMENT, group=2, min_length=8),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "secret", r"[0-9a-f]{32,}"),
)
WEAK_PATTERNS = (
    SecretPattern("short", "secret", _ASSIGNMENT, group=2, min_length=4, max_length=7),
    SecretPattern("opaque", "secret", _OPAQUE_TOKEN),
    SecretPattern(
        "userinfo", "secret", r"://[^\s/:@]{1,127}:([^\s/@]{1,128})(?=@)", group=1
    ),
    SecretPattern("user", "identifier", _USER, group=1),
    SecretPattern("endpoint", "endpoint", _HOST, group=1),
)
PARAGRAPH_BREAK = SecretPattern("break", "break", r"\n[\t\r ]*\n")
ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, PARAGRAPH_BREAK)


def find_secrets(
    docs: DataFrame, max_distance: int = 300, whole_matches: bool = False
) -> DataFrame:
    """Return `(doc_id, spans)` for each row, where a span is `(start, end, kind, part, linked)`.

    Offsets are zero-based, in code points, and `end` is exclusive. For an assignment, the span covers
    the value; with `whole_matches`, a strong match also includes the keyword. Matches of one kind
    are leftmost and non-overlapping. Spans are sorted by `start`, then by `ALL_PATTERNS` order.
    `linked` is true if a complementary part is within `max_distance` characters of the value: a
    secret for an identifier or endpoint, and vice versa.

    Null and empty texts have no spans, and long texts are not truncated. Each row gets its own spans,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces
    empty output.
    """
    spans = _find_secret_spans(docs, max_distance, whole_matches)
    joined = docs.select(document_key()).join(spans, "document", "left")
    return joined.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, max_distance: int = 300, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each span from `find_secrets` with `placeholder`, preserving all rows and columns.

    Overlapping or adjacent spans share one placeholder. If present, `n_chars` is recomputed for
    redacted rows.
    """
    joined = with_document_key(docs).join(
        materialize(_find_secret_spans(docs, max_distance)), "document", "left"
    )
    redacted = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", n_chars)
    has_spans = F.col("spans").isNotNull()
    return (
        joined.withColumn(
            "text", F.when(has_spans, _redact_spans("row.text", "spans", placeholder))
        )
        .select(F.when(has_spans, redacted).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def _find_secret_spans(
    docs: DataFrame, max_distance: int, whole_matches: bool = False
) -> DataFrame:
    candidates = _link_nearby_parts(materialize(_find_candidates(docs)), max_distance)
    is_strong = F.col("rank") < len(STRONG_PATTERNS)
    reported = candidates.filter(is_strong | F.col("linked"))
    if whole_matches:
        start = F.when(is_strong, F.col("end") - F.col("match_length")).otherwise(
            F.col("start")
        )
        reported = reported.withColumn("start", start)
    span = F.struct("start", "end", "kind", "part", "linked").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rank", span)))
    return reported.groupBy("document").agg(sorted_spans["span"].alias("spans"))


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate match with its offsets and paragraph index (`scope`)."""
    strong, weak = (
        F.concat(*map(_extract_matches, patterns))
        for patterns in (STRONG_PATTERNS, WEAK_PATTERNS)
    )
    breaks = F.when(F.size("found") > 0, _extract_matches(PARAGRAPH_BREAK))
    end = F.sum("advance").over(Window.partitionBy("document", "rank").orderBy("nth"))
    is_break = F.col("kind") == PARAGRAPH_BREAK.name
    paragraph_index = F.count_if(is_break).over(
        Window.partitionBy("document").orderBy("start")
    )
    return (
        docs.select("doc_id", "text", F.concat(strong, weak).alias("found"))
        .select(document_key(), F.concat("found", breaks).alias("found"))
        .select(
            "document",
            F.inline(F.filter("found", lambda match: match.advance.isNotNull())),
        )
        .repartition("document")
        .distinct()
        .withColumn("end", end.cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", paragraph_index)
        .filter(F.col("fits") & ~is_break)
        .select(
            "document", "scope", "rank", "kind", "part", "start", "end", "match_length"
        )
    )


def _extract_matches(kind: SecretPattern) -> Column:
    """Build an array of match structs for one pattern.

    Spark does not return match offsets, so each struct records `advance`, the distance from the end
    of the previous match to the end of this one.
    """
    pattern = F.lit(kind.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, kind.group).alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        length = F.length(segment["value"])
        return F.struct(
            F.lit(ALL_PATTERNS.index(kind)).alias("rank"),
            F.lit(kind.name).alias("kind"),
            F.lit(kind.part).alias("part"),
            index.alias("nth"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            length.alias("length"),
            F.length(segment["match"]).alias("match_length"),
            length.between(kind.min_length, kind.max_length).alias("fits"),
        )

    return F.when(
        F.rlike("text", pattern), F.transform(segments, build_match_struct)
    ).otherwise(F.array())


def _link_nearby_parts(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Flag candidates that have a complementary part within `max_distance` in the same paragraph.

    Uses a binned range join so that each candidate is compared only with its neighbours.
    """

    def explode_bins(margin: int) -> Column:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        return F.explode(
            F.sequence(*(F.floor(bound / (max_distance + 1)) for bound in bounds))
        ).alias("cell")

    is_secret = F.col("part") == "secret"
    join_keys = ["document", "rank", "start"]
    left = candidates.select(
        "*", explode_bins(max_distance), (~is_secret).alias("needs_secret")
    )
    right = candidates.select(
        "document",
        "scope",
        explode_bins(0),
        is_secret.alias("needs_secret"),
        F.struct("start", "end").alias("other"),
    )
    distance = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    links = (
        left.join(right, ["document", "scope", "cell", "needs_secret"])
        .filter(distance.between(0, max_distance))
        .select(*join_keys, F.lit(True).alias("linked"))
        .distinct()
    )
    return candidates.join(links, join_keys, "left").fillna({"linked": False})


def _redact_spans(text_col: str, spans_col: str, placeholder: str) -> Column:
    """Replace spans with `placeholder`, keeping the gaps between them.

    Each gap runs from the n-th smallest end offset to the start of span n + 1. Gaps are sliced from
    UTF-32 bytes because a fixed-width encoding allows constant-time indexing.
    """
    starts = F.col(spans_col)["start"]
    ends = F.sort_array(F.col(spans_col)["end"])
    next_starts = F.array_append(
        F.slice(starts, 2, F.size(spans_col)), F.length(text_col) + 1
    )

    def join_gaps(utf32_text: Column) -> Column:
        def format_gap(end: Column, next_start: Column) -> Column:
            gap_bytes = F.substring(utf32_text, 4 * end + 1, 4 * (next_start - end))
            with_placeholder = F.concat(
                F.lit(placeholder.encode("utf-32-be")), gap_bytes
            )
            return F.when(next_start > end, F.decode(with_placeholder, "UTF-32"))

        return F.array_join(F.zip_with(ends, next_starts, format_gap), "")

    redacted_suffix = F.transform(F.array(F.encode(text_col, "UTF-32")), join_gaps)
    return F.concat_ws("", F.left(F.col(text_col), starts[0]), redacted_suffix)
