"""Read and parse fetched review pages, where each body is a multiline JSON array of reviews."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matinee.storage.files import SharedPath

_IDS = ("id", "movie_id")
_TEXTS = ("author", "date", "text")
_RAW_PAGE_SCHEMA = "array<struct<id variant, movie_id variant, author string, date string, text string>>"
_PAGE_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(_IDS, pa.int64()) | dict.fromkeys(_TEXTS, pa.string()))
)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder's `*.json` files, as `(dump_id, body)` with one row per file.

    A file named `<number>.json` uses that number as its ID; any other uses a hash of its name.
    """
    file_name = F.col("_metadata.file_name")
    file_id = F.regexp_extract(file_name, r"\A(0|[1-9][0-9]*)\.json\z", 1).try_cast(
        "bigint"
    )
    pattern = "*" if SharedPath(spark, path).is_file() else "*.json"
    files = spark.read.text(path, wholetext=True, pathGlobFilter=pattern)
    return files.select(
        F.coalesce(file_id, F.xxhash64(file_name)).alias("dump_id"),
        F.col("value").alias("body"),
    )


def extract_page_entries(pages: DataFrame) -> DataFrame:
    """Explode parseable pages into one typed row per top-level object, with a 1-based position."""
    elements = _parse_pages(pages).select(
        "dump_id", F.posexplode_outer("entries").alias("at", "entry")
    )
    date = F.regexp_extract("entry.date", r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0)
    return elements.where(F.col("entry").isNotNull()).select(
        "dump_id",
        (F.col("at") + 1).alias("position"),
        "entry.id",
        "entry.movie_id",
        "entry.author",
        date.try_cast("date").alias("review_date"),
        "entry.text",
    )


def get_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages whose body is null, truncated or otherwise not a single complete JSON array."""
    return (
        _parse_pages(pages).where(F.col("entries").isNull()).select("dump_id", "body")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Add the `entries` array, which is null if parsing fails. Non-object elements become null.

    Spark rejects some valid JSON, such as duplicate keys or very long strings. Only the bodies
    it rejects fall back to the Python parser.
    """

    @F.arrow_udf(from_arrow_type(_PAGE_ARROW_TYPE))
    def parse_fallback(bodies: pa.Array) -> pa.Array:
        return pa.array(map(_parse_in_python, bodies.to_pylist()), _PAGE_ARROW_TYPE)

    pages = pages.withColumn("entries", F.explode(F.array(_parse_in_spark())))
    unparsed_body = F.when(F.col("entries").isNull(), F.col("body"))
    return pages.withColumn(
        "entries", F.coalesce("entries", parse_fallback(unparsed_body))
    )


def _parse_in_spark() -> Column:
    """Parse `body` with Spark's JSON parser, rejecting trailing content.

    Spark ignores anything after the first value, so the body is parsed as `[body, checksum]`: the
    checksum is the second element only if there is no trailing content. IDs must be JSON integers;
    strings, fractional numbers and booleans are not coerced.
    """

    def cast_entry(entry: Column) -> Column:
        ids = (F.to_json(entry[name]).try_cast("bigint").alias(name) for name in _IDS)
        texts = (entry[name].alias(name) for name in _TEXTS)
        return F.when(entry.isNotNull(), F.struct(*ids, *texts))

    checksum = F.xxhash64("body")
    parsed = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), checksum, F.lit("]"))
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == checksum,
    )
    return F.transform(
        F.try_variant_get(F.get(validated, 0), "$[0]", _RAW_PAGE_SCHEMA), cast_entry
    )


def _parse_in_python(body: str | None) -> list[dict | None] | None:
    def parse_id(value: object) -> int | None:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    def encode_text(value: object) -> bytes | None:
        if not isinstance(value, str | None):
            value = json.dumps(
                value, ensure_ascii=False, separators=(",", ":"), sort_keys=True
            )
        return value and value.encode(errors="replace")

    def cast_entry(entry: dict) -> dict:
        ids = {name: parse_id(entry.get(name)) for name in _IDS}
        return ids | {name: encode_text(entry.get(name)) for name in _TEXTS}

    try:
        # NaN and Infinity are not valid JSON; `int` rejects them with a ValueError.
        page = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    if not isinstance(page, list):
        return None
    return [cast_entry(entry) if isinstance(entry, dict) else None for entry in page]
