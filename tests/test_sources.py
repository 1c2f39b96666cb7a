"""Tests for text file and JSON page sources. All data, including corrupt records, is synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from matinee.plans.loading.files import (
    load_csv_files,
    load_review_dumps,
    load_review_files,
)
from matinee.plans.written.merging import merge_review_sources
from matinee.session import session_defaults
from matinee.sources.dataset import SCHEMAS
from matinee.sources.delimited import TEXT_LAYOUTS, read_delimited, write_delimited
from matinee.sources.lines import parse_rating_lines, parse_tag_lines
from matinee.sources.review_pages import extract_page_entries
from matinee.storage.tables import Output
from tests.support import assert_same_rows, create_df, utc

MOVIES_CSV = 'movieId,title,genres\n1,"x ""y"", z (1999)",Drama\n2, padded\\ ,\n3,"two\nlines",null\n'
RATINGS_CSV = (
    "userId,movieId,rating,timestamp\n7,1,3.5,60\n7,1,3.5,60\n,1,NaN,\n8,2,x,9e99\n"
)
TAGS_CSV = 'userId,movieId,tag,timestamp\n7,1,"🎬,a",1\n7,1,,2\n7,3,null,3\n'


def write_files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name.replace("_", ".")).write_bytes(text.encode())
    return str(directory)


def test_loads_csv_files_into_typed_tables_with_control_totals(spark, tmp_path):
    data_dir = write_files(
        tmp_path / "in",
        movies_csv=MOVIES_CSV,
        ratings_csv=RATINGS_CSV,
        tags_csv=TAGS_CSV,
    )
    totals = load_csv_files(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        totals,
        [
            (1, 'x "y", z (1999)', "Drama", 3, 7.0, 1, 3),
            (2, " padded\\ ", None, 1, 0.0, 0, 0),
            (3, "two\nlines", "null", 0, 0.0, 1, 4),
        ],
    )
    ratings = Output(spark, str(tmp_path / "out")).table("ratings").read()
    valid_row = (7, 1, 3.5, utc("1970-01-01T00:01"))
    assert_same_rows(
        ratings,
        [valid_row, valid_row, (None, 1, float("nan"), None), (8, 2, None, None)],
    )


def test_missing_column_is_reported_before_any_write(spark, tmp_path):
    tags = "userId,movieId,label,timestamp\n"
    data_dir = write_files(
        tmp_path / "in", movies_csv=MOVIES_CSV, ratings_csv=RATINGS_CSV, tags_csv=tags
    )
    with pytest.raises(ValueError, match=r"tags.csv lacks \['tag'\]"):
        load_csv_files(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_resolves_columns_by_name_with_bom_and_crlf(spark, tmp_path):
    path = write_files(
        tmp_path, a_csv="\ufeffgenres,year,title,movieId\r\nDrama,1999,Alpha,5\r\n"
    )
    assert_same_rows(
        read_delimited(spark, path, TEXT_LAYOUTS["movies"]), [(5, "Alpha", "Drama")]
    )


def test_files_with_different_headers_fail_instead_of_shifting_values(spark, tmp_path):
    path = write_files(
        tmp_path, a_csv=MOVIES_CSV, b_csv="movieId,genres,title\n4,Drama,Delta\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, path, TEXT_LAYOUTS["movies"]).collect()


def test_handles_mixed_line_endings_and_preserves_quoted_newlines(spark, tmp_path):
    path = write_files(
        tmp_path / "movies",
        a_csv="movieId,title,genres\r\n1,A,Drama\n2,B,Comedy\n",
        b_csv='movieId,title,genres\n3,a 5" disk,Drama\r\n\r\n4,D,Comedy',
        c_csv='movieId,title,genres\r\n5,"A\r\nB",Drama\r\n',
    )
    titles = ["A", "B", 'a 5" disk', "D", "A\r\nB"]
    expected = [
        (i, title, ["Comedy", "Drama"][i % 2]) for i, title in enumerate(titles, 1)
    ]
    assert_same_rows(read_delimited(spark, path, TEXT_LAYOUTS["movies"]), expected)
    path = write_files(
        tmp_path / "in", reviews_tsv="id\tdocument\tlabel\r\n1\tA\t0\n2\tB\t1\n"
    )
    assert_same_rows(load_review_files(spark, path), [(1, "A", 0), (2, "B", 1)])


def test_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", ",", '"', "\n", "\r\n", '",', ',"', "\n\n"]
    tags = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(300)]
    tags += ["line\n" * 200, *["plain"] * 100, "x" * 900 + "\n" + "y" * 900]
    escaped_tags = (tag.replace('"', '""') for tag in tags)
    lines = "".join(f'{i},2,"{tag}",3\n' for i, tag in enumerate(escaped_tags))
    path = write_files(tmp_path, a_csv="userId,movieId,tag,timestamp\n" + lines)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, small_partition_conf):
        df = read_delimited(spark, path, TEXT_LAYOUTS["movie_tags"])
        rows = sorted(
            df.select("user_id", "tag", F.spark_partition_id().alias("task")).collect()
        )
    assert [row.tag for row in rows] == tags
    assert len({row.task for row in rows if "\n" in row.tag}) > 4


def test_extracts_entries_from_valid_json_rejected_by_spark(spark):
    bodies = [
        '[{"id": 1, "movie_id": 2, "reply": {"x": 1, "x": 2}}, 7, {"id": true}]',
        f'[{{"id": 3, "text": "{"a" * 21_000_000}"}}, {{"id": 4}}]',
        '[{"id": 5, "x": 1, "x": NaN}]',
    ]
    entries = extract_page_entries(
        create_df(spark, SCHEMAS["review_dumps"], enumerate(bodies))
    )
    assert_same_rows(
        entries.select("position", "id", "movie_id", F.length("text")),
        [
            (1, 1, 2, None),
            (3, None, None, None),
            (1, 3, None, 21_000_000),
            (2, 4, None, None),
        ],
    )


def test_merges_reviews_and_pages_from_explicit_paths(spark, tmp_path):
    page = [
        {
            "id": 2,
            "movie_id": 8,
            "author": "ab",
            "date": "2020-02-03",
            "text": "from the page",
        },
        {"id": 2, "movie_id": 9, "text": "later"},
        {"id": 3, "text": ""},
        {"id": "4"},
    ]
    data_dir = write_files(
        tmp_path / "in",
        labelled_txt="id\tdocument\tlabel\n1\t fine \t1\n1\t fine \t1\n2\t\t0\n",
        page_txt=json.dumps(page, indent=1),
    )
    output_dir = str(tmp_path / "out")
    merged = merge_review_sources(
        spark, "", output_dir, f"{data_dir}/labelled.txt", f"{data_dir}/page.txt"
    )
    assert_same_rows(
        merged,
        [
            (1, "reviews", 1, 0, None, None, None, " fine "),
            (2, "both", 0, 2, 8, "ab", date(2020, 2, 3), "from the page"),
            (3, "pages", None, 1, None, None, None, None),
        ],
    )
    assert (
        Output(spark, output_dir).table("review_entries_quarantine").read().count() == 1
    )


def test_review_text_round_trips_through_tsv(spark, tmp_path):
    texts = ["a\tb", "a\r\nb", "a\rb", "\n", '"', '""', ' "a" ', '\\"', "\\", " "]
    texts += ["null", "#", "\0"]
    texts += ["id\tdocument\tlabel", "좋아요 🎬", "long " * 20_000, None, ""]
    reviews = [(i, text, [0, 1, None][i % 3]) for i, text in enumerate(texts)] * 2
    df = create_df(spark, SCHEMAS["reviews"], reviews)
    write_delimited(df, str(tmp_path / "reviews.tsv"), TEXT_LAYOUTS["reviews"])
    expected = [(i, text or None, label) for i, text, label in reviews]
    assert_same_rows(load_review_files(spark, str(tmp_path)), expected)


def test_loads_review_page_files_and_quarantines_malformed_pages(spark, tmp_path):
    pages = {
        "10_json": '[\n {"id": 1, "text": "caf\\u00e9", "reply": {"id": 9}},\n {"id": "2"}\n]\n',
        "11_json": '[\n {"id": 3},\n {"id": 4',
        "notes_txt": "not a page",
    }
    output_dir = str(tmp_path / "out")
    entries = load_review_dumps(
        spark, "", output_dir, pages_dir=write_files(tmp_path / "in", **pages)
    )
    result = entries.select("dump_id", "position", "id", "text")
    assert_same_rows(result, [(10, 1, 1, "café"), (10, 2, None, None)])
    quarantine = Output(spark, output_dir).table("review_pages_quarantine").read()
    assert_same_rows(quarantine, [(11, pages["11_json"])])


def test_quotes_in_unquoted_field_must_be_balanced(spark):
    lines = create_df(
        spark, "line string", [('1,2,say "hi" now,3',), ('1,2,a 5" disk,3',)]
    )
    assert_same_rows(
        parse_tag_lines(lines).filter("is_valid").select("tag"), [('say "hi" now',)]
    )


def test_rating_that_overflows_double_is_malformed(spark):
    parsed = parse_rating_lines(
        create_df(spark, "line string", [(f"1,2,{'9' * 400},3",)])
    )
    assert_same_rows(
        parsed.select("movie_id", "rating", "is_valid"), [(2, None, False)]
    )
