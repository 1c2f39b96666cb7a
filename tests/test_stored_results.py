"""Tests for persisted batch job output, including after reruns and interruptions."""

import json

import pytest

from matinee.jobs import all_jobs, sql_statements
from matinee.plans.loading.deliveries import (
    load_rating_lines,
    load_tag_lines,
    upsert_catalogue,
    upsert_ratings,
)
from matinee.plans.loading.validation import validate_ratings
from matinee.plans.reception.sentiment import (
    PROFILE_KEYS,
    IncrementalReviewCounts,
    export_profiles_json,
    movie_sentiment,
)
from matinee.plans.service.reports import genre_top_movies, title_profile
from matinee.plans.written.labels import labelled_review_counts
from matinee.sources.dataset import SCHEMAS, Dataset
from matinee.storage.tables import Output
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    write_tables,
)

JOBS, STATEMENTS = all_jobs(), sql_statements()


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


def test_reports_read_counts_from_latest_run(spark, awkward_data, output):
    movie_sentiment(spark, awkward_data, output.root, threshold=1.0)
    movie_sentiment(spark, awkward_data, output.root)
    for report in (title_profile, genre_top_movies):
        result_df = report(
            spark, awkward_data, sentiment_table=output.path("movie_sentiment")
        )
        assert_matches_sql(result_df, awkward_data, STATEMENTS[report.__name__])


def test_exported_profiles_preserve_all_keys_and_values(spark, awkward_data, output):
    export_profiles_json(spark, awkward_data, output.root)
    exported_df = export_profiles_json(spark, awkward_data, output.root)
    counts_df = exported_df.drop("n_tags", "record")
    assert_matches_sql(counts_df, awkward_data, STATEMENTS["movie_sentiment"])
    samples = run_sql(awkward_data, STATEMENTS["movie_tag_samples"]).to_pylist()
    tags_by_movie = {sample["movie_id"]: sample["tags"] for sample in samples}
    for row in exported_df.collect():
        expected = row.asDict() | {"tags": tags_by_movie[row.movie_id]}
        assert json.loads(row.record) == {key: expected[key] for key in PROFILE_KEYS}
        assert row.n_tags == len(expected["tags"])


def test_union_of_accepted_and_rejected_ratings_equals_input(
    spark, awkward_data, output
):
    validate_ratings(spark, awkward_data, output.root)
    accepted_df = output.table("accepted_ratings").read()
    rejected_df = output.table("ratings_quarantine").read().drop("reason")
    assert_same_rows(
        accepted_df.union(rejected_df), Dataset(spark, awkward_data).ratings
    )


def test_labelled_reviews_are_written_unchanged(spark, awkward_data, output):
    labelled_review_counts(spark, awkward_data, output.root)
    for label, name in enumerate(["negative_reviews", "positive_reviews"]):
        statement = f"SELECT * FROM reviews WHERE label = {label}"
        assert_matches_sql(output.table(name).read(), awkward_data, statement)


@pytest.mark.parametrize(
    ("load", "lines", "typed"),
    [
        (load_rating_lines, "rating_lines", "delivered_ratings"),
        (load_tag_lines, "tag_lines", "delivered_tags"),
    ],
)
def test_every_record_is_parsed_or_quarantined(
    spark, awkward_data, output, load, lines, typed
):
    load(spark, awkward_data, output.root)
    statement = f"""
        SELECT * FROM {lines} ANTI JOIN typed USING (line_id)
        WHERE line <> '' AND line NOT LIKE 'userId%'"""
    expected = run_sql(
        awkward_data, statement, typed=output.table(typed).read().toArrow()
    )
    assert expected.num_rows
    assert_same_rows(output.table(f"{lines}_quarantine").read(), expected)


def test_later_deliveries_are_upserted_into_existing_tables(spark, tmp_path, output):
    monday_dir = write_tables(
        tmp_path / "monday",
        rating_lines=[(1, 1, "1,1,2.0,200"), (2, 1, "2,1,2.0,200")],
        movie_lines=[(1, 1, "1,First,Drama"), (2, 1, "2,Secnd,Drama")],
    )
    tuesday_dir = write_tables(
        tmp_path / "tuesday",
        rating_lines=[(3, 2, "1,1,5.0,100"), (4, 2, "2,1,0.5,300")],
        movie_lines=[(3, 2, "2,Second,")],
    )
    for data_dir in (monday_dir, tuesday_dir, monday_dir):
        ratings_df = upsert_ratings(spark, data_dir, output.root)
        movies_df = upsert_catalogue(spark, data_dir, output.root)
    assert_same_rows(ratings_df.select("user_id", "rating"), [(1, 2.0), (2, 0.5)])
    assert_same_rows(
        movies_df.drop("outcome"), [(1, "First", "Drama"), (2, "Second", None)]
    )


def test_incremental_counts_join_new_and_existing_rows_exactly_once(spark, output):
    def apply_batch(batch_id, stars, n_tags):
        ratings_df = create_df(
            spark, SCHEMAS["ratings"], [(1, 9, value, None) for value in stars]
        )
        tags_df = create_df(
            spark, SCHEMAS["movie_tags"], [(1, 9, "tag", None)] * n_tags
        )
        IncrementalReviewCounts(output).apply(batch_id, ratings_df, tags_df)
        return IncrementalReviewCounts(output).counts()

    assert_same_rows(apply_batch(0, [5.0], 0), [])
    assert_same_rows(apply_batch(1, [], 2), [(9, 2, 0)])
    assert_same_rows(apply_batch(2, [1.0], 1), [(9, 3, 3)])
    assert_same_rows(apply_batch(2, [1.0], 1), [(9, 3, 3)])
