"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

import math
import random

import pytest
from pyspark.errors import StreamingQueryException

from matinee.analysis.reviews import compute_review_deltas, combine_with_totals
from matinee.jobs import all_jobs, sql_statements
from matinee.streaming import movies
from matinee.streaming.ingest import stream_ingest_ratings
from matinee.streaming.movies import stream_current_movie_scores, stream_movie_sentiment
from matinee.streaming.runner import STATE_STORE_DEFAULTS, TriggerConfig, StreamJob
from matinee.streaming.users import stream_rating_sessions
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    count_shuffled_rows,
    fail_after_writes,
    utc,
    write_tables,
)

JOBS, STATEMENTS = all_jobs(), sql_statements()
STREAMING_JOBS = sorted(name for name in STATEMENTS if name.startswith("stream_"))
APPEND_ONLY_JOBS = {"stream_ingest_ratings", "stream_title_answers"}


class IncrementalInput:
    """An input folder whose streaming tables arrive in three parts, out of event-time order."""

    def __init__(self, folder, job_name):
        tables = generate_edge_case_tables()
        streaming_tables = ["requests", "rating_lines"]
        if job_name != "stream_title_answers":
            streaming_tables += ["ratings", "movie_tags"]
        self._waiting = {table: tables.pop(table) for table in streaming_tables}
        for rows in self._waiting.values():
            random.Random(1).shuffle(rows)
        self.path = write_tables(folder, **tables, **self._part(0))

    def deliver(self, part_index):
        write_tables(self.path, **self._part(part_index))

    def _part(self, part_index):
        return {table: rows[part_index::3] for table, rows in self._waiting.items()}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumes_without_data_loss_or_duplicates(spark, tmp_path, monkeypatch, name):
    source = IncrementalInput(tmp_path / "in", name)
    output = str(tmp_path / "out")
    assert_matches_sql(
        JOBS[name](spark, source.path, output), source.path, STATEMENTS[name]
    )

    source.deliver(1)
    if name not in APPEND_ONLY_JOBS:
        fail_after_writes(monkeypatch, 1)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            JOBS[name](spark, source.path, output)
    source.deliver(2)
    result_df = JOBS[name](spark, source.path, output, TriggerConfig(files_per_batch=1))
    assert_matches_sql(result_df, source.path, STATEMENTS[name])


def test_totals_without_a_review_are_not_shuffled(spark):
    ddl = "user_id bigint, movie_id bigint, n_positive bigint, n_negative bigint, n_tags bigint"
    untagged = range(1, 200)
    batch_df = create_df(
        spark, ddl, [(0, 9, 0, 0, 1), *((user, 9, 1, 0, 0) for user in untagged)]
    )
    totals_df = create_df(
        spark, ddl, [(0, 9, 2, 1, 3), *((user, 9, 2, 1, 0) for user in untagged)]
    )
    deltas_df = compute_review_deltas(combine_with_totals(batch_df, totals_df))
    assert max(count_shuffled_rows(deltas_df)) <= batch_df.count() + 1
    assert_same_rows(deltas_df, [(9, 2, 1)])


def test_ratings_and_tags_join_across_batches(spark, tmp_path):
    def run_batch(ratings=(), tags=()):
        ratings = [(*row, None) for row in ratings]
        tags = [(*pair, None, None) for pair in tags]
        data = write_tables(tmp_path / "in", ratings=ratings, movie_tags=tags)
        counts_df = stream_movie_sentiment(spark, data, str(tmp_path / "out"))
        return counts_df.select("movie_id", "positive_count", "negative_count")

    write_tables(tmp_path / "in", movies=[(9, None, None)])
    assert_same_rows(run_batch(), [])
    invalid = [(None, 9, 5.0), (1, None, 5.0), (2, 9, None), (2, 9, math.nan)]
    assert_same_rows(
        run_batch([(1, 9, 5.0)] * 2 + invalid, [(2, 9), (None, 9), (1, None)]), []
    )
    assert_same_rows(
        run_batch([(2, 9, 1.0), (3, 9, 5.0)], [(1, 9), (1, 9), (4, 9)]), [(9, 4, 1)]
    )


def test_late_rating_merges_two_sessions(spark, tmp_path):
    def make_row(time, stars):
        return (1, 1, stars, utc(f"2024-05-01T{time}"))

    data = tmp_path / "in"
    output = str(tmp_path / "out")
    initial = [
        make_row("10:00", 1.0),
        make_row("11:00", 2.0),
        make_row("11:30:00.000001", 5.0),
    ]
    assert (
        stream_rating_sessions(
            spark, write_tables(data, ratings=initial), output
        ).count()
        == 3
    )

    late = [make_row("10:30", 3.0)]
    sessions_df = stream_rating_sessions(
        spark, write_tables(data, ratings=late), output
    )
    assert_same_rows(
        sessions_df.select("n_ratings", "mean_rating"), [(3, 2.0), (1, 5.0)]
    )


def test_only_a_newer_rating_replaces_the_current_one(spark, tmp_path):
    def run_batch(stars, event_time):
        data = write_tables(tmp_path / "in", ratings=[(1, 9, stars, event_time)])
        return stream_current_movie_scores(spark, data, str(tmp_path / "out"))

    assert_same_rows(run_batch(5.0, utc("2024-01-01")), [(9, 1, 1, 5.0)])
    assert_same_rows(run_batch(1.0, utc("2020-01-01")), [(9, 1, 1, 5.0)])
    assert_same_rows(run_batch(2.0, utc("2024-01-02")), [(9, 1, 0, 2.0)])


def test_ingest_quarantines_each_malformed_line_once(spark, tmp_path):
    # Synthetic test data; the last line is intentionally malformed.
    lines = ["userId,movieId,rating,timestamp", "", None, "1,2,4,100", "1,2,four,100"]
    rows = [(i, 1, line) for i, line in enumerate(lines)]
    data = write_tables(tmp_path / "in", rating_lines=rows)
    for _ in range(2):
        stream_ingest_ratings(spark, data, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "ingest_quarantine"))
    assert_same_rows(quarantine_df, [(4, 1, "1,2,four,100")])
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_interval_trigger_processes_new_files_while_running(spark, tmp_path):
    data = write_tables(tmp_path, ratings=[(1, 1, 1.0, None)])
    job = StreamJob("watch", spark, data, None, TriggerConfig(interval="1 second"))
    seen_user_ids = []

    def process_batch(batch_df, batch_id):
        seen_user_ids.extend(row.user_id for row in batch_df.collect())
        if batch_id:
            raise OSError("made-up stop")
        write_tables(tmp_path, ratings=[(2, 1, 1.0, None)])

    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job.each_batch(job.source("ratings"), process_batch)
    assert seen_user_ids == [1, 2]
    assert not spark.streams.active
