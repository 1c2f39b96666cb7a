"""Tests for movie, genre and recommendation queries on a small, hand-checkable CSV dataset."""

import json
import re

import pytest
from pyspark.sql import functions as F

from matinee import cli
from matinee.functions.stars import percentage, format_count_with_percent
from matinee.jobs import all_jobs
from matinee.plans.audience.profiles import user_candidates, user_tendency
from matinee.plans.graph.structure import rating_graph_components
from matinee.plans.reception.sentiment import movie_sentiment
from matinee.plans.service.answers import answer_requests
from matinee.plans.service.titles import missed_title_suggestions
from matinee.sources.dataset import SCHEMAS
from matinee.sources.delimited import TEXT_LAYOUTS, write_delimited
from matinee.storage.tables import Output
from tests.support import (
    assert_same_rows,
    edit_distance,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (1999)", "Action|Comedy"),
    (3, "Gamma (2001)", "Action"),
    (4, "Delta (2003)", "Action|Comedy"),
    (5, "Alpha (1995)", "Drama"),
    (6, "Zeta (2010)", "Action|Comedy"),
    (7, "Eta (2012)", "Comedy|Action"),
]
RATINGS_BY_USER = {
    1: {1: 5.0, 3: 3.0},
    2: {1: 3.5, 2: 4.0, 4: 2.0},
    3: {2: 4.5, 3: 1.0, 5: 4.0, 7: 0.5, 99: 5.0},
    5: {1: 4.0},
}
TAGS = [
    (1, 1, "funny"),
    (1, 1, "classic"),
    (1, 1, "heist"),
    (2, 1, "funny"),
    (2, 2, "slow"),
]
TAGS += [
    (4, 2, "slow"),
    (3, 3, "loud"),
    (3, 5, None),
    (4, 6, "unseen"),
    (3, 99, "orphan"),
]
REQUESTS = [
    *((user, None, "/recommendation", None, None, user) for user in (1, 2, 3, 4, 5, 5)),
    (6, None, "/movie", "Alpha (1995)", None, 5),
    (7, None, "/movie", "alpha (1995)", None, None),
    (8, None, "/genre", None, "Action", None),
    (9, None, "/genre", "Alpha (1995)", None, None),
    (10, None, "/movies", "Alpha (1995)", None, None),
    (11, None, None, None, "Action", None),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("service")
    tables = {
        "movies": MOVIES,
        "ratings": [
            (user, *movie_rating, None)
            for user, user_ratings in RATINGS_BY_USER.items()
            for movie_rating in user_ratings.items()
        ],
        "movie_tags": [(*tag, None) for tag in TAGS],
    }
    for name, rows in tables.items():
        layout = TEXT_LAYOUTS[name]
        write_delimited(
            create_df(spark, SCHEMAS[name], rows),
            str(data_dir / layout.file_name),
            layout,
        )
    create_df(spark, SCHEMAS["requests"], REQUESTS).write.parquet(
        str(data_dir / "requests.parquet")
    )
    return str(data_dir)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        cli.main(args)
        return capsys.readouterr().out.splitlines()

    return run


def test_sentiment_counts_rating_once_per_tag_and_is_null_without_reviews(spark, data):
    counts = movie_sentiment(spark, data).select(
        "movie_id", "positive_count", "negative_count"
    )
    unreviewed = [(movie, None, None) for movie in (4, 6, 7)]
    assert_same_rows(counts, [(1, 3, 1), (2, 1, 0), (3, 0, 1), (5, 1, 0), *unreviewed])


def test_user_tendency_is_high_when_mean_rating_is_exactly_four(spark, data):
    expected = [(1, 4.0, "high"), (2, 9.5 / 3, "low"), (3, 3.0, "low"), (4, None, None)]
    assert_same_rows(user_tendency(spark, data), [*expected, (5, 4.0, "high")])


def test_candidates_require_exact_genres_string_match(spark, data):
    assert_same_rows(user_candidates(spark, data), [(2, 6), (5, 2), (5, 4), (5, 6)])


def test_percentage_formatting_matches_python(spark):
    rows = [
        (count, total) for total in (3, 32, 160, 4000) for count in range(total + 1)
    ]
    count, total = F.col("count"), F.col("total")
    formatted = create_df(spark, "count bigint, total bigint", rows).select(
        format_count_with_percent(count, percentage(count, total))
    )
    assert_same_rows(
        formatted, [(f"{n} ({n / n_total * 100:.2f}%)",) for n, n_total in rows]
    )


def test_each_request_gets_one_response(spark, data, tmp_path):
    answer_requests(spark, data, str(tmp_path))
    responses = sorted(answer_requests(spark, data, str(tmp_path)).collect())
    assert [row.request_id for row in responses] == list(range(1, 12))
    statuses = ["empty"] * 4 + ["ok", "ok", "empty", "ok"] + ["bad_request"] * 3
    assert [row.status for row in responses] == statuses
    assert [row.n_results for row in responses] == [0, 0, 0, 0, 2, 1, 0, 5, 0, 0, 0]

    bodies = {
        row.request_id: row.response and json.loads(row.response) for row in responses
    }
    assert bodies[7] == [] and bodies[9] is None
    assert bodies[6] == [
        {
            "title": "Alpha (1995)",
            "movie_id": 1,
            "genres": "Action|Comedy",
            "positive_count": 3,
            "negative_count": 1,
            "positive_percentage": 75.0,
            "negative_percentage": 25.0,
            "tags": ["classic", "funny", "heist"],
        }
    ]
    top_movies = [(movie["movie_id"], movie["positive_count"]) for movie in bodies[8]]
    assert top_movies == [(1, 3), (2, 1), (3, 0), (4, None), (6, None)]
    assert {movie["movie_id"]: movie["tags"] for movie in bodies[5]} == {
        2: ["slow", "slow"],
        4: [],
    }
    assert bodies[5][0]["prediction"] >= bodies[5][1]["prediction"]


@pytest.mark.parametrize("folder", ["awkward_data", "small_data"])
def test_title_suggestions_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    title_variants = [
        (variant, movie, title)
        for movie, title, _ in collect_sorted_rows(
            run_sql(folder, "FROM movies WHERE title NOTNULL")
        )
        for normalised_title in [title.lower().strip(" ")]
        for variant in {
            normalised_title,
            re.sub(r" \([0-9]{4}\)\Z", "", normalised_title),
        }
    ]
    unmatched_titles_sql = """
        SELECT title, count(DISTINCT request_id) FROM requests ANTI JOIN movies USING (title)
        WHERE route = '/movie' AND title NOTNULL GROUP BY title"""
    expected = []
    for title, n_requests in collect_sorted_rows(run_sql(folder, unmatched_titles_sql)):
        query = title.lower().strip(" ")
        candidates = (
            entry for entry in title_variants if abs(len(entry[0]) - len(query)) <= 2
        )
        scored = (
            (edit_distance(query, variant), *movie) for variant, *movie in candidates
        )
        distance, *movie = min(
            (candidate for candidate in scored if candidate[0] <= 2), default=[None] * 3
        )
        expected.append((title, n_requests, *movie, distance))
    assert_same_rows(missed_title_suggestions(spark, folder), expected)


def test_user_and_movie_with_same_id_are_distinct_nodes(spark, tmp_path):
    edges = [
        (1, 5, 4.0),
        (1, 7, 4.0),
        (2, 7, 1.0),
        (2, 7, 1.0),
        (5, 1, 3.0),
        (5, 7, None),
    ]
    data_dir = write_tables(
        tmp_path, ratings=[(*edge, None) for edge in [*edges, (None, 9, 3.0)]]
    )
    large_component = [
        (*node, 5, 2, 2)
        for node in [("user", 1), ("user", 2), ("movie", 5), ("movie", 7)]
    ]
    small_component = [("user", 5, 1, 1, 1), ("movie", 1, 1, 1, 1)]
    assert_same_rows(
        rating_graph_components(spark, data_dir), large_component + small_component
    )


def test_cli_lists_all_jobs(command):
    assert [line.split(":")[0] for line in command("list")] == sorted(all_jobs())


def test_cli_runs_job_with_parameters(spark, data, tmp_path, command):
    path_args = ["--input", data, "--output", str(tmp_path)]
    (report,) = command("run", "movie_sentiment", *path_args, "--set", "threshold=3.5")
    assert report.startswith("7 rows")
    result = Output(spark, str(tmp_path)).table("results/movie_sentiment").read()
    assert result.filter("movie_id = 1").first().positive_count == 4
    with pytest.raises(SystemExit, match="no parameter 'treshold'"):
        command("run", "movie_sentiment", *path_args, "--set", "treshold=3.5")


def test_cli_answers_ad_hoc_queries(data, command):
    query_args = ["--title", "Nothing", "--genre", "Drama", "--user-id", "5"]
    title_response, genre_response, user_response = map(
        json.loads, command("ask", "--input", data, *query_args)
    )
    assert (user_response["tendency"], len(user_response["results"])) == ("high", 2)
    assert (
        0
        < user_response["model_errors"]["mae"]
        <= user_response["model_errors"]["rmse"]
    )
    assert title_response == {
        "route": "/movie",
        "title": "Nothing",
        "status": "empty",
        "results": [],
    }
    assert [
        (movie["movie_id"], movie["tags"]) for movie in genre_response["results"]
    ] == [(5, [None])]
