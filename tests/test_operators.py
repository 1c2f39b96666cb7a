"""Tests comparing the generic operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.operators import (
    components,
    frequent_sets,
    nearest_cells,
    overlap,
    vector_search,
)
from matinee.operators.joins import skew_join
from matinee.operators.partitioning import repeat_rows
from matinee.operators.ranking import top_k
from matinee.operators.text_joins import substring_join, edit_distance_join
from matinee.operators.timelines import sum_events_in_forward_window
from tests.support import assert_same_rows, record_calls, edit_distance, create_df, utc


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, tiny_limits, how):
    df = create_df(
        spark, "key bigint, n int", [(1, 0)] * 40 + [(None, 1)] * 30 + [(2, 2), (3, 3)]
    )
    lookup = create_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(skew_join(df, lookup, "key", how), df.join(lookup, "key", how))


@pytest.mark.parametrize("hot", [7, None])
def test_skew_join_spreads_hot_key_across_partitions(spark, no_broadcast, hot):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id"))
    padding = F.sha1(F.col("id").cast("string"))
    df = spark.range(800_000).select(key.alias("key"), padding.alias("pad"))
    lookup = spark.range(1_000).groupBy(F.col("id").alias("key")).count()
    joined = skew_join(df, lookup, "key", "left")
    by_partition = joined.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(F.count("*").alias("n"), F.max("pad")).collect()
    assert max(row.n for row in partition_stats) < 0.3 * 800_000


def test_skew_detection_is_cached_per_table_and_key_until_append(
    spark, no_broadcast, tmp_path
):
    table_path = str(tmp_path / "rows")
    lookup = spark.range(3)

    def count_skew_probes(*keys):
        joined = df = spark.read.parquet(table_path)
        with mock.patch.object(type(df), "collect", return_value=[]) as mock_collect:
            for key in keys:
                joined = skew_join(
                    joined, lookup.toDF(key), key, "left_semi", keys_from=df
                )
        return mock_collect.call_count

    for _ in range(2):
        spark.range(50).selectExpr("id AS a", "id % 2 AS b").write.mode(
            "append"
        ).parquet(table_path)
        assert [
            count_skew_probes("a", "a"),
            count_skew_probes("b", "a"),
            count_skew_probes("a", "b"),
        ] == [1, 1, 0]


def test_small_lookup_derived_from_join_is_measured_and_broadcast(spark, capsys):
    lookup = spark.range(5_000).join(spark.range(0, 10_000, 2), "id")
    joined = skew_join(spark.range(5_000_000), lookup, "id")
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert joined.count() == 2_500


def test_skew_join_rejects_join_type_unsafe_for_salting(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k(
        spark.range(99).withColumn("group", F.col("id") % 2), ["group"], ["id"], 3
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_repeat_rows_splits_large_counts(spark, tiny_limits):
    counts = {"a": 1, "b": 3, "c": 4, None: 11}
    repeated = repeat_rows(
        create_df(spark, "name string, n bigint", counts.items()), "n"
    )
    assert Counter(row.name for row in repeated.collect()) == counts


def test_substring_join_finds_all_matches(spark):
    rng = random.Random(1)
    texts = {"".join(rng.choices("ab|🎬%", k=rng.randrange(12))) for _ in range(80)}
    substrings = {text[start : start + 7] for text in texts for start in (0, 3, 8)} | {
        "aaaaaaaaa"
    }
    result = substring_join(
        create_df(
            spark, "needle string", [(substring,) for substring in [*substrings, None]]
        ),
        "needle",
        create_df(spark, "text string", [(text,) for text in [*texts, None]]),
        "text",
    )
    assert_same_rows(
        result,
        [
            (substring, text)
            for substring in substrings
            for text in texts
            if substring in text
        ],
    )


def test_edit_distance_join_finds_all_pairs_within_two_edits(spark):
    rng, alphabet = random.Random(2), "abc 봄🎬"

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice([*alphabet, "", "", ""])
            + text[pos + rng.randrange(2) :]
        )

    texts = {"".join(rng.choices(alphabet, k=length)) for length in [*range(24)] * 2}
    probes = {
        apply_random_edit(apply_random_edit(text))
        for text in sorted(texts)
        for _ in range(40)
    }
    probes |= {apply_random_edit(probe) for probe in sorted(probes)[::4]}
    result = edit_distance_join(
        create_df(spark, "probe string", [(probe,) for probe in [*probes, None]]),
        "probe",
        create_df(spark, "text string", [(text,) for text in [*texts, None]]),
        "text",
    )
    candidates = [
        (a, b, edit_distance(a, b))
        for a in probes
        for b in texts
        if abs(len(a) - len(b)) < 3
    ]
    assert_same_rows(result.distinct(), [pair for pair in candidates if pair[2] <= 2])


def create_vector_df(spark, id_col, vectors):
    return create_df(
        spark, f"{id_col} bigint, features array<float>", enumerate(vectors.tolist())
    )


@pytest.mark.parametrize("k", [1, 6])
def test_top_k_matches_with_many_ties_and_exclusions(spark, monkeypatch, k):
    limits = {"QUERY_BLOCK": 25, "ITEM_BLOCK": 90, "_QUERY_STEP": 7, "_ITEM_STEP": 4}
    for name, value in limits.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(3)
    queries = rng.integers(-1, 3, (60, 3)) * 1.0
    items = rng.integers(0, 4, (200, 3)) * 1.0
    queries[0] = 0
    exclusion_mask = rng.random((60, 200)) < np.linspace(0, 1, 60)[:, None]
    excluded = [*np.argwhere(exclusion_mask).tolist(), (0, 999)] * 2
    result = vector_search.find_top_k_matches(
        create_vector_df(spark, "query_id", queries),
        create_vector_df(spark, "item_id", items),
        k,
        create_df(spark, "query_id bigint, item_id bigint", excluded),
    )
    expected = []
    for query, scores in enumerate((queries @ items.T).tolist()):
        candidates = [
            (-score, item)
            for item, score in enumerate(scores)
            if not exclusion_mask[query, item]
        ]
        top_matches = enumerate(sorted(candidates)[:k], 1)
        expected += [(query, item, -score, rank) for rank, (score, item) in top_matches]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("top_cells", "cell_size"), [(4_000, 400), (13, 300)])
def test_approximate_neighbours_have_high_recall(
    spark, monkeypatch, top_cells, cell_size
):
    """Check recall on a hard case: unclustered data where a third of the vectors are identical."""
    monkeypatch.setattr(nearest_cells, "MAX_TOP_CELLS", top_cells)
    monkeypatch.setattr(nearest_cells, "CELL_SIZE", cell_size)
    vectors = np.abs(np.random.default_rng(4).normal(size=(60_000, 10))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    result = nearest_cells.approximate_neighbours(
        create_vector_df(spark, "query_id", vectors[:300]),
        create_vector_df(spark, "item_id", vectors),
        10,
    ).toPandas()

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    similarities = unit_vectors[:300] @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    assert (result.groupby("query_id").item_id.nunique() == 10).sum() == 300
    assert np.allclose(result.score, similarities[result.query_id, result.item_id])
    tenth_best_scores = np.partition(similarities, -10)[:, -10]
    assert (result.score >= tenth_best_scores[result.query_id] - 1e-9).mean() > 0.95


def test_top_overlaps_when_one_owner_has_every_item(spark, tiny_limits):
    rng = random.Random(5)
    owners_by_item = {
        item: {"all", *rng.sample("abcdefghij", rng.randrange(6))} for item in range(30)
    }
    rows = [
        (owner, item) for item, owners in owners_by_item.items() for owner in owners
    ]
    memberships = create_df(spark, "owner string, item bigint", rows)
    result = overlap.top_overlaps(memberships, 4, overlap.JACCARD)
    expected = []
    for item, item_owners in owners_by_item.items():
        scores = [
            (-len(item_owners & other_owners) / len(item_owners | other_owners), other)
            for other, other_owners in owners_by_item.items()
        ]
        top_matches = sorted(score for score in scores if score[1] != item)[:4]
        for rank, (score, other) in enumerate(top_matches, 1):
            expected.append(
                (item, other, len(item_owners & owners_by_item[other]), -score, rank)
            )
    assert_same_rows(result, expected)


def test_shards_encode_partners_as_indices_and_results_use_ids(
    spark, tiny_limits, monkeypatch
):
    items = [-(2**63), -5, 0, *range(2**40, 2**40 + 12), 2**63 - 1]
    rows = [(owner, item) for owner in range(3) for item in items]
    calls = record_calls(monkeypatch, overlap, "deal_out")
    result = overlap.top_overlaps(
        create_df(spark, "owner bigint, item bigint", rows), 1, overlap.SHARED_COUNT
    )
    min_partner_ids = [items[1]] + [items[0]] * (len(items) - 1)
    assert_same_rows(
        result,
        [(*pair, 3, 3.0, 1) for pair in zip(items, min_partner_ids, strict=True)],
    )
    assert dict(calls[-1][0].dtypes)["partners"] == "array<smallint>"


@pytest.mark.parametrize("owners_per_shard", [40, 1_000])
def test_finds_frequent_itemsets_of_any_size(spark, monkeypatch, owners_per_shard):
    monkeypatch.setattr(frequent_sets, "OWNERS_PER_SHARD", owners_per_shard)
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(-2, 10), rng.randrange(1, 7))) for _ in range(140)
    ]
    baskets += [list(range(7))] * 9
    rows = [(owner, item) for owner, basket in enumerate(baskets) for item in basket]
    result = frequent_sets.find_frequent_itemsets(
        create_df(spark, "owner bigint, item bigint", rows), 149, 9
    )
    subsets = (
        itertools.combinations(basket, size)
        for basket in baskets
        for size in range(1, 8)
    )
    counts = Counter(itertools.chain.from_iterable(subsets))
    assert_same_rows(
        result, [(list(items), n) for items, n in counts.items() if n >= 9]
    )


def test_connected_components_with_long_chains_star_and_self_loop(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 300)
    shuffled_nodes = random.Random(7).sample(range(2**40, 2**40 + 500), 500)
    edges = [
        *itertools.pairwise(range(1_000)),
        *itertools.pairwise(shuffled_nodes),
        (-1, -1),
    ]
    edges += [(5_100, leaf) for leaf in range(5_000, 5_200)]
    expected = (
        {-1: -1} | dict.fromkeys(range(1_000), 0) | dict.fromkeys(shuffled_nodes, 2**40)
    )
    expected |= dict.fromkeys(range(5_000, 5_200), 5_000)
    result = components.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )
    assert_same_rows(result, expected.items())


def test_forward_window_includes_start_and_excludes_end(spark):
    rng = random.Random(8)
    window_duration = timedelta(minutes=25)

    def sample_key_and_timestamp():
        return rng.randrange(3), utc("1970-01-01") + timedelta(
            minutes=5 * rng.randrange(-30, 30)
        )

    probes = {sample_key_and_timestamp() for _ in range(90)}
    events = [(*sample_key_and_timestamp(), 2) for _ in range(60)]
    result = sum_events_in_forward_window(
        create_df(spark, "key bigint, at timestamp", [*probes] * 2),
        create_df(spark, "key bigint, at timestamp, n bigint", events),
        "key",
        ["n"],
        window_duration,
    )
    expected = []
    for key, start in probes:
        times_in_window = [
            ts
            for event_key, ts, _ in events
            if event_key == key and start <= ts < start + window_duration
        ]
        expected.append(
            (key, start, 2 * len(times_in_window), min(times_in_window, default=None))
        )
    assert_same_rows(result, expected)
