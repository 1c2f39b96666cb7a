"""Exact two-pass frequent itemset mining (Savasere, Omiecinski and Navathe, 1995).

Owners are hashed into shards of bounded size. A globally frequent itemset has a support of at
least `min_support / n_shards` in some shard, so the first pass mines each shard at that threshold,
and the second counts the union of the candidates in every shard. MLlib's FP-growth instead sends
all baskets containing an item to one task, and its trees are as deep as the largest basket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join
from matinee.operators.partitioning import (
    hash_block_id,
    deal_out,
    explode_block_ids,
    repartition_for_replication,
    shuffle_partition_count,
)
from matinee.storage.scratch import materialize

OWNERS_PER_SHARD = 200_000
MIN_SHARD_SUPPORT = 25

_ITEMSET_SCHEMA = pa.schema({"items": pa.list_(pa.int64()), "n_owners": pa.int64()})
_ITEMSET_DDL = "items array<bigint>, n_owners bigint"


def find_frequent_itemsets(
    memberships: DataFrame, n_owners: int, min_support: int
) -> DataFrame:
    """Return `(items, n_owners)` for every non-empty itemset with at least `min_support` owners.

    `memberships` contains distinct `(owner, item)` rows for `n_owners` owners and is read several
    times. Items are sorted in ascending order, and itemset size is unbounded.
    """
    item_counts = memberships.groupBy("item").agg(F.count("*").alias("n_owners"))
    item_counts = materialize(item_counts.filter(F.col("n_owners") >= min_support))
    n_partitions = min(
        shuffle_partition_count(memberships.sparkSession),
        min_support // MIN_SHARD_SUPPORT,
    )
    n_shards = max(n_owners // OWNERS_PER_SHARD + 1, n_partitions)
    local_min_support = math.ceil(min_support / n_shards)

    def mine_shard(shard: pa.Table) -> pa.Table:
        return _to_itemset_table(
            list(_extend_itemsets([], *_build_bitmaps(shard), local_min_support))
        )

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        return deal_out(df.withColumn("shard", shard), F.col("shard"), "shard")

    frequent_memberships = skew_join(
        memberships, item_counts.select("item"), "item", "left_semi"
    )
    itemsets = group_by_shard(
        frequent_memberships, hash_block_id("owner", n_shards)
    ).applyInArrow(mine_shard, _ITEMSET_DDL)
    if n_shards > 1:
        candidates = repartition_for_replication(
            materialize(itemsets.select("items").distinct()), n_shards
        )
        candidates_by_shard = group_by_shard(candidates, explode_block_ids(n_shards))
        shards = group_by_shard(frequent_memberships, hash_block_id("owner", n_shards))
        counts = shards.cogroup(candidates_by_shard).applyInArrow(
            _count_candidate_support, _ITEMSET_DDL
        )
        itemsets = counts.groupBy("items").agg(F.sum("n_owners").alias("n_owners"))
    frequent_itemsets = itemsets.filter(F.col("n_owners") >= min_support)
    return frequent_itemsets.union(item_counts.select(F.array("item"), "n_owners"))


def _build_bitmaps(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's items in ascending order and a bitmap for each, with one bit per owner."""
    items, item_indices = np.unique(shard["item"].to_numpy(), return_inverse=True)
    owners = pc.dictionary_encode(shard["owner"].combine_chunks())
    word, bit = np.divmod(owners.indices.to_numpy().astype(np.uint64), 64)
    bitmaps = np.zeros((len(items), len(owners.dictionary) // 64 + 1), np.uint64)
    np.add.at(bitmaps, (item_indices, word), np.uint64(1) << bit)
    return items, bitmaps


def _extend_itemsets(
    prefix: list[int], items: np.ndarray, bitmaps: np.ndarray, min_support: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each frequent itemset that extends `prefix` by two or more `items`, with its support.

    `bitmaps` must already be intersected with the prefix's bitmap.
    """
    for index, item in enumerate(items.tolist()):
        intersections = bitmaps[index + 1 :] & bitmaps[index]
        counts = np.bitwise_count(intersections).sum(axis=1)
        is_frequent = counts >= min_support
        extensions = items[index + 1 :][is_frequent]
        for extension, count in zip(
            extensions.tolist(), counts[is_frequent].tolist(), strict=True
        ):
            yield [*prefix, item, extension], count
        yield from _extend_itemsets(
            [*prefix, item], extensions, intersections[is_frequent], min_support
        )


def _count_candidate_support(shard: pa.Table, candidates: pa.Table) -> pa.Table:
    if not shard.num_rows:
        return _to_itemset_table([])
    items, bitmaps = _build_bitmaps(shard)
    item_to_row = {item: row for row, item in enumerate(items.tolist())}

    def count_support(itemset: list[int]) -> int:
        return np.bitwise_count(
            np.bitwise_and.reduce(bitmaps[[item_to_row[i] for i in itemset]])
        ).sum()

    local_candidates = (
        itemset
        for itemset in candidates["items"].to_pylist()
        if item_to_row.keys() >= set(itemset)
    )
    return _to_itemset_table(
        [(itemset, count_support(itemset)) for itemset in local_candidates]
    )


def _to_itemset_table(rows: list[tuple[list[int], int]]) -> pa.Table:
    return pa.table(
        [[items for items, _ in rows], [n for _, n in rows]], schema=_ITEMSET_SCHEMA
    )
