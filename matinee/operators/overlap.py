"""Item-item similarity from co-occurrence counts, such as movies with shared fans or tags.

A self-join of the memberships would produce a row for every pair of an owner's items, which is
too expensive if even one owner has the whole catalogue. This uses a blocked sparse matrix product
instead. Items are hashed into blocks and owners into shards; a task counts one shard for one pair
of blocks and emits one packed row per item. The rows are summed by tree aggregation, and only each
item's top partners are expanded into separate rows. No owner is sampled or truncated, and no
task's input grows with the size of an owner or an item.

The per-shard rows dominate the shuffle, so they identify a partner by its position within its
block, a smallint, rather than by its id.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join
from matinee.operators.partitioning import (
    hash_block_id,
    deal_out,
    explode_block_ids,
    shuffle_partition_count,
)
from matinee.operators.ranking import collect_list_by_rank, top_k
from matinee.storage.scratch import materialize

# Mean block size, far enough below the smallint maximum that positions in any block fit.
ITEM_BLOCK = 8_192
SHARD_ROWS = 2_000_000
MIN_SHARD_ROWS = 20_000
FAN_IN = 64
CELLS_PER_TASK = 16_000_000

_COUNTS_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "size": pa.int64(),
        "partners": pa.list_(pa.int16()),
        "shared": pa.list_(pa.int64()),
        "block": pa.int32(),
        "shard": pa.int32(),
    }
)
_COUNTS_DDL = "item bigint, size bigint, partners array<smallint>, shared array<bigint>, block int, shard int"


class SimilarityMeasure(NamedTuple):
    """A scoring function of the shared count and both item sizes, with the precision used for ties."""

    score: Callable[[np.ndarray, int, np.ndarray], np.ndarray]
    decimals: int | None = None


SHARED_COUNT = SimilarityMeasure(lambda shared, size, partner_sizes: shared)
COSINE = SimilarityMeasure(
    lambda shared, size, partner_sizes: shared / np.sqrt(size * partner_sizes),
    decimals=9,
)
JACCARD = SimilarityMeasure(
    lambda shared, size, partner_sizes: shared / (size + partner_sizes - shared)
)


class _CooccurrenceCounts(NamedTuple):
    """An item's owner count and its co-occurrence counts with one block's partners, by position.

    The row with a null item represents all owners, so its counts are the partners' sizes.
    """

    item: int | None
    size: int
    partners: np.ndarray
    shared: np.ndarray


def top_overlaps(
    memberships: DataFrame, k: int, measure: SimilarityMeasure, min_shared: int = 1
) -> DataFrame:
    """Return each item's exact top `k` partners as `(item, partner, n_shared, score, rank)`.

    `memberships` contains distinct, non-null `(owner, item)` rows. The lowest partner id breaks ties.
    """
    n_partitions = shuffle_partition_count(memberships.sparkSession)
    memberships = materialize(memberships.select("owner", "item"))
    items = materialize(memberships.groupBy("item").agg(F.count("*").alias("n_owners")))
    n_rows, n_items = items.agg(F.zeroifnull(F.sum("n_owners")), F.count("*")).first()
    n_blocks = n_items // ITEM_BLOCK + 1
    n_shards = max(
        n_rows // (n_blocks * SHARD_ROWS) + 1,
        min(n_partitions // n_blocks**2, n_rows // MIN_SHARD_ROWS),
    )

    items = materialize(_with_block_positions(items, n_blocks))
    counts = _count_tiles(skew_join(memberships, items, "item"), n_blocks, n_shards)
    n_cells = n_items * (n_items // n_blocks) * min(n_shards, FAN_IN)
    n_strips = max(n_partitions // n_blocks, math.ceil(n_cells / CELLS_PER_TASK), 1)
    while n_shards > FAN_IN:
        n_shards = math.ceil(n_shards / FAN_IN)
        counts = _merge_shards(counts, n_strips, n_shards)
    counts = counts.unionByName(_build_block_index(items), allowMissingColumns=True)

    def select_top_partners(strip: pa.Table) -> pa.Table:
        return _top_k_partners(strip, k, measure, min_shared)

    strip_ids = F.when(
        F.col("item").isNull(), F.sequence(F.lit(0), F.lit(n_strips - 1))
    )
    strip_ids = strip_ids.otherwise(F.array(hash_block_id("item", n_strips, "strip")))
    counts = counts.withColumn("strip", F.explode(strip_ids))
    group_index = F.col("block").cast("bigint") * n_strips + F.col("strip")
    candidates = deal_out(counts, group_index, "block", "strip").applyInArrow(
        select_top_partners,
        "item bigint, partner bigint, n_shared bigint, score double",
    )
    score = (
        F.col("score")
        if measure.decimals is None
        else F.round("score", measure.decimals)
    )
    return top_k(candidates, ["item"], [score.desc(), "partner"], k)


def _with_block_positions(items: DataFrame, n_blocks: int) -> DataFrame:
    """Add each item's `block` and its zero-based position within that block, as `place`."""
    position = F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    blocked_items = items.withColumn("block", hash_block_id("item", n_blocks))
    return blocked_items.withColumn("place", position.cast("smallint"))


def _build_block_index(items: DataFrame) -> DataFrame:
    """Build one null-item row per block, with the owner counts and item `ids` ordered by position."""
    return items.groupBy("block").agg(
        F.lit(0).alias("size"),
        collect_list_by_rank("place", "place").alias("partners"),
        collect_list_by_rank("n_owners", "place").alias("shared"),
        collect_list_by_rank("item", "place").alias("ids"),
    )


def _count_tiles(memberships: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_tile(pa.Table.from_batches(batches), n_shards)

    replicated = memberships.select(
        "owner",
        "item",
        "block",
        "place",
        explode_block_ids(n_blocks).alias("other_block"),
    )
    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block").cast("bigint")
    tile_id = (F.shiftright(high * (high + 1), 1) + low) * n_shards + hash_block_id(
        "owner", n_shards
    )
    tiles = deal_out(replicated.withColumn("tile", tile_id), F.col("tile"), "tile")
    return tiles.applyInArrow(count, _COUNTS_DDL)


def _merge_shards(counts: DataFrame, n_strips: int, n_shards: int) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        yield from _to_record_batches(
            _sum_shard_counts(group),
            group["block"][0].as_py(),
            group["shard"][0].as_py(),
        )

    regrouped = counts.withColumns(
        {
            "shard": F.col("shard") % n_shards,
            "strip": hash_block_id("item", n_strips, "strip"),
        }
    )
    return regrouped.groupBy("block", "shard", "strip").applyInArrow(merge, _COUNTS_DDL)


def _count_tile(tile: pa.Table, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences between two blocks for one owner shard, in both directions."""
    block_a, block_b, tile_id = (
        tile[name][0].as_py() for name in ("block", "other_block", "tile")
    )
    owners = pc.dictionary_encode(tile["owner"].combine_chunks()).indices.to_numpy()
    items, positions, blocks = (
        tile[name].to_numpy() for name in ("item", "place", "block")
    )
    for item_block, partner_block in {(block_a, block_b), (block_b, block_a)}:
        rows = _count_cooccurrences(
            owners, items, positions, blocks == item_block, blocks == partner_block
        )
        yield from _to_record_batches(rows, partner_block, tile_id % n_shards)


def _count_cooccurrences(
    owners: np.ndarray,
    items: np.ndarray,
    positions: np.ndarray,
    is_item: np.ndarray,
    is_partner: np.ndarray,
) -> Iterator[_CooccurrenceCounts]:
    end_offsets = np.bincount(owners[is_partner], minlength=owners.max() + 1).cumsum()
    owner_order = np.argsort(owners[is_partner], kind="stable")
    partners_by_owner = pa.LargeListArray.from_arrays(
        np.append(0, end_offsets), positions[is_partner][owner_order]
    )
    for item, item_owners in _group_by_key(items[is_item], owners[is_item]):
        shared = np.bincount(partners_by_owner.take(item_owners).values.to_numpy())
        partner_positions = np.flatnonzero(shared)
        yield _CooccurrenceCounts(
            item,
            len(item_owners),
            partner_positions.astype(np.int16),
            shared[partner_positions],
        )


def _sum_shard_counts(counts: pa.Table) -> Iterator[_CooccurrenceCounts]:
    """Sum counts across shards into one row per item, yielding the null-item row of sizes first."""
    counts = counts.sort_by(
        [("item", "ascending")], null_placement="at_start"
    ).combine_chunks()
    partner_lists = counts["partners"].chunk(0)
    positions = partner_lists.flatten().to_numpy()
    values = counts["shared"].chunk(0).flatten().to_numpy()
    offsets = partner_lists.offsets.to_numpy()
    sizes = counts["size"].to_numpy()
    runs = pc.run_end_encode(counts["item"].chunk(0))
    start = 0
    for item, stop in zip(
        runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
    ):
        item_slice = slice(offsets[start], offsets[stop])
        shared = np.bincount(positions[item_slice], values[item_slice]).astype(np.int64)
        partner_positions = np.flatnonzero(shared)
        yield _CooccurrenceCounts(
            item,
            int(sizes[start:stop].sum()),
            partner_positions.astype(np.int16),
            shared[partner_positions],
        )
        start = stop


def _top_k_partners(
    strip: pa.Table, k: int, measure: SimilarityMeasure, min_shared: int
) -> pa.Table:
    empty = np.empty(0, np.int64)
    results = [(empty, empty, empty, np.empty(0))]
    ids = pc.list_flatten(strip["ids"]).to_numpy()
    sizes = empty
    for row in _sum_shard_counts(strip):
        if row.item is None:
            sizes = row.shared.astype(np.float64)
            continue
        is_eligible = (row.shared >= min_shared) & (ids[row.partners] != row.item)
        positions = row.partners[is_eligible]
        shared = row.shared[is_eligible]
        partners = ids[positions]
        scores = measure.score(shared, row.size, sizes[positions])
        ranking_scores = (
            scores if measure.decimals is None else scores.round(measure.decimals)
        )
        threshold = (
            np.partition(ranking_scores, -k)[-k] if len(ranking_scores) > k else -np.inf
        )
        top_indices = np.flatnonzero(ranking_scores >= threshold)
        top_indices = top_indices[
            np.lexsort((partners[top_indices], -ranking_scores[top_indices]))[:k]
        ]
        results.append(
            (
                np.full(len(top_indices), row.item),
                partners[top_indices],
                shared[top_indices],
                scores[top_indices],
            )
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["item", "partner", "n_shared", "score"])


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts)[1:], strict=True)


def _to_record_batches(
    rows: Iterator[_CooccurrenceCounts], block: int, shard: int
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, 128):
        columns = [
            *zip(*batch, strict=True),
            [block] * len(batch),
            [shard] * len(batch),
        ]
        yield pa.record_batch(
            [list(column) for column in columns], schema=_COUNTS_SCHEMA
        )
