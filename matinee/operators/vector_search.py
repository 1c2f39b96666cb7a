"""Top-k search by dot product or cosine similarity, without materializing a row per scored pair.

Queries and items are hashed into blocks of bounded size, and each pair of query and item blocks
forms a tile. A task scores a tile by matrix multiplication and emits only the top `k` items per
query, then a grouped top-k merges the tiles. Neither side is collected or broadcast, so either may
be large. Excluded pairs are shuffled to their tile as one list per query.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import to_matrix, normalize_rows
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import (
    hash_block_id,
    deal_out,
    explode_block_ids,
    is_large,
    repartition_for_replication,
    shuffle_partition_count,
    partition_count_for_rows,
)
from matinee.operators.ranking import top_k
from matinee.storage.scratch import materialize

QUERY_BLOCK = 16_000
ITEM_BLOCK = 100_000
MIN_SCORES_PER_TASK = 4_000_000
EXCLUDED_PER_TILE = 3_000_000

_QUERY_STEP = 1_024
_ITEM_STEP = 512
_INITIAL_ITEM_CHUNK_SIZE = 64
# Number of ids in a list that take roughly the same space as one vector row.
_IDS_PER_ROW = 10


class _TileGrid(NamedTuple):
    """Tile grid dimensions: the maximum block count on each side, plus optional per-pool counts.

    `query_rows` and `item_rows` are row counts after vectors are replicated across tiles.
    """

    query_blocks: int
    item_blocks: int
    query_rows: int
    item_rows: int
    by_pool: DataFrame | None = None

    def place(self, df: DataFrame) -> DataFrame:
        """Add `pool` and `tile`, replicating rows to all blocks of a side whose id column is absent."""
        if self.by_pool is None:
            sizes = {
                "pool": 0,
                "query_blocks": self.query_blocks,
                "item_blocks": self.item_blocks,
            }
            df = df.withColumns({name: F.lit(size) for name, size in sizes.items()})
        else:
            df = skew_join(df, self.by_pool, "pool")
        for side, max_blocks in (
            ("query", self.query_blocks),
            ("item", self.item_blocks),
        ):
            n_blocks = F.col(f"{side}_blocks")
            if f"{side}_id" in df.columns:
                df = df.withColumn(side, hash_block_id(f"{side}_id", n_blocks))
            else:
                df = repartition_for_replication(df, max_blocks).withColumn(
                    side, explode_block_ids(n_blocks)
                )
        tile_id = F.col("query").cast("bigint") * F.col("item_blocks") + F.col("item")
        return df.withColumn("tile", tile_id).drop(
            "query", "item", "query_blocks", "item_blocks"
        )


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    cosine: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Return the exact top `k` items for each query as `(query_id, item_id, score, rank)`.

    `queries` has `(query_id, features)` and `items` has `(item_id, features)`. The pairs
    `(query_id, item_id)` in `excluded` are removed before ranking; for repeated searches they may be
    passed as lists `(query_id, item_ids)`. If all inputs have a `pool` column, a query is scored only
    against items in its pools. Ties are broken by lowest item id; with `decimals`, scores are compared
    after rounding to that many places. The inputs are read several times.
    """
    pool = ["pool"] if "pool" in queries.columns else []
    n_excluded = _estimate_excluded_pairs(excluded, pool)
    grid = (
        _build_pool_grids(queries, items)
        if pool
        else _build_global_grid(queries, items, n_excluded)
    )
    # Use empty lists: Spark takes quadratic time to write long runs of null lists to Arrow.
    tiles = grid.place(queries).unionByName(grid.place(items), allowMissingColumns=True)
    tiles = tiles.withColumn("item_ids", F.array().cast("array<bigint>"))
    if excluded is not None:
        exclusion_lists = _assign_exclusions_to_tiles(
            excluded, queries, items, grid, pool
        )
        tiles = tiles.unionByName(
            exclusion_lists.withColumn("features", F.array()), allowMissingColumns=True
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, cosine, decimals)

    n_rows = grid.query_rows + grid.item_rows + n_excluded / _IDS_PER_ROW
    grouped_tiles = deal_out(
        tiles, F.hash("pool") + F.col("tile"), "pool", "tile", n_rows=n_rows
    )
    matches = grouped_tiles.applyInArrow(
        search, "query_id bigint, item_id bigint, score double, rank int"
    )
    if not pool and grid.item_blocks == 1 and decimals is None:
        return matches
    if is_large(k * grid.query_rows):
        matches = matches.repartition(
            partition_count_for_rows(matches.sparkSession, k * grid.query_rows),
            "query_id",
        )
    score = F.col("score") if decimals is None else F.round("score", decimals)
    return top_k(matches.drop("rank"), ["query_id"], [score.desc(), "item_id"], k)


def _estimate_excluded_pairs(excluded: DataFrame | None, pool: list[str]) -> float:
    """Estimate the number of excluded query-item pairs."""
    if excluded is None:
        return 0
    if "item_ids" in excluded.columns:
        return excluded.agg(F.sum(F.array_size("item_ids"))).first()[0] or 0
    return Spread(excluded, *pool, "query_id").n_rows


def _assign_exclusions_to_tiles(
    excluded: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    grid: _TileGrid,
    pool: list[str],
) -> DataFrame:
    """Return exclusion lists as `(pool, tile, query_id, item_ids)`.

    Hot query keys are salted, so a query may have several lists in one tile.
    """
    query_keys = [*pool, "query_id"]
    item_keys = [*pool, "item_id"]
    if "item_ids" in excluded.columns:
        return grid.place(
            excluded.select(*query_keys, "item_ids").filter(
                F.array_size("item_ids") > 0
            )
        )
    pairs = excluded
    for side_df, join_keys in ((items, item_keys), (queries, query_keys)):
        pairs = skew_join(
            pairs,
            side_df.select(*join_keys),
            join_keys,
            "left_semi",
            keys_from=excluded,
        )
    key_distribution = Spread(excluded, *query_keys)
    by_tile = key_distribution.deal(grid.place(pairs)).groupBy(
        "query_id", "pool", "tile", *key_distribution.salt
    )
    return by_tile.agg(F.collect_set("item_id").alias("item_ids")).drop(
        *key_distribution.salt
    )


def _build_global_grid(
    queries: DataFrame, items: DataFrame, n_excluded: float
) -> _TileGrid:
    """Build a single grid, shrinking query blocks to avoid idle tasks and limit exclusions per tile."""
    n_queries = queries.count()
    n_items = items.count()
    item_blocks = n_items // ITEM_BLOCK + 1
    n_tiles = min(
        shuffle_partition_count(queries.sparkSession),
        n_queries * n_items // MIN_SCORES_PER_TASK,
    )
    query_blocks = max(
        n_queries // QUERY_BLOCK + 1,
        n_tiles // item_blocks,
        min(n_queries, int(n_excluded / item_blocks / EXCLUDED_PER_TILE) + 1),
    )
    return _TileGrid(
        query_blocks, item_blocks, n_queries * item_blocks, n_items * query_blocks
    )


def _build_pool_grids(queries: DataFrame, items: DataFrame) -> _TileGrid:
    """Build a grid per pool, sized by its row counts. Pools with no queries or no items are dropped."""
    combined = queries.select("pool", F.lit(True).alias("is_query")).union(
        items.select("pool", F.lit(False))
    )
    n_queries = F.count_if("is_query")
    n_items = F.count_if(~F.col("is_query"))
    query_blocks = F.ceil(n_queries / QUERY_BLOCK)
    item_blocks = F.ceil(n_items / ITEM_BLOCK)
    grids = combined.groupBy("pool").agg(
        query_blocks.alias("query_blocks"),
        item_blocks.alias("item_blocks"),
        (n_queries * item_blocks).alias("query_rows"),
        (n_items * query_blocks).alias("item_rows"),
    )
    grids = materialize(grids.filter("query_blocks > 0 AND item_blocks > 0"))
    sizes = grids.agg(
        F.max("query_blocks"),
        F.max("item_blocks"),
        F.sum("query_rows"),
        F.sum("item_rows"),
    ).first()
    return _TileGrid(
        *(size or 0 for size in sizes), grids.drop("query_rows", "item_rows")
    )


def _search_tile(
    tile: pa.Table, k: int, cosine: bool, decimals: int | None
) -> pa.Table:
    """Return the top `k` items for each query within one tile.

    A tile contains query rows (null item id), item rows (null query id) and exclusion lists.
    """
    is_exclusion = pc.greater(pc.list_value_length(tile["item_ids"]), 0)
    queries = tile.filter(pc.and_not(pc.is_null(tile["item_id"]), is_exclusion))
    items = tile.filter(pc.is_null(tile["query_id"])).sort_by("item_id")
    if not queries.num_rows or not items.num_rows:
        empty_ids, scores, ranks = (
            np.empty(0, dtype) for dtype in (np.int64, np.float64, np.int32)
        )
        return pa.table(
            {
                "query_id": empty_ids,
                "item_id": empty_ids,
                "score": scores,
                "rank": ranks,
            }
        )

    query_matrix, item_matrix = to_matrix(queries["features"]), to_matrix(
        items["features"]
    )
    if cosine:
        query_matrix, item_matrix = normalize_rows(query_matrix), normalize_rows(
            item_matrix
        )
    excluded_rows, excluded_columns = _get_excluded_indices(
        tile.filter(is_exclusion), queries, items
    )

    item_norms = np.linalg.norm(item_matrix, axis=1)
    by_norm_desc = np.argsort(-item_norms, kind="stable")
    split_points = range(
        min(_INITIAL_ITEM_CHUNK_SIZE, _ITEM_STEP), len(item_matrix), _ITEM_STEP
    )
    chunks = [
        (item_norms[chunk[0]], np.sort(chunk))
        for chunk in np.split(by_norm_desc, split_points)
    ]
    top_idx = []
    for start in range(0, len(query_matrix), _QUERY_STEP):
        batch_slice = slice(*excluded_rows.searchsorted([start, start + _QUERY_STEP]))
        excluded_idx = (
            excluded_rows[batch_slice] - start,
            excluded_columns[batch_slice],
        )
        top_idx.append(
            _scan_top_k(
                query_matrix[start : start + _QUERY_STEP],
                item_matrix,
                chunks,
                excluded_idx,
                k,
                decimals,
            )
        )
    top_idx = np.concatenate(top_idx)
    scores = np.column_stack(
        [(query_matrix * item_matrix[column]).sum(axis=1) for column in top_idx.T]
    )
    order = np.lexsort((top_idx, -scores, top_idx < 0))
    query_idx, rank_idx = np.nonzero(np.take_along_axis(top_idx, order, axis=1) >= 0)
    result_idx = query_idx, order[query_idx, rank_idx]
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_idx),
            "item_id": items["item_id"].take(top_idx[result_idx]),
            "score": scores[result_idx],
            "rank": rank_idx.astype(np.int32) + 1,
        }
    )


def _get_excluded_indices(
    lists: pa.Table, queries: pa.Table, items: pa.Table
) -> list[np.ndarray]:
    """Return the query and item indices of the excluded pairs in this tile, sorted by query index."""
    rows = pc.index_in(lists["query_id"], queries["query_id"]).fill_null(-1).to_numpy()
    order = np.argsort(rows)
    item_ids = lists["item_ids"].take(order)
    rows = np.repeat(rows[order], pc.list_value_length(item_ids).to_numpy())
    columns = (
        pc.index_in(pc.list_flatten(item_ids), items["item_id"])
        .fill_null(-1)
        .to_numpy()
    )
    is_in_tile = (rows >= 0) & (columns >= 0)
    return [rows[is_in_tile], columns[is_in_tile].astype(np.intp)]


def _scan_top_k(
    query_matrix: np.ndarray,
    item_matrix: np.ndarray,
    chunks: list[tuple[float, np.ndarray]],
    excluded_idx: tuple[np.ndarray, np.ndarray],
    k: int,
    decimals: int | None,
) -> np.ndarray:
    """Return the indices of each query's top `k` items, padded with -1.

    Chunks are ordered by descending norm. A score cannot exceed the product of the two norms
    (Cauchy-Schwarz), so a query stops early once that bound falls below its k-th best score.
    """
    top_idx = np.full((len(query_matrix), k), -1)
    top_scores = np.full((len(query_matrix), k), -np.inf)
    query_norms = np.linalg.norm(query_matrix, axis=1) * (1 + 1e-9)
    tolerance = 0 if decimals is None else 10.0**-decimals
    item_to_column = np.full(len(item_matrix), -1, np.int32)
    for max_norm, chunk in chunks:
        is_active = query_norms * max_norm + tolerance >= top_scores[:, -1]
        rows = np.flatnonzero(is_active)
        if not len(rows):
            break
        scores = query_matrix[rows] @ item_matrix[chunk].T
        if decimals is not None:
            scores = scores.round(decimals)
        item_to_column[chunk] = np.arange(len(chunk))
        to_mask = np.flatnonzero(item_to_column[excluded_idx[1]] >= 0)
        to_mask = to_mask[is_active[excluded_idx[0][to_mask]]]
        scores[
            is_active.cumsum()[excluded_idx[0][to_mask]] - 1,
            item_to_column[excluded_idx[1][to_mask]],
        ] = -np.inf
        item_to_column[chunk] = -1

        can_improve = scores.max(axis=1) >= top_scores[rows, -1]
        rows = rows[can_improve]
        scores = scores[can_improve]
        candidate_idx = [top_idx[rows]]
        candidate_scores = [top_scores[rows]]
        for _ in range(k):
            # On ties, argmax returns the first column, which has the lowest item id.
            column = scores.argmax(axis=1, keepdims=True)
            candidate_scores.append(np.take_along_axis(scores, column, axis=1))
            candidate_idx.append(
                np.where(candidate_scores[-1] > -np.inf, chunk[column], -1)
            )
            np.put_along_axis(scores, column, -np.inf, axis=1)
        candidate_idx = np.hstack(candidate_idx)
        candidate_scores = np.hstack(candidate_scores)
        order = np.lexsort((candidate_idx, -candidate_scores))[:, :k]
        top_idx[rows] = np.take_along_axis(candidate_idx, order, axis=1)
        top_scores[rows] = np.take_along_axis(candidate_scores, order, axis=1)
    return top_idx
