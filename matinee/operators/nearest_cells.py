"""Approximate nearest neighbours by cosine similarity, for when both sides grow with the data.

Items are assigned to their nearest centroid, and a query searches only its `PROBED_CELLS` nearest
cells. Centroids are items sampled by hash, so dense regions get more and no training is needed.
The first level has at most `MAX_TOP_CELLS` centroids, which are shipped in the task closure. While
cells are still large, they are split into subcells, each cell using its own centroids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import to_matrix, normalize_rows
from matinee.operators.ranking import top_k
from matinee.operators.vector_search import find_top_k_matches
from matinee.session import run_concurrently
from matinee.storage.scratch import materialize, materialize_with_count

PROBED_CELLS = 12
WIDENING_FACTOR = 3
CELL_SIZE = 400
MAX_TOP_CELLS = 4_000
MIN_PARTS, MAX_PARTS = 10, 1_000

_MAX_SCORES_PER_BATCH = 500_000


def approximate_neighbours(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query item, excluding itself.

    The columns match `find_top_k_matches`. Zero vectors are not allowed. Scores are exact.
    """
    # Duplicate vectors tie, so only the k + 1 lowest ids among them can be returned as neighbours.
    # Sorting by a hash first avoids nearly all full array comparisons.
    candidates = top_k(items, [F.xxhash64("features"), "features"], ["item_id"], k + 1)
    items, n_items = materialize_with_count(candidates.drop("rank"))
    matches = find_top_k_matches(
        *_assign_cells(queries, items, n_items), k + 1, cosine=True
    )
    neighbours = matches.filter(F.col("query_id") != F.col("item_id"))
    return top_k(neighbours, ["query_id"], [F.desc("score"), "item_id"], k)


def _assign_cells(
    queries: DataFrame, items: DataFrame, n_items: int
) -> tuple[DataFrame, DataFrame]:
    """Add cell ids to both sides as `pool`, unless there are few enough items for brute force."""
    n_cells = min(n_items // CELL_SIZE, math.isqrt(n_items), MAX_TOP_CELLS)
    if n_cells <= PROBED_CELLS:
        return queries, items
    sampled_items = items.orderBy(F.xxhash64("item_id")).limit(n_cells).toArrow()
    coarse_centroids = np.unique(
        normalize_rows(to_matrix(sampled_items["features"])).round(6), axis=0
    )
    assignments = [
        _assign_coarse_cells(queries, coarse_centroids, PROBED_CELLS),
        _assign_coarse_cells(items, coarse_centroids, 1),
    ]
    query_cells, item_cells = run_concurrently(
        items.sparkSession, materialize, assignments
    )

    n_probed = PROBED_CELLS
    while (n_subcells := min(n_items // (n_cells * CELL_SIZE), MAX_PARTS)) >= MIN_PARTS:
        centroids = top_k(
            item_cells, ["pool"], [F.xxhash64("pool", "item_id")], n_subcells
        )
        centroids = materialize(centroids.drop("rank"))
        # An item near a cell boundary may be far from that cell's centroids, so probe more cells.
        n_probed *= WIDENING_FACTOR
        query_cells = _assign_subcells(queries, query_cells, centroids, n_probed)
        item_cells = _assign_subcells(items, item_cells, centroids, 1)
        n_cells *= n_subcells
    return query_cells, item_cells


def _assign_coarse_cells(df: DataFrame, centroids: np.ndarray, n: int) -> DataFrame:
    """Emit each row once for each of its `n` nearest centroids, with the centroid index as `pool`."""
    n = min(n, len(centroids))
    chunk_size = _MAX_SCORES_PER_BATCH // len(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            cells = [
                np.argpartition(vectors[start : start + chunk_size] @ centroids.T, -n)[
                    :, -n:
                ].ravel()
                for start in range(0, len(vectors), chunk_size)
            ]
            repeated = batch.take(np.repeat(np.arange(len(vectors)), n))
            yield repeated.append_column(
                "pool", pa.array(np.concatenate(cells), pa.int32())
            )

    return df.mapInArrow(assign, df.withColumn("pool", F.lit(0)).schema)


def _assign_subcells(
    df: DataFrame, assignments: DataFrame, centroids: DataFrame, n: int
) -> DataFrame:
    """Reassign each row to the `n` nearest centroids within its current cells."""
    id_col = "query_id" if "query_id" in df.columns else "item_id"
    nearest = find_top_k_matches(
        assignments.withColumnRenamed(id_col, "query_id"), centroids, n, cosine=True
    )
    return materialize(
        df.join(nearest.select("query_id", "item_id").toDF(id_col, "pool"), id_col)
    )
