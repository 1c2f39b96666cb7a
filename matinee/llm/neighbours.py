"""Approximate nearest neighbour search by inner product, using a random projection forest.

The forest is built on a bounded sample and broadcast, and every vector is assigned to one leaf per
tree. A query probes leaves from a priority queue, and their vectors are ranked exactly. Vectors and
queries are co-partitioned by cell: a range of adjacent leaves, or a shard of an oversized leaf,
that fits in a task's memory.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.forest import ProjectionForest
from matinee.llm.tasks import share
from matinee.operators.partitioning import shuffle_partition_count
from matinee.operators.ranking import top_k
from matinee.storage.scratch import materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
CELL_VALUES = 1 << 21
QUERY_BLOCK, VECTOR_BLOCK = 2048, 256
CALIBRATION_QUERIES = 200
MIN_SAMPLE_PER_LEAF = 8


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the projection forest.

    Trees are built from at most `sample_size` vectors, which also bounds the size of the forest.
    Each query probes as many leaves as calibration queries needed to reach `recall` on that sample.
    """

    n_trees: int = 4
    leaf_size: int = 64
    sample_size: int = 20_000
    recall: float = 0.96
    seed: int = 0


@dataclass(frozen=True)
class _CellRouter:
    """Routes vectors and queries to cells using a leaf-to-cell mapping."""

    forest: ProjectionForest
    n_visits: int
    k: int
    leaf_sizes: list[int]
    cells: list[range]

    def homes(self, vec_id: int, leaves: list[int]) -> list[tuple[int, list[int]]]:
        id_hash = hash((vec_id,))
        return [
            (self.cells[leaf][id_hash % len(self.cells[leaf])], [leaf])
            for leaf in leaves
        ]

    def visits(self, query: np.ndarray) -> list[tuple[int, list[int]]]:
        """Return the `(cell, leaves)` pairs to probe for a query.

        Probing continues past `n_visits` until a single tree has `k` candidates besides the query.
        """
        candidate_counts = [0] * self.forest.n_trees
        leaves_by_cell = defaultdict(list)
        for n_probed, leaf in enumerate(self.forest.search(query), 1):
            candidate_counts[leaf // self.forest.leaves_per_tree] += self.leaf_sizes[
                leaf
            ]
            for cell in self.cells[leaf]:
                leaves_by_cell[cell].append(leaf)
            if n_probed >= self.n_visits and max(candidate_counts) > self.k:
                break
        return list(leaves_by_cell.items())


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for up to `k` approximate neighbours per query.

    Both inputs have `(vec_id, embedding)` rows, and a query never matches its own id. The score is
    the exact inner product in double precision; ties go to the lower id.

    Rows are dropped if the id or vector is null, the vector is zero or has a null or non-finite
    component, or its dimension is not the most common one. Duplicate rows count once. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    settings = settings or ForestSettings()
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    stats = (
        vectors.groupBy(F.size("embedding").alias("width"))
        .agg(F.count("*").alias("n_rows"), F.sqrt(F.max(squared_norm)).alias("radius"))
        .orderBy(F.desc("n_rows"), "width")
        .first()
    )
    if stats is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    has_expected_dim = F.size("embedding") == stats.width
    vectors = vectors.filter(has_expected_dim)
    queries = queries.filter(has_expected_dim)

    sample = _sample_vectors(vectors, settings.sample_size, stats.n_rows)
    n_leaves = min(
        stats.n_rows // settings.leaf_size, len(sample) // MIN_SAMPLE_PER_LEAF
    )
    depth = max(1, n_leaves.bit_length() - 1)
    points = _embeddings_to_matrix(sample["embedding"].combine_chunks())
    forest = ProjectionForest.grow(
        points, stats.radius, settings.n_trees, depth, settings.seed
    )
    query_sample = _sample_vectors(queries, CALIBRATION_QUERIES, queries.count())
    n_probes = _calibrate_probe_count(forest, sample, query_sample, k, settings.recall)

    index = materialize(vectors.withColumn("leaves", _assign_leaves(vectors, forest)))
    counts = dict(
        index.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .collect()
    )
    leaf_sizes = [counts.get(leaf, 0) for leaf in range(forest.offsets.size)]
    cells = _assign_leaves_to_cells(leaf_sizes, max(1, CELL_VALUES // stats.width))
    candidates = _rank_in_cells(
        index, queries, _CellRouter(forest, n_probes, k, leaf_sizes, cells)
    )

    # A vector appears at most once per tree, so the top k * n_trees include the top k distinct.
    ordering = [F.desc("score"), "vec_id"]
    top_candidates = top_k(candidates, ["query_id"], ordering, k * forest.n_trees)
    deduplicated = top_candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(deduplicated, ["query_id"], ordering, k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _sample_vectors(vectors: DataFrame, sample_size: int, n_rows: int) -> pa.Table:
    """Sample the rows with the lowest id hashes, prefiltering to keep the sort small."""
    id_hash = F.pmod(F.xxhash64("vec_id"), F.lit(2**53)) / 2**53
    candidates = vectors.filter(id_hash < 4 * sample_size / max(n_rows, 1))
    sample = candidates.orderBy(id_hash).limit(sample_size).toArrow()
    return (
        sample if len(sample) else vectors.orderBy(id_hash).limit(sample_size).toArrow()
    )


def _calibrate_probe_count(
    forest: ProjectionForest,
    sample: pa.Table,
    query_sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the number of leaves the sampled queries must probe to reach the target `recall`."""
    ids = sample["vec_id"].to_numpy()
    points = _embeddings_to_matrix(sample["embedding"].combine_chunks())
    leaves = forest.leaves_of(points)
    probe_counts = [1]
    for query_row in query_sample.to_pylist():
        query = np.array(query_row["embedding"], np.float64)
        by_score = np.argsort(-(points @ query))
        nearest = by_score[ids[by_score] != query_row["vec_id"]][:k]
        probe_ranks = np.argsort(list(forest.search(query))) + 1
        probe_counts.extend(probe_ranks[leaves[nearest]].min(axis=1))
    return math.ceil(np.quantile(probe_counts, recall))


def _assign_leaves(vectors: DataFrame, forest: ProjectionForest) -> Column:
    forest_bc = share(vectors.sparkSession, forest)

    @F.arrow_udf("array<int>")
    def find_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(forest_bc.value.leaves_of(_embeddings_to_matrix(embeddings))),
            pa.list_(pa.int32()),
        )

    return find_leaves("embedding")


def _assign_leaves_to_cells(leaf_sizes: list[int], cell_rows: int) -> list[range]:
    """Map each leaf to a range of cells, capping cells at about `3 * cell_rows` even under skew."""
    starts = itertools.accumulate(leaf_sizes, initial=0)
    return [
        range(
            start // cell_rows,
            start // cell_rows + max(size // cell_rows, min(size, 1)),
        )
        for start, size in zip(starts, leaf_sizes, strict=False)
    ]


def _rank_in_cells(
    index: DataFrame, queries: DataFrame, router: _CellRouter
) -> DataFrame:
    router_bc = share(index.sparkSession, router)
    n_partitions = shuffle_partition_count(index.sparkSession)
    route_schema = "array<struct<cell: int, leaves: array<int>>>"
    arrow_route_type = pa.list_(
        pa.struct({"cell": pa.int32(), "leaves": pa.list_(pa.int32())})
    )

    @F.arrow_udf(route_schema)
    def route_vectors(ids: pa.Array, leaves: pa.Array) -> pa.Array:
        return pa.array(
            map(router_bc.value.homes, ids.tolist(), leaves.tolist()), arrow_route_type
        )

    @F.arrow_udf(route_schema)
    def route_queries(embeddings: pa.Array) -> pa.Array:
        routes = map(router_bc.value.visits, _embeddings_to_matrix(embeddings))
        return pa.concat_arrays(
            [pa.array([route], arrow_route_type) for route in routes]
        )

    def explode_routes(df: DataFrame, routes: Column, is_query: bool) -> DataFrame:
        return df.select(
            "vec_id", "embedding", F.lit(is_query).alias("is_query"), F.inline(routes)
        )

    queries = queries.repartition(n_partitions, "vec_id").dropDuplicates(["vec_id"])
    return (
        explode_routes(index, route_vectors("vec_id", "leaves"), is_query=False)
        .union(explode_routes(queries, route_queries("embedding"), is_query=True))
        .repartitionById(n_partitions, "cell")
        .sortWithinPartitions("cell", "is_query")
        .mapInArrow(
            partial(_search_cells, router.k), "query_id long, vec_id long, score double"
        )
    )


def _search_cells(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one cell at a time, buffering its vectors in memory and streaming its queries."""
    for _, cell_batches in itertools.groupby(
        _iter_cell_slices(batches), lambda batch: batch["cell"][0].as_py()
    ):
        vector_batches = []
        for batch in cell_batches:
            if batch["is_query"][0].as_py():
                vector_batches = [pa.concat_batches(vector_batches or [batch[:0]])]
                yield _top_k_in_cell(vector_batches[0], batch, k)
            else:
                vector_batches.append(batch)


def _iter_cell_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `QUERY_BLOCK` rows that share the same `(cell, is_query)` key."""
    for batch in batches:
        keys = 2 * batch["cell"].to_numpy().astype(np.int64) + batch[
            "is_query"
        ].to_numpy(False)
        bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(batch)]
        for group_start, group_end in itertools.pairwise(bounds):
            for start in range(group_start, group_end, QUERY_BLOCK):
                yield batch[start : min(start + QUERY_BLOCK, group_end)]


def _top_k_in_cell(
    vectors: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    ids = vectors["vec_id"].to_numpy()
    points = _embeddings_to_matrix(vectors["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    query_points = _embeddings_to_matrix(queries["embedding"])
    vectors_by_leaf = _rows_by_leaf(vectors)
    queries_by_leaf = _rows_by_leaf(queries)

    top_k_lists = _TopKLists(len(queries), k)
    for leaf in vectors_by_leaf.keys() & queries_by_leaf.keys():
        query_rows = queries_by_leaf[leaf]
        for rows in np.array_split(
            vectors_by_leaf[leaf], -(-len(vectors_by_leaf[leaf]) // VECTOR_BLOCK)
        ):
            # Unlike BLAS, einsum sums every pair in the same order, so duplicates tie exactly.
            scores = np.einsum("qd,nd->qn", query_points[query_rows], points[rows])
            is_candidate = scores >= top_k_lists.floor[query_rows, None]
            is_candidate &= query_ids[query_rows, None] != ids[rows]
            query_idx, vector_idx = np.nonzero(is_candidate)
            top_k_lists.offer(
                query_rows[query_idx], ids[rows[vector_idx]], scores[is_candidate]
            )
    list_ids, vec_ids, scores = top_k_lists.settle()
    return pa.record_batch(
        {"query_id": query_ids[list_ids], "vec_id": vec_ids, "score": scores}
    )


class _TopKLists:
    """Buffered top-k lists. `floor` holds the minimum score a candidate needs for each list."""

    def __init__(self, n_lists: int, k: int):
        self.floor = np.full(n_lists, -np.inf)
        self._k = k
        self._n_waiting = 0
        self._offers = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def offer(self, list_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._offers.append((list_ids, ids, scores))
        self._n_waiting += len(list_ids)
        if self._n_waiting > 2 * self._k * len(self.floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        list_ids, ids, scores = map(np.concatenate, zip(*self._offers, strict=True))
        order = np.lexsort((ids, -scores, list_ids))
        is_duplicate = (np.diff(list_ids[order]) == 0) & (
            ids[order][1:] == ids[order][:-1]
        )
        order = np.delete(order, np.flatnonzero(is_duplicate))
        ranks = np.arange(len(order)) - np.searchsorted(
            list_ids[order], list_ids[order]
        )
        kth_idx = order[ranks == self._k - 1]
        top_idx = order[ranks < self._k]
        self.floor[list_ids[kth_idx]] = scores[kth_idx]
        self._offers, self._n_waiting = [
            (list_ids[top_idx], ids[top_idx], scores[top_idx])
        ], 0
        return self._offers[0]


def _rows_by_leaf(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    leaves = batch["leaves"].flatten().to_numpy()
    rows = np.repeat(np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy())
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return dict(
        zip(unique_leaves.tolist(), np.split(rows[order], starts)[1:], strict=True)
    )


def _embeddings_to_matrix(embeddings: pa.Array) -> np.ndarray:
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(1, len(embeddings)))
