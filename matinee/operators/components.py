"""Connected components by iterative graph contraction."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import skew_join
from matinee.storage.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 200_000


def bipartite_components(
    edges: DataFrame, member_col: str, hub_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return a bipartite graph's components as `(member_col, component)` and `(hub_col, component)`.

    The component id is its minimum hub id. Each member is first contracted into its own minimum
    hub, which leaves a hub-only graph with at most one edge per input edge.
    """
    min_hubs = materialize(edges.groupBy(member_col).agg(F.min(hub_col).alias("node")))
    hub_edges = skew_join(edges.select(member_col, hub_col), min_hubs, member_col)
    labels = connected_components(
        hub_edges.select(F.col("node").alias("a"), F.col(hub_col).alias("b"))
    )
    member_labels = skew_join(min_hubs, labels, "node").select(member_col, "component")
    return member_labels, labels.withColumnRenamed("node", hub_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges `(a, b)` with the minimum node id in its component.

    Each iteration finds the local components of every edge partition and picks the node with the
    lowest hash as their leader. A node is assigned to its lowest-hash leader across partitions, and
    leaders that share a node form the next iteration's edges. The hash is reseeded every iteration,
    so even a long chain shrinks by a constant factor and the number of iterations is logarithmic.
    """
    edges, n_edges = materialize_with_count(_to_undirected_edges(edges, "a", "b"))
    assignment_history = []
    for iteration in itertools.count():
        n_partitions = max(1, math.ceil(n_edges / EDGES_PER_TASK))
        partitioned_edges = (
            edges.repartition(n_partitions, "a", "b")
            if n_partitions > 1
            else edges.repartition(1)
        )
        local_labels = materialize(
            partitioned_edges.mapInArrow(
                partial(_find_local_components, draw=iteration),
                "node bigint, leader bigint, lot bigint",
            )
        )
        if n_partitions == 1:
            break
        assignments = materialize(
            local_labels.groupBy("node").agg(F.min_by("leader", "lot").alias("chosen"))
        )
        assignment_history.append(assignments)
        conflicts = local_labels.join(assignments, "node").where(
            F.col("leader") != F.col("chosen")
        )
        edges, n_edges = materialize_with_count(
            _to_undirected_edges(conflicts, "leader", "chosen")
        )

    labels = local_labels.select("node", "leader")
    for assignments in reversed(assignment_history):
        resolved = skew_join(
            assignments, labels.withColumnRenamed("node", "chosen"), "chosen", "left"
        )
        labels = materialize(
            resolved.select("node", F.coalesce("leader", "chosen").alias("leader"))
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return materialize(
        skew_join(labels, component_ids, "leader").select("node", "component")
    )


def _to_undirected_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    ).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch], draw: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.hstack(endpoints)
    # This hash is one-to-one on 64-bit integers, so distinct nodes never collide.
    hashes = pd.util.hash_array(
        pd.util.hash_array(endpoints.ravel()) + np.uint64(draw)
    ).view(np.int64)
    node_hashes, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]

    leader = np.arange(len(nodes))
    a, b = node_indices.reshape(2, -1)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while (leader[leader] != leader).any():
            leader = leader[leader]
        a, b = leader[a], leader[b]
    yield pa.record_batch(
        [nodes, nodes[leader], node_hashes[leader]], names=["node", "leader", "lot"]
    )
