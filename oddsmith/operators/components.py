"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.operators.frames import aggregate, project
from oddsmith.sources.scratch import ScratchSpace

LINKS_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, scratch: ScratchSpace, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has columns ``a`` and ``b``. Each pass range-partitions the edges evenly, so a
    high-degree node may span many partitions, and contracts each partition into star graphs. Each
    edge is then reconnected to the smallest neighbours of its endpoints, halving the length of
    cross-partition paths. Every pass is materialised, so losing an executor only requires
    recomputing part of one pass.
    """
    oriented_df = scratch.table(_orient_edges(edges_df))
    while True:
        n_partitions = max(math.ceil(oriented_df.count() / edges_per_task), 1)
        range_partitioned_df = oriented_df.repartitionByRange(
            n_partitions, "root", "node"
        )
        partitioned_df = (
            range_partitioned_df if n_partitions > 1 else oriented_df.repartition(1)
        )
        stars_df = scratch.table(
            partitioned_df.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
        if n_partitions == 1:
            return stars_df
        min_roots_df = scratch.table(aggregate(stars_df, ["node"], lowest="min(root)"))
        root_parents_df = project(min_roots_df, root="node", beyond="lowest")
        joined_df = scratch.table(
            stars_df.join(min_roots_df, "node").join(root_parents_df, "root", "left")
        )
        if joined_df.filter("root <> lowest OR beyond IS NOT NULL").isEmpty():
            return stars_df
        next_edges_df = project(
            joined_df, a="IF(root = lowest, node, lowest)", b="coalesce(beyond, root)"
        )
        oriented_df = scratch.table(_orient_edges(next_edges_df).distinct())


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return project(edges_df.filter("a <> b"), node="greatest(a, b)", root="least(a, b)")


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge components using union-find and return the root of each node index.

    ``roots`` maps each index directly to its current root. ``endpoints`` is a 2 x N array of edges.
    """
    while True:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return roots
        roots = roots.copy()
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
