"""Distributed connected components for large graphs."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.workers import Batches, map_batches
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

EDGE_SCHEMA = "node BIGINT, root BIGINT"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two columns of non-null 64-bit node ids. In each iteration, tasks first reduce
    bounded chunks of edges to stars locally. A large-star and a small-star step (Kiveris et al.,
    2014) then merge stars across tasks, so even a long chain converges in a logarithmic number
    of iterations.
    """
    while True:
        edges = materialize(edges.toDF("node", "root"), "links")
        coalesced = edges.coalesce(max(1, ceil(edges.count() / links_per_task)))
        reduced = map_batches(
            coalesced, partial(_reduce_edge_chunks, links_per_task), EDGE_SCHEMA
        )
        stars = materialize(reduced, "stars")
        if _are_disjoint_stars(stars):
            return stars
        edges = _small_star(materialize(_large_star(stars), "links"))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        src, dst = roots[src], roots[dst]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _reduce_edge_chunks(run_length: int, batches: Batches) -> Batches:
    def reduce_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        left, right = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        return pa.record_batch(list(to_star_edges(left, right)), ["node", "root"])

    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= run_length:
            yield reduce_chunk(chunk)
            chunk = []
    if chunk:
        yield reduce_chunk(chunk)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(stars)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.count("*"))
    )
    return (
        nodes.toDF("node", "least", "links")
        .filter("least < node AND links > 1")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("root")).alias("least")
    )
    return skew_aware_join(
        edges, materialize(min_neighbours, "neighbours"), "node", ["root"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "root > node"
    )
    return larger_neighbours.select("root", "least").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "root")), "least"
    )
    return rewired.toDF("node", "root").filter("node != root").distinct()
