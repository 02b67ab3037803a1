"""Connected components of an edge list, computed by iterative partition-local contraction."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import spill
from tillwise.llm.arrays import mix64

EDGES_PER_BLOCK = 1_000_000


def _find_local_roots(edges: pa.Table, level: int) -> pa.RecordBatch:
    """Map each node in a block of edges to the root of its local component, chosen by hash."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities = mix64(mix64(endpoints.view(np.uint64)) + level)
    _, first_indices, node_indices = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _contract_edges(
    batches: Iterable[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_BLOCK:
            yield _find_local_roots(pa.Table.from_batches(block), level)
            block, num_edges = [], 0
    if num_edges:
        yield _find_local_roots(pa.Table.from_batches(block), level)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the distinct edges (``a``, ``b``) to its root node, ``component``.

    Sorting co-locates a node's neighbours and splits a high-degree node's edges across range
    partitions. Each block is contracted locally, giving a node at most one root per block. Nodes
    that appear in several blocks connect their roots, and this much smaller edge list is the input
    to the next level.
    """
    levels = []
    while not levels or not edges.isEmpty():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        roots = spill(
            symmetric_edges.orderBy("a", "b")
            .mapInArrow(
                partial(_contract_edges, level=len(levels)), "node bigint, root bigint"
            )
            .groupBy("node")
            .agg(F.min("root").alias("component"), F.collect_set("root").alias("roots"))
        )
        levels.append(roots.select("node", "component"))
        edges = (
            roots.selectExpr("component a", "explode(roots) b")
            .filter("a != b")
            .distinct()
        )
    components = levels.pop()
    for level in reversed(levels):
        merged = join_dimension(
            level, components.toDF("component", "merged"), "component", how="left"
        )
        components = spill(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components
