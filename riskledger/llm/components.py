"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskledger.functions.sql import exprs
from riskledger.llm.tasks import Batches, make_batch, map_batches, release, stored
from riskledger.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each input edge points from a ``node`` to a smaller ``parent``. Every iteration contracts the
    edges within each partition, then points nodes at their grandparents (pointer jumping). Edges
    are partitioned by their larger endpoint to avoid skew on the root of a large component. Root
    nodes have no output row.
    """
    to_release: list[DataFrame] = []
    while True:
        partitioned = edges.distinct().repartition("node")
        edges = stored(
            map_batches(partitioned, _contract_partition, "node long, parent long")
        )
        release(*to_release)
        if _is_star_forest(edges):
            return edges
        to_release = [edges]
        ancestors = edges.groupBy("node").agg(*exprs("min(parent) AS grandparent"))
        edges = lookup(
            edges, ancestors.withColumnRenamed("node", "parent"), "parent"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components joined by ``edges`` (2 x n) and return each node's minimum root."""
    roots, edges = roots.copy(), roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (end, has_parent)")
        .groupBy("end")
        .agg(*exprs("bool_or(has_parent) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _contract_partition(batches: Batches) -> Batches:
    """Point each non-root node at the smallest node reachable within the partition."""
    edges = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if not edges:
        return
    nodes, edges = np.unique(np.hstack(edges), return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), edges)
    has_parent = roots != np.arange(len(nodes))
    yield make_batch(
        node=pa.array(nodes[has_parent]), parent=pa.array(nodes[roots[has_parent]])
    )
