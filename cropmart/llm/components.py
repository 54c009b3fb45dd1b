"""Distributed connected components for graphs too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from cropmart.llm.batches import Batches, rebatch_by_key
from cropmart.storage.scratch import materialize

EDGES_SCHEMA = "node bigint, root bigint"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets containing ``left[i]`` and ``right[i]`` in place.

    Both before and after the call, ``roots`` maps each element to the smallest member of its set.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal ``EDGES_SCHEMA`` batch that links each node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, node_indices[: len(left)], node_indices[len(left) :])
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        yield build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    Every edge must point from a larger ``node`` to a smaller ``root``. Large-star and small-star steps alternate
    until only stars remain (Kiveris et al., 2014), with the small-star step extended to a union-find over each batch.
    A giant component is never collected into one task: its root is only aggregated or looked up, and edges are
    partitioned by their other endpoint. Each step is materialized to truncate the lineage.
    """
    while True:
        edges = materialize(edges, "links")
        endpoints = edges.selectExpr(
            "inline(array(struct(node AS root, root AS lower), struct(root, null AS lower)))"
        )
        # Convergence check: in a star forest, a node with an edge to a smaller node has no other edges.
        unconverged = materialize(
            endpoints.groupBy("root")
            .agg(F.min("lower").alias("lower"), count("*").alias("degree"))
            .filter("lower IS NOT NULL AND degree > 1")
            .select("root", "lower"),
            "unsettled",
        )
        if unconverged.isEmpty():
            return edges
        relinked = edges.join(unconverged, "root", "left").select(
            "node", coalesce("lower", "root").alias("root")
        )
        # Deduplicate, because many tasks emit the same edge between two large stars.
        edges = (
            relinked.distinct()
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
        )
