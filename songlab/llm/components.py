"""Distributed connected components for graphs of any size and shape.

Two steps alternate until every component is a star centred on its smallest node: each task
contracts its local edges, then each edge is redirected to its target's smallest target. These are
the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond". Local contraction does more than a small-star step, so few iterations are needed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from songlab.llm.workers import Batches, map_batches
from songlab.operators.joins import Lookup
from songlab.session import HOT_KEY_ROWS
from songlab.sources.storage import checkpoint

EDGES_SCHEMA = "doc_id long, component_id long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id), where component_id is the smallest id in the component.

    ``edges`` must have two non-null id columns. A component's smallest id has no row of its own.
    """
    edges_per_partition = HOT_KEY_ROWS.of(edges.sparkSession)

    def contract(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) > 10 * edges_per_partition:
                yield _batch_to_star_edges(pa.concat_batches(pending))
                pending = []
        if pending:
            yield _batch_to_star_edges(pa.concat_batches(pending))

    # Edges often come from a Python UDF, and chaining two in one task needs two Python workers.
    edges = checkpoint(edges)
    n_partitions = max(1, math.ceil(edges.count() / edges_per_partition))
    edges = map_batches(edges, contract, EDGES_SCHEMA)
    while True:
        edges = checkpoint(
            map_batches(
                edges.repartition(n_partitions, "doc_id"), contract, EDGES_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        targets_df = (
            edges.groupBy("doc_id")
            .agg(F.min("component_id"))
            .toDF("component_id", "next")
        )
        joined_df = Lookup.build(targets_df, "component_id").attach(edges)
        edges = joined_df.select(
            "doc_id", coalesce("next", "component_id").alias("component_id")
        )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes`` - 1 of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest id."""
    ids, nodes = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    roots = ids[
        local_connected_components(len(ids), nodes[: len(src)], nodes[len(src) :])
    ]
    return pa.record_batch(
        {"doc_id": ids[roots != ids], "component_id": roots[roots != ids]}
    )


def _batch_to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    return build_star_edges(*(column.to_numpy() for column in edges.columns))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, 1, component_id, 0) AS (node, leaves)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("leaves").alias("leaves"), count("*").alias("n")
    )
    return degrees.filter("leaves = 1 AND n > 1").count() == 0
