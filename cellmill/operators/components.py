"""Connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.joins import lookup_join
from cellmill.workspace import checkpoint, store

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a materialised edge list ``(a, b)`` with its ``component``, a representative node.

    While the graph is large, each node is contracted into its lowest-hash neighbour, which shrinks the graph
    by a constant factor per pass regardless of its shape (randomised contraction; Bögeholz, Brand and
    Todor 2020). Once at most ``max_edges_per_task`` edges remain, a single task finishes with union-find.
    """
    node_mappings = []
    while edges.count() > max_edges_per_task:
        node_mapping = checkpoint(_moves(edges, seed=len(node_mappings)))
        node_mappings.append(node_mapping)
        edges = store(_contract_edges(edges, node_mapping))

    schema = edges.toDF("node", "component").schema
    labels = edges.coalesce(1).mapInArrow(_union_find, schema)
    for node_mapping in reversed(node_mappings):
        joined = lookup_join(
            node_mapping, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(endpoint_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint_col).alias("lot"),
            F.col(endpoint_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_sort_key("a"), hash_sort_key("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("target"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint_col in ("a", "b"):
        joined = lookup_join(
            edges,
            node_mapping.withColumnRenamed("node", endpoint_col),
            [endpoint_col],
            "inner",
        )
        edges = checkpoint(
            joined.drop(endpoint_col).withColumnRenamed("target", endpoint_col)
        )
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            root_a, root_b = find_root(a), find_root(b)
            parents[root_a] = root_b
    if parents:
        roots = [find_root(node) for node in parents]
        yield pa.record_batch(
            {
                "node": pa.array(list(parents), node_type),
                "component": pa.array(roots, node_type),
            }
        )
