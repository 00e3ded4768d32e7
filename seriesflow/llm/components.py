"""Connected components of an edge list, using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.tasks import map_batches
from seriesflow.operators.joins import salted_join
from seriesflow.sources.scratch import materialize

LINK_COLUMNS = "node bigint, other bigint"
LINKS_PER_TASK = 200_000


class SpanningLinks:
    """Accumulates edges within a task, periodically compacting them to a spanning forest."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._unreduced = 0

    def add(self, src_nodes: np.ndarray, dst_nodes: np.ndarray) -> "SpanningLinks":
        """Add an edge between each `src_nodes[i]` and `dst_nodes[i]`."""
        self._links.append(np.stack([src_nodes, dst_nodes]))
        self._unreduced += len(src_nodes)
        if self._unreduced > max(LINKS_PER_TASK, self._links[0].shape[1]):
            self._links, self._unreduced = [np.stack(list(self.stars().values()))], 0
        return self

    def stars(self) -> dict[str, np.ndarray]:
        """Return every `node` in ascending order, with the smallest node in its component as `other`."""
        nodes, endpoints = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return {"node": nodes, "other": nodes[parent]}


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` that has an edge to another node with a `component`, the id of one of its members.

    Each iteration labels every node with its minimum-hash neighbour, itself included, and merges nodes that
    share a label. This shrinks a graph of any shape by a constant factor, using map-side aggregation and salted
    joins. Once at most `links_per_task` edges remain, a single task solves the rest. Every iteration is
    materialized to shared storage, so losing an executor only requires recomputing the current iteration.
    """
    label_history = []
    while (edges := materialize(_to_undirected_links(edges))).count() > links_per_task:
        labels = materialize(_find_min_hash_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        for _ in range(2):
            edges = salted_join(edges, labels, ["node"], ["other"]).selectExpr(
                "other AS node", "name AS other"
            )
        edges = map_batches(
            edges,
            lambda batch: _build_star_links(batch["node"], batch["other"]),
            LINK_COLUMNS,
        )

    remaining = edges.agg(F.collect_list(F.struct("node", "other")).alias("links"))
    roots = map_batches(
        remaining,
        lambda batch: _build_star_links(*batch["links"].flatten().flatten()),
        LINK_COLUMNS,
    )
    components = roots.withColumnRenamed("other", "component")
    for labels in reversed(label_history):
        joined = salted_join(
            labels, components.withColumnRenamed("node", "name"), ["name"], ["node"]
        )
        components = materialize(
            joined.select("node", F.coalesce("component", "name").alias("component"))
        )
    return components


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace `column` with its minimum per component and add a `linked` flag. Expects one row per `node`."""
    members = materialize(
        nodes.select("node", column).join(connected_components(edges), "node")
    )
    component_minima = members.groupBy("component").agg(F.min(column).alias("minimum"))
    node_minima = salted_join(
        members.drop(column), component_minima, ["component"], ["node"]
    )
    output_columns = {
        column: F.coalesce("minimum", column),
        "linked": F.isnotnull("component"),
    }
    return (
        nodes.join(node_minima, "node", "left")
        .withColumns(output_columns)
        .drop("component", "minimum")
    )


def _to_undirected_links(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("node != other")
    return non_loop_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric = edges.union(edges.select("other", "node"))
    candidates = symmetric.groupBy("node").agg(
        F.min_by("other", F.xxhash64("other", F.lit(seed))).alias("other")
    )
    has_min_hash = F.xxhash64("node", F.lit(seed)) < F.xxhash64("other", F.lit(seed))
    return candidates.select(
        "node",
        F.when(has_min_hash, F.col("node")).otherwise(F.col("other")).alias("name"),
    )


def _build_star_links(
    src_nodes: pa.Array, dst_nodes: pa.Array
) -> dict[str, np.ndarray]:
    return SpanningLinks().add(src_nodes.to_numpy(), dst_nodes.to_numpy()).stars()
