"""Near-duplicate embedding detection using E8 lattice LSH with cosine similarity verification.

Pairs are never emitted. Each pair is counted only in the first cell where it collides, so a task only needs to
return a link count per vector and a spanning set of links. Skew from large groups is handled in three ways:

* Identical vectors are deduplicated into a single node before the search.
* Vectors within half the threshold angle of a hot cell's centroid form a *clique*. By the triangle
  inequality they are all linked, so they are counted directly and compared only with vectors outside it.
* Cells that are still too large are split into blocks, and each block pair is compared in a separate task.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.arrays import list_lengths, lengths_to_offsets
from seriesflow.llm.components import SpanningLinks, with_component_minimum
from seriesflow.llm.lattice import LatticeHash, is_first_collision
from seriesflow.llm.tasks import batch_column, map_batches
from seriesflow.operators.joins import join_dimension, salted_join
from seriesflow.sources.scratch import materialize

BLOCK_VECTORS = 256
MAX_CLIQUES = 1024
NO_CLIQUE = 0
VISITS_AT_ONCE = 1_000_000


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    hashing: LatticeHash | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` for each `embedding`.

    LSH candidate pairs are linked if their double-precision cosine similarity is at least `min_cosine`.
    `n_links` counts the other directly linked rows. `component_id` is the smallest id in the connected
    component, and rows with that id are kept. If `hashing` is omitted, it is sized for the threshold and the
    number of distinct vectors, with the same recall at every size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Only
    vectors of the same dimension can be linked. Duplicate rows link to each other and each produce an output
    row. A component with only null ids gets a null id. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    hashed_df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    deduplicated_df = (
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    indexed_df = materialize(
        deduplicated_df.withColumn("node", F.monotonically_increasing_id())
    )
    hashing = hashing or LatticeHash.sized_for(indexed_df.count(), min_cosine)
    nodes = _with_cliques(indexed_df, min_cosine, hashing, block_vectors)

    compare = partial(_compare_block_pairs, min_cosine=min_cosine, hashing=hashing)
    block_links = map_batches(
        _build_block_pairs(nodes, hashing, block_vectors),
        compare,
        "node bigint, other bigint, n bigint",
    )
    links = materialize(block_links.unionByName(_clique_links(nodes)))
    link_counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    components = with_component_minimum(
        nodes.select("node", "digest", "first_id", "copies"), links, "first_id"
    )
    n_links = (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked_df = (
        components.join(link_counts, "node", "left")
        .select("digest", "first_id", n_links)
        .filter("n_links > 0")
    )

    component_id = F.coalesce("first_id", "vec_id")
    return join_dimension(
        hashed_df.drop("embedding"), materialize(linked_df), ["digest"], ["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of L2-normalized vectors for each distinct dimension."""
    dims = list_lengths(vectors)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _explode_probe_cells(nodes: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return one row per `node` and probed `cell`, with its `clique` and an `own` flag for its home cell."""

    def explode_batch(batch: pa.RecordBatch) -> dict:
        keys = np.empty((batch.num_rows, hashing.tables, 1 + hashing.probes), np.int64)
        for rows, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            keys[rows] = hashing.cells(unit_vectors)
        row_idx, _, probe_idx = np.indices(keys.shape).reshape(3, -1)
        passthrough = {name: batch[name].take(row_idx) for name in ("node", "clique")}
        return {"cell": keys.ravel(), **passthrough, "own": probe_idx == 0}

    schema = "cell bigint, node bigint, clique bigint, own boolean"
    max_rows = math.ceil(VISITS_AT_ONCE / (hashing.tables * (1 + hashing.probes)))
    return map_batches(
        nodes.select("node", "clique", "embedding"), explode_batch, schema, max_rows
    )


def _with_cliques(
    nodes: DataFrame, min_cosine: float, hashing: LatticeHash, block_vectors: int
) -> DataFrame:
    """Add each node's `clique`. Only the centroids (at most `MAX_CLIQUES`) are collected to the driver."""
    nodes = nodes.withColumn("clique", F.lit(NO_CLIQUE).cast("bigint"))
    home_cells = _explode_probe_cells(nodes, replace(hashing, tables=1, probes=0))
    cell_sizes = (
        home_cells.groupBy("cell").count().filter(F.col("count") > block_vectors // 4)
    )
    hot_cells = materialize(
        cell_sizes.orderBy(F.desc("count"), "cell").limit(MAX_CLIQUES)
    )
    if hot_cells.isEmpty():
        return nodes

    members = home_cells.join(F.broadcast(hot_cells), "cell").join(nodes, "node")
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding")).alias(
        "largest"
    )
    exploded_df = members.select("cell", "count", "embedding", max_abs).select(
        "*", F.posexplode("embedding")
    )
    means = exploded_df.groupBy("cell", "count", "pos").agg(
        F.round(F.avg(F.expr("col / largest")), 6).alias("mean")
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "centre"
    )
    centroids_df = (
        means.groupBy("cell", "count")
        .agg(centroid)
        .filter(F.exists("centre", lambda value: value != 0))
    )
    centroid_table = centroids_df.toArrow().sort_by(
        [("count", "descending"), ("cell", "ascending")]
    )

    min_centroid_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    centroids_by_dim = {
        matrix.shape[1]: (rows + 1, matrix)
        for rows, matrix in _unit_vectors_by_dimension(
            centroid_table["centre"].combine_chunks()
        )
    }

    def assign_cliques(vectors: pa.Array) -> np.ndarray:
        assignments = np.full(len(vectors), NO_CLIQUE)
        for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            if unit_vectors.shape[1] in centroids_by_dim:
                clique_ids, centroids = centroids_by_dim[unit_vectors.shape[1]]
                is_near = unit_vectors @ centroids.T >= min_centroid_cosine
                assignments[rows] = np.where(
                    is_near.any(axis=1), clique_ids[is_near.argmax(axis=1)], NO_CLIQUE
                )
        return assignments

    clique = batch_column(
        nodes.sparkSession, lambda: assign_cliques, F.col("embedding"), "bigint"
    )
    return materialize(nodes.withColumn("clique", clique))


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(F.col("clique") != NO_CLIQUE)
    totals = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    return members.join(F.broadcast(totals), "clique").selectExpr(
        "node", "other", "rows - copies AS n"
    )


def _build_block_pairs(
    nodes: DataFrame, hashing: LatticeHash, block_vectors: int
) -> DataFrame:
    """Return one row per pair of blocks to compare within a `cell`, with their `members`.

    The first `split` members belong to the first block; `split` is 0 when a block is compared with itself.
    Embeddings are only joined in here, after the many single-node cells have been filtered out.
    """
    probes_df = _explode_probe_cells(nodes, hashing)
    group_sizes = probes_df.groupBy("cell", "clique").agg(
        F.count("*").alias("size"), F.max("own").alias("owned")
    )
    part = F.struct("clique", F.ceil(F.col("size") / block_vectors).alias("blocks"))
    cells = (
        group_sizes.repartition("cell")
        .groupBy("cell")
        .agg(
            F.collect_list(part).alias("parts"),
            F.sum("size").alias("size"),
            F.max("owned").alias("owned"),
        )
    )
    needs_comparison = (F.size("parts") > 1) | (
        F.col("parts")[0]["clique"] == NO_CLIQUE
    )
    candidate_cells = materialize(
        cells.filter(F.col("owned") & (F.col("size") > 1) & needs_comparison).select(
            "cell", "parts"
        )
    )

    def get_block_ids(part: Column) -> Column:
        first_block = F.shiftleft(part["clique"], 32)
        return F.sequence(first_block, first_block + part["blocks"] - 1)

    clique = F.col("clique")
    own_part = F.filter("parts", lambda part: part["clique"] == clique)[0]
    block_id = F.shiftleft(clique, 32) + F.pmod(F.xxhash64("node"), own_part["blocks"])
    target_parts = F.filter(
        "parts", lambda part: (part["clique"] != clique) | (clique == NO_CLIQUE)
    )
    assignments = join_dimension(
        probes_df, candidate_cells, ["cell"], ["node"], "inner"
    ).select(
        "cell",
        "node",
        block_id.alias("block"),
        F.explode(F.flatten(F.transform(target_parts, get_block_ids))).alias("facing"),
    )
    members_df = salted_join(
        assignments,
        nodes.select("node", "copies", "embedding"),
        ["node"],
        ["facing"],
        "inner",
    )
    member = F.struct("block", "node", "copies", "embedding")
    block_pairs = members_df.groupBy(
        "cell", F.least("block", "facing"), F.greatest("block", "facing")
    ).agg(
        F.count_if(F.col("block") < F.col("facing")).alias("split"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )
    return block_pairs.filter(F.size("members") > 1).select("cell", "split", "members")


def _compare_block_pairs(
    batch: pa.RecordBatch, min_cosine: float, hashing: LatticeHash
) -> dict:
    """Return each linked `node` in these block pairs, an `other` node in its component, and its link count `n`."""
    members = batch["members"].flatten()
    sizes = list_lengths(batch["members"])
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    block_pair_ids = np.repeat(np.arange(batch.num_rows), sizes)
    splits = batch["split"].to_numpy()
    spanning_links = SpanningLinks()
    link_counts = np.zeros(len(nodes), np.int64)

    for rows, unit_vectors in _unit_vectors_by_dimension(members.field("embedding")):
        block_pairs, lengths = np.unique(block_pair_ids[rows], return_counts=True)
        offsets = lengths_to_offsets(lengths).tolist()
        pairs = [np.empty((2, 0), np.int64)]
        for start, stop, split in zip(
            offsets, offsets[1:], splits[block_pairs].tolist()
        ):
            cosines = (
                unit_vectors[start : start + split if split else stop]
                @ unit_vectors[start + split : stop].T
            )
            left, right = np.nonzero(cosines >= min_cosine)
            if (is_distinct := left < right + split).any():
                pairs.append(start + np.stack([left, right + split])[:, is_distinct])

        matched_indices, endpoints = np.unique(
            np.concatenate(pairs, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        left, right = rows[matched_indices[endpoints]]
        is_first = is_first_collision(
            batch["cell"].to_numpy()[block_pair_ids[left]],
            hashing.cells(unit_vectors[matched_indices]),
            *endpoints,
        )
        left, right = left[is_first], right[is_first]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        spanning_links.add(nodes[left], nodes[right])

    stars = spanning_links.stars()
    linked_indices = np.flatnonzero(link_counts)
    totals = np.zeros(len(stars["node"]), np.int64)
    np.add.at(
        totals,
        np.searchsorted(stars["node"], nodes[linked_indices]),
        link_counts[linked_indices],
    )
    return {**stars, "n": totals}
