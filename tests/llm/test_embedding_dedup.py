"""Test E8 lattice decoding, and near-duplicate links against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seriesflow.llm import embedding_dedup, lattice, queries
from seriesflow.llm.lattice import LatticeHash
from tests.llm.support import reference_components
from tests.support import collect_rows, stored


def units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def embeddings(spark, rows: list[tuple]):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).repartition(3)
    return df.selectExpr(
        "*", "'extra' AS node", "'extra' AS digest", "'extra' AS n_links"
    )


def bucket_collisions(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    return ((keys[..., :1] == other_keys) | (other_keys[..., :1] == keys)).any(
        axis=(-1, -2)
    )


def test_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (500, 8))
    nearest = lattice.nearest_points(points)
    assert len(lattice.NEIGHBOURS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    neighbour_sq_distances = np.square(
        points[:, None] - nearest[:, None] - lattice.NEIGHBOURS
    ).sum(axis=2)
    assert (
        np.square(points - nearest).sum(axis=1) <= neighbour_sq_distances.min(axis=1)
    ).all()


def test_hash_has_high_recall_at_threshold_and_low_false_positive_rate():
    base, unrelated = map(units, np.random.default_rng(2).normal(size=(2, 3000, 64)))
    orthogonal = units(unrelated - (unrelated * base).sum(axis=1, keepdims=True) * base)
    keys, near_keys, far_keys = map(
        LatticeHash().cells,
        (base, 0.9 * base + math.sqrt(0.19) * orthogonal, unrelated),
    )
    assert bucket_collisions(keys, near_keys).mean() >= 0.97
    assert bucket_collisions(keys, far_keys).mean() <= 0.002


@pytest.mark.parametrize(
    ("vectors", "cosine"), [(10**3, 0.7), (10**3, 0.97), (10**7, 0.9), (10**9, 0.9)]
)
def test_sized_for_maintains_recall_across_sizes_and_thresholds(vectors, cosine):
    base, unrelated = map(units, np.random.default_rng(4).normal(size=(2, 1000, 96)))
    orthogonal = units(unrelated - (unrelated * base).sum(axis=1, keepdims=True) * base)
    hasher = LatticeHash.sized_for(vectors, cosine)
    assert (
        bucket_collisions(
            *map(
                hasher.cells,
                (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal),
            )
        ).mean()
        >= 0.95
    )


def test_sized_for_uses_finer_cells_for_more_vectors():
    small, large = (
        LatticeHash.sized_for(num_vectors, 0.9) for num_vectors in (10**5, 10**9)
    )
    assert (
        small == LatticeHash()
        and large.blocks == small.blocks + 2
        and large.tables < 10 * small.tables
    )


def test_finds_pairs_with_lower_threshold_and_small_batches(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VISITS_AT_ONCE", 5_000)
    base, *noise_samples = np.random.default_rng(5).normal(size=(3, 200, 64))
    vectors = np.vstack([base + 0.6 * noise for noise in noise_samples])
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = collect_rows(
        embedding_dedup.near_duplicate_vectors(embeddings_df, min_cosine=0.7).orderBy(
            "vec_id"
        )
    )
    exact_counts = (units(vectors) @ units(vectors).T >= 0.7).sum(axis=1) - 1
    counts = np.array([row["n_links"] for row in actual])
    assert (
        counts <= exact_counts
    ).all() and counts.sum() >= 0.95 * exact_counts.sum() > 200


def test_counts_each_link_once_across_cliques_blocks_and_duplicates(spark, as_if_huge):
    rng = np.random.default_rng(3)
    centre_a, centre_b = rng.normal(size=(2, 32))
    clusters = [
        (centre_a, 0.03, 90),
        (centre_a, 0.3, 60),
        (centre_b, 0.33, 40),
        (centre_b, 0, 20),
        (0, 1, 60),
    ]
    vectors = rng.permutation(
        np.vstack(
            [mean + std * rng.normal(size=(count, 32)) for mean, std, count in clusters]
        )
    )
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = collect_rows(
        embedding_dedup.near_duplicate_vectors(embeddings_df, block_vectors=16).orderBy(
            "vec_id"
        )
    )

    is_similar = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    keys = LatticeHash().cells(units(vectors))
    is_linked = is_similar & bucket_collisions(keys[:, None], keys[None])
    counts = np.array([row["n_links"] for row in actual])
    assert (is_linked.sum(axis=1) <= counts).all() and (
        counts <= is_similar.sum(axis=1)
    ).all()
    assert counts.sum() >= 0.99 * is_similar.sum()
    groups = reference_components(range(len(vectors)), np.argwhere(is_linked).tolist())
    expected = [(min(group), min(group) == vec_id) for vec_id, group in groups.items()]
    assert [(row["component_id"], row["kept"]) for row in actual] == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e200, 4.1e200]),
        (None, [3e-200, 4e-200]),
        (3, [3.0, 4.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        *valid_rows,
        (None, [-3.0, -4.0]),
        (2, [4.0, -3.0]),
    ]
    actual = collect_rows(
        embedding_dedup.near_duplicate_vectors(embeddings(spark, rows))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(10, 22), 3, None, 2)]
    linked = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        singletons + linked
    )


def test_empty_table(spark):
    assert (
        collect_rows(embedding_dedup.near_duplicate_vectors(embeddings(spark, [])))
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    input_rows = stored(sample_dir, "embeddings")
    vectors = units(np.array([row["embedding"] for row in input_rows]))
    exact_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = (
        queries.embedding_near_dedup(spark, sample_dir)
        .select("vec_id", "n_links")
        .collect()
    )
    assert sorted(actual) == sorted(
        zip((row["vec_id"] for row in input_rows), exact_counts.tolist())
    )
