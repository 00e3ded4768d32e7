"""Tests that distributed level-wise tree training matches an exhaustive recursive search over all features."""

import threading
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from seriesflow.models import cells, forest, growing, trees
from seriesflow.models.encoding import FeatureSpace
from seriesflow.models.forest import Forest, Setting
from seriesflow.operators.features import INDICATOR_COLUMNS, Vocabulary
from seriesflow.operators.splits import NUM_FOLDS
from seriesflow.plans import training
from tests import made_up


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600).selectExpr(
        "id AS row_hash",
        "pmod(hash(id, 1), 500) AS lag_1",
        "pmod(hash(id, 2), 7) / 2 AS temp",
        "'holiday_' || (id % 5) AS holiday_indicator",
        *(f"string(NULL) AS {column}" for column in INDICATOR_COLUMNS[1:]),
        "int(lag_1 + 60 * temp + if(id % 5 = 2, 300, 0) + pmod(hash(id, 3), 90)) AS label",
    )


def make_feature_space(spark, num_indicators: int) -> FeatureSpace:
    vocab_df = spark.range(1, num_indicators + 1).selectExpr(
        "0 AS column_no", "'holiday_' || id AS feature_name"
    )
    return FeatureSpace.of_vocabulary(
        Vocabulary(vocab_df, [], num_indicators), ["lag_1", "temp"]
    )


def fit_reference_tree(
    right_masks: np.ndarray, labels: np.ndarray, depth: int
) -> np.ndarray:
    """Return the fitted values of a greedy tree, given the right-child row mask of every candidate split."""
    fitted = np.full(len(labels), labels.mean())
    candidates = [m for m in right_masks if 0 < m.sum() < len(m)]
    if depth and candidates:
        best_split = min(
            candidates,
            key=lambda m: sum(labels[child].var() * child.sum() for child in (m, ~m)),
        )
        for child in (best_split, ~best_split):
            fitted[child] = fit_reference_tree(
                right_masks[:, child], labels[child], depth - 1
            )
    return fitted


@pytest.mark.parametrize("indicators", [4, 700])
def test_splits_on_compact_inputs_match_exhaustive_search(spark, rows, indicators):
    space = make_feature_space(spark, indicators)
    model = Forest.fit(rows, space, Setting(max_depth=4, trees=2))
    scored = (
        space.with_vector(model.score(rows))
        .withColumn("draw", F.xxhash64("row_hash"))
        .collect()
    )
    vectors = np.array([row.features.toArray() for row in scored])
    labels, row_hashes = (
        np.array([row[name] for row in scored]) for name in ("label", "draw")
    )
    thresholds = [*model.binning.cuts, *[[0.5]] * indicators]
    right_masks = np.array(
        [
            column > edge
            for column, edges in zip(vectors.T, thresholds)
            for edge in edges
        ]
    )
    tree_predictions = np.array(
        [list(map(tree.predict, vectors)) for tree in model.groves[0].trees]
    )
    for seed, predictions in enumerate(tree_predictions, model.setting.seed):
        sample = np.repeat(
            np.arange(len(labels)), growing.bootstrap_counts(row_hashes, seed)
        )
        assert predictions[sample] == pytest.approx(
            fit_reference_tree(right_masks[:, sample], labels[sample], 4)
        )
    assert [row.predicted for row in scored] == pytest.approx(
        tree_predictions.mean(axis=0)
    )
    assert len(space.with_inputs(rows).first().inputs) == 2 + len(INDICATOR_COLUMNS)


def test_bootstrap_counts_are_uncorrelated_with_unit_mean_and_variance():
    row_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    counts = np.array(
        [growing.bootstrap_counts(row_hashes, seed) for seed in range(42, 50)]
    )
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(counts) == pytest.approx(np.eye(8), abs=0.02)


def test_dense_and_sort_based_aggregation_match():
    cell_ids = np.array([7, 2, 7, 0])
    stats = np.array([1 + 5j, 2 - 3j, 3 + 1j, 1])
    for limit in (8, 2**40):
        assert [list(arr) for arr in growing._sum_by_cell(cell_ids, stats, limit)] == [
            [0, 2, 7],
            [1, 2 - 3j, 4 + 6j],
        ]


def test_tree_batches_train_sequentially_when_cores_are_saturated(
    spark, rows, monkeypatch
):
    lock = threading.Lock()
    grow = growing.BinnedRows.grow

    def grow_with_concurrency_check(*args):
        assert not lock.locked()
        with lock:
            return grow(*args)

    monkeypatch.setattr(growing.BinnedRows, "grow", grow_with_concurrency_check)
    monkeypatch.setattr(SparkContext, "defaultParallelism", forest.MIN_PARTITIONS)
    assert (
        Forest.fit(
            rows, FeatureSpace.of_columns(spark, ["lag_1"]), Setting(1, 50)
        ).voters
        == 50
    )


def test_param_grid_reuses_deepest_trees_and_matches_separate_fit(
    spark, rows, monkeypatch
):
    space = FeatureSpace.of_columns(spark, ["lag_1", "temp"])
    depths = []
    grow = growing.BinnedRows.grow
    reference_model = Forest.fit(rows, space, Setting(2, 3))
    monkeypatch.setattr(
        growing.BinnedRows, "grow", lambda *args: depths.append(args[-1]) or grow(*args)
    )
    shallow_model, _ = forest.fit_forests(rows, space, [Setting(2, 3), Setting(3, 3)])
    assert (
        depths == [3]
        and shallow_model.groves[0].table() == reference_model.groves[0].table()
    )


def test_pipeline_trains_untuned_and_tuned_forests_in_one_pass(
    spark, tmp_path, monkeypatch
):
    content = made_up.as_csv(made_up.make_hourly_readings(1, datetime(2013, 1, 1), 760))
    data_dir = made_up.write_tables(
        tmp_path, csv_files=[{"file_id": 1, "station_id": 1, "content": content}]
    )
    depths, grow = [], growing.BinnedRows.grow
    monkeypatch.setattr(
        growing.BinnedRows, "grow", lambda *args: depths.append(args[-1]) or grow(*args)
    )
    comparison_df = training.train_compare_and_save(
        spark, data_dir, initial=Setting(2, 2), grid=[Setting(1, 2)]
    )
    assert comparison_df.count() == 3 and depths == [1] * NUM_FOLDS + [2]


def test_small_nodes_skip_per_level_jobs_and_match_distributed_splits(
    spark, rows, monkeypatch
):
    space = make_feature_space(spark, 4)
    levels = []
    split = growing.BinnedRows._split_large
    monkeypatch.setattr(
        growing.BinnedRows,
        "_split_large",
        lambda *args: levels.append(args[-1]) or split(*args),
    )
    task_local_result = Forest.fit(rows, space, Setting(5, 6)).groves[0].table()
    assert len(levels) == 1

    monkeypatch.setattr(growing, "SUBTREE_ROWS", 100)
    monkeypatch.setattr(growing, "WAVE_ROWS", 1000)
    monkeypatch.setattr(growing, "GROUP_NODES", 8)
    assert Forest.fit(rows, space, Setting(5, 6)).groves[0].table() == task_local_result
    assert len(levels) > 3


@pytest.fixture
def coded() -> tuple[cells.Cells, np.ndarray]:
    rng = np.random.default_rng(0)
    codes = rng.integers(0, [32, 32, 3, 40], (3001, 4)).astype(np.uint8)
    labels = (
        codes[:, :3] @ [50.0, 20.0, 300.0]
        + 400 * (codes[:, 3] == 7)
        + rng.integers(0, 90, len(codes))
    )
    return cells.Cells(codes, trees.Binning([list(range(31))] * 3, 40)), labels


def fit_single_tree(binned: cells.Cells, labels: np.ndarray, depth: int) -> trees.Tree:
    tree = trees.Tree.root(binned.binning)
    row_indices = np.arange(len(labels))
    for splits in binned.subtrees(
        row_indices, 1 + 1j * labels, np.zeros_like(row_indices), depth
    ):
        tree = tree.split(splits)
    return tree


def test_bitmask_predictions_match_tree_traversal(coded, monkeypatch):
    binned, labels = coded
    ensemble = [
        trees.Tree.root(binned.binning),
        *(fit_single_tree(binned, labels, depth) for depth in (1, 8, 14)),
    ]
    expected = sum(
        tree.value[tree.walk(binned.codes, np.zeros(len(labels), int), tree.depth)]
        for tree in ensemble
    )
    monkeypatch.setattr(trees, "WALK_ROWS", 1000)
    assert np.array_equal(
        trees.PredictionAggregator(ensemble).total(binned.codes), expected
    )


def test_binning_matches_searchsorted_without_calling_it(monkeypatch):
    values = [-np.inf, -1.0, 0.5, 0.6, 2.0, 7.0, np.inf, np.nan]
    thresholds = [[], [0.5, 2.0], [-np.inf, 2.0, np.inf, np.nan]]
    expected = [
        [*(np.searchsorted(edges, value) for edges in thresholds), 0]
        for value in values
    ]
    inputs = pa.array([[value] * len(thresholds) + [-1.0] for value in values])
    monkeypatch.setattr(np, "searchsorted", None)
    assert trees.Binning(thresholds, 4).encode(inputs).tolist() == expected


def test_batching_nodes_over_dense_cell_limit_produces_same_tree(coded, monkeypatch):
    expected = forest.Grove([fit_single_tree(*coded, 9)]).table()
    monkeypatch.setattr(cells, "DENSE_CELLS", 500)
    assert forest.Grove([fit_single_tree(*coded, 9)]).table() == expected


@pytest.mark.parametrize("step", [1, 2**-20 + 2**-2])
def test_histograms_for_many_trees_are_exact_without_per_row_accumulation(
    coded, monkeypatch, step
):
    binned = coded[0]
    labels = (coded[1] - 1500) * step
    counts = np.random.default_rng(1).integers(
        0, growing.POISSON_COUNT_TABLE.max() + 1, (len(labels), 40), np.uint8
    )
    column, code = np.divmod(binned.keys, binned.binning.code_limit)
    expected = (counts.T * (1 + 1j * labels)) @ (binned.codes[:, column] == code)
    assert np.array_equal(
        binned.resampled_totals(np.arange(len(labels)), labels, counts[:, :3]),
        expected[:3],
    )
    monkeypatch.setattr(cells.Cells, "_listing", None)
    assert np.array_equal(
        binned.resampled_totals(np.arange(len(labels)), labels, counts), expected
    )


def fit_subtrees(
    binned: cells.Cells, labels: np.ndarray, roots: list, depth: int
) -> tuple[dict, np.ndarray]:
    row_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, len(labels))
    return (
        growing._Subtrees(binned, labels, row_hashes, roots, depth).grow(),
        row_hashes,
    )


@pytest.mark.parametrize(
    ("shared_rows", "dense_cells", "listed_rows"),
    [(1, 2**20, 10**6), (2000, 2**20, 500), (300, 500, 10**6)],
)
def test_batched_subtrees_match_individual_fits(
    coded, monkeypatch, shared_rows, dense_cells, listed_rows
):
    (binned, labels), conditions = coded, ((0, 8, 24, True), (1, 20, 12, False))
    roots = [
        (seed, [(), conditions[:1], conditions, conditions[::-1]][seed % 4])
        for seed in range(48)
    ]
    monkeypatch.setattr(growing, "SHARED_ROWS", shared_rows)
    monkeypatch.setattr(growing, "LISTED_ROWS", listed_rows)
    for module in (growing, cells):
        monkeypatch.setattr(module, "DENSE_CELLS", dense_cells)
    subtrees, row_hashes = fit_subtrees(binned, labels, roots, 7)
    for root_index, row_indices in growing._route_rows(
        [path for _, path in roots], binned.codes
    ):
        seed, path = roots[root_index]
        sample = np.repeat(
            row_indices, growing.bootstrap_counts(row_hashes[row_indices], seed)
        )
        expected = binned.subtrees(
            sample, 1 + 1j * labels[sample], np.zeros_like(sample), 7 - len(path)
        )
        assert subtrees[root_index] == [splits.tobytes() for splits in expected]


def test_trees_with_identical_splits_share_histogram_aggregation(coded, monkeypatch):
    binned = coded[0]
    row_batches = []
    aggregate = cells.Cells.resampled_totals
    labels = (
        1000.0 * (binned.codes[:, 0] > 15)
        + 100 * (binned.codes[:, 1] > 15)
        + 10 * (binned.codes[:, 2] > 0)
    )
    monkeypatch.setattr(
        cells.Cells,
        "resampled_totals",
        lambda *args: row_batches.append(args[1]) or aggregate(*args),
    )
    monkeypatch.setattr(cells.Cells, "subtrees", None)
    subtrees, _ = fit_subtrees(binned, labels, [(seed, ()) for seed in range(50)], 3)
    assert [len(levels) for levels in subtrees.values()] == [3] * 50
    assert len(row_batches) == 4 and sum(map(len, row_batches)) <= 2 * len(labels)
