"""Test the regressors for holdout accuracy, data leakage and model persistence.

The forests are small to keep the tests fast; the full-size defaults must meet the same
accuracy thresholds.
"""

import math
import threading
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.ml.regression import RandomForestRegressor

from seriesflow.jobs import discover_jobs, load_equivalent_sql
from seriesflow.models import forest, tuning
from seriesflow.models.encoding import Examples, FeatureSpace
from seriesflow.models.forest import Forest, Setting
from seriesflow.models.tuning import Search
from seriesflow.operators.features import (
    INDICATOR_COLUMNS,
    NUMERIC_FEATURES,
    Vocabulary,
)
from seriesflow.operators.ordering import OBSERVATIONS
from seriesflow.plans import scoring, training
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table
from seriesflow.streaming.model_refresh import stream_model_refresh
from tests import made_up
from tests.support import assert_same_rows, collect_rows, run_sql, stored

SMALL_FOREST_PARAMS = Setting(max_depth=7, trees=4)
TINY_FOREST_PARAMS = Setting(max_depth=3, trees=2)


@pytest.fixture(autouse=True)
def two_trees_per_grove(monkeypatch):
    monkeypatch.setattr(forest, "GROVE_TREES", 2)


def to_feature_vector(row: dict, feature_names: list[str]) -> list[float]:
    active_indicators = {row[column] for column in INDICATOR_COLUMNS}
    return [
        float(row[name] if name in NUMERIC_FEATURES else name in active_indicators)
        for name in feature_names
    ]


def rmse(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def assert_halves_baseline_rmse(
    scored: list[dict], train: list[dict], test: list[dict]
):
    labels = [row["label"] for row in train]
    mean_label = fmean(labels)
    min_label = min(labels)
    max_label = max(labels)
    assert {row["obs_id"]: row["actual"] for row in scored} == {
        r["obs_id"]: r["label"] for r in test
    }
    assert all(min_label <= row["predicted"] <= max_label for row in scored)
    model_rmse = rmse(row["actual"] - row["predicted"] for row in scored)
    assert model_rmse < 0.5 * rmse(row["label"] - mean_label for row in test)


def test_default_forest_hyperparameters():
    assert (forest.UNTUNED_SETTING, forest.TUNED_SETTING) == (
        Setting(15, 100, 42),
        Setting(10, 100, 42),
    )
    assert {(s.trees, s.max_depth) for s in tuning.PARAM_GRID} == {
        (50, 10),
        (50, 15),
        (100, 10),
        (100, 15),
    }


def test_smaller_forest_is_prefix_of_larger_forest():
    subforests = Setting(5, trees=5).groves()
    assert [subforest.trees for subforest in subforests] == [2, 2, 1]
    assert len({subforest.seed for subforest in subforests}) == 3
    assert Setting(5, trees=4).groves() == subforests[:2]


def test_unknown_labels_and_unused_features_encode_as_zero(spark):
    df = spark.createDataFrame(
        [(1.5, "holiday_b"), (2.5, "holiday_new"), (3.5, None)],
        "temp double, holiday_indicator string",
    ).selectExpr(
        "*", *(f"string(NULL) AS {column}" for column in INDICATOR_COLUMNS[1:])
    )
    vocabulary_df = spark.createDataFrame(
        [(0, "holiday_b"), (0, "holiday_a")], "column_no int, feature_name string"
    )
    feature_space = FeatureSpace.of_vocabulary(
        Vocabulary(vocabulary_df, [], 2), ["temp"]
    )
    vectors = sorted(
        list(row.features.toArray()) for row in feature_space.with_vector(df).collect()
    )
    assert vectors == [[1.5, 0, 1], [2.5, 0, 0], [3.5, 0, 0]]
    with pytest.raises(PySparkException, match="temp is missing"):
        feature_space.with_vector(df.replace(1.5, None)).collect()


def test_fit_is_independent_of_test_rows_and_input_order(spark, tmp_path):
    readings = made_up.assign_ids(
        made_up.make_hourly_readings(1, datetime(2013, 1, 1), 1000), "obs_id"
    )
    tampered = readings[:944] + [
        row | {"traffic_volume": 10**6} for row in readings[944:]
    ]
    predictions = []
    for name, observations in (("given", readings), ("tampered", tampered[::-1])):
        data_dir = made_up.write_tables(tmp_path / name, observations=observations)
        examples = Examples.from_readings(
            read_table(spark, data_dir, "observations"), OBSERVATIONS
        )
        model = Forest.fit(examples.train, examples.features, TINY_FOREST_PARAMS)
        predictions.append(collect_rows(model.score(examples.train)))
    assert len(predictions[0]) == 224
    assert_same_rows(*predictions)


def test_grid_search_breaks_ties_by_lower_depth_then_fewer_trees():
    tied_scores = dict.fromkeys(
        [Setting(15, 50), Setting(10, 100), Setting(10, 75)], [0.5]
    )
    assert Search([1], tied_scores | {Setting(10, 50): [0.4]}).best == Setting(10, 75)


def test_training_compares_three_models_and_saves_tuned_forest(
    spark, sample_dir, output
):
    grid = [Setting(1, 2), Setting(5, 2)]
    metrics = collect_rows(
        training.train_compare_and_save(
            spark, sample_dir, output, SMALL_FOREST_PARAMS, grid
        )
    )
    station_ids = run_sql(sample_dir, load_equivalent_sql("csv_ingest"))[
        "station_id"
    ].to_pylist()
    num_examples = sum(
        max(0, station_ids.count(station_id) - 720) for station_id in set(station_ids)
    )
    saved = {
        training.LINEAR_MODEL_NAME: False,
        training.INITIAL_FOREST_NAME: False,
        training.OPTIMIZED_FOREST_NAME: True,
    }
    assert {row["model"]: row["saved"] for row in metrics} == saved
    for row in metrics:
        assert (
            row["train_rows"]
            == num_examples * 4 // 5
            == num_examples - row["test_rows"]
        )
        assert 0 <= row["mae"] <= row["rmse"] < 0.5 * row["baseline_rmse"]
    assert Forest.load(Store(spark, output)).setting == grid[1]


def test_scoring_requires_model_and_documents(spark, awkward_dir, empty_dir, output):
    with pytest.raises(FileNotFoundError, match="no model"):
        scoring.score_with_saved_forest(spark, awkward_dir, model=output)
    assert (
        scoring.predict_latest(spark, awkward_dir, output, TINY_FOREST_PARAMS).count()
        == 5
    )
    with pytest.raises(ValueError, match="no documents"):
        scoring.score_with_saved_forest(spark, empty_dir, model=output)


def test_live_scoring_switches_to_retrained_forest(spark, sample_dir, output):
    log = collect_rows(
        stream_model_refresh(spark, sample_dir, output, setting=TINY_FOREST_PARAMS)
    )
    assert {(row["batch"], row["model_version"]) for row in log} == {(0, 1), (1, 2)}
    batch_predictions = collect_rows(
        scoring.predict_latest(spark, sample_dir, setting=TINY_FOREST_PARAMS)
    )
    retrained_predictions = [row for row in log if row["model_version"] == 2]
    assert_same_rows(
        retrained_predictions,
        [row | {"batch": 1, "model_version": 2} for row in batch_predictions],
    )

    assert_same_rows(
        collect_rows(
            stream_model_refresh(spark, sample_dir, output, setting=TINY_FOREST_PARAMS)
        ),
        log,
    )
    trained_on = Store(spark, f"{output}/model").notes["trained_on"]
    assert trained_on == len(stored(sample_dir, "observations"))


@pytest.mark.parametrize(
    "name",
    [
        "linear_regression",
        "random_forest",
        "forest_grid_search",
        "forest_feature_importance",
        "model_reload_batch_predict",
        "train_compare_and_save",
        "next_hour_forecast",
        "predict_latest",
    ],
)
def test_insufficient_history_returns_no_rows(spark, tmp_path, name):
    readings = made_up.make_hourly_readings(1, datetime(2013, 1, 1), 721)
    data_dir = made_up.write_tables(
        tmp_path,
        observations=made_up.assign_ids(readings, "obs_id"),
        csv_files=[
            {"file_id": 1, "station_id": 1, "content": made_up.as_csv(readings)}
        ],
    )
    assert discover_jobs()[name](spark, data_dir).count() == 0


def test_fit_is_independent_of_core_count_and_sequential_when_cores_are_saturated(
    spark, awkward_dir, monkeypatch
):
    examples = Examples.from_readings(
        read_table(spark, awkward_dir, "observations"), OBSERVATIONS
    )
    monkeypatch.setattr(forest, "PARTITION_ROWS", examples.train_rows // 3 + 1)

    def fit_and_predict(cores: int) -> list[dict]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        return collect_rows(
            Forest.fit(examples.train, examples.features, Setting(3, 4)).score(
                examples.test
            )
        )

    expected = fit_and_predict(64)
    fit_lock = threading.Lock()
    original_fit = RandomForestRegressor.fit

    def fit_exclusively(regressor, vectors):
        assert not fit_lock.locked()
        with fit_lock:
            return original_fit(regressor, vectors)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_exclusively)
    assert_same_rows(fit_and_predict(3), expected)


def test_prediction_excludes_trees_with_empty_bootstrap_samples(spark):
    df = spark.createDataFrame(
        [(1, 1, 3687), (2, 2, 4197)], "row_hash bigint, lag_1 int, label int"
    )
    model = Forest.fit(
        df, FeatureSpace.of_columns(spark, ["lag_1"]), Setting(max_depth=2, trees=16)
    )
    trees = [tree for subforest in model.groves for tree in subforest.trees]
    for row in model.features.with_vector(model.score(df)).collect():
        tree_predictions = [
            prediction for tree in trees if (prediction := tree.predict(row.features))
        ]
        assert len(tree_predictions) == model.voters < len(trees)
        assert row.predicted == pytest.approx(fmean(tree_predictions))
