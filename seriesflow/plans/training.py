"""Jobs that train, tune and compare regressors. The latest rows are always held out as the test set.

Each job returns an empty DataFrame if there are too few training rows. Jobs that read observations
also accept the output of `training_matrix` as `data_dir`, in which case they reuse its features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.literals import empty_table
from seriesflow.models import metrics, tuning
from seriesflow.models.encoding import Examples, FeatureSpace
from seriesflow.models.forest import (
    TUNED_SETTING,
    UNTUNED_SETTING,
    Forest,
    Setting,
    fit_forests,
)
from seriesflow.models.importance import permutation_importance
from seriesflow.models.least_squares import LeastSquares, fit_lag_regressions
from seriesflow.models.tuning import PARAM_GRID, Search
from seriesflow.operators import loading, profile, windows
from seriesflow.operators.csv_lines import LINE_ID, LINES
from seriesflow.operators.features import INDICATOR_COLUMNS, NUMERIC_FEATURES
from seriesflow.operators.joins import union_by_name
from seriesflow.operators.ordering import OBSERVATIONS, RECORDS
from seriesflow.schemas import LABELS
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_deliveries, read_table

# Display names used in the model comparison.
LINEAR_MODEL_NAME = "Linear Regression"
INITIAL_FOREST_NAME = "Random Forest (Initial)"
OPTIMIZED_FOREST_NAME = "Random Forest (Optimized)"

FORECAST_FOREST_PARAMS = Setting(max_depth=10, trees=25)
FORECAST_FEATURES = (
    *windows.LAG_COLUMNS,
    *(f"prior_{name}" for name in windows.MOVING_AVG_COLUMNS),
    "hour_of_day",
    "day_of_week",
)


def linear_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    solver: str | None = None,
) -> DataFrame:
    """Fit the least squares baseline, score all complete rows, and write the coefficients and test metrics."""
    examples = _load_examples(spark, data_dir)
    if not examples.train_rows:
        return empty_table(
            spark, "obs_id bigint, split string, actual int, predicted double"
        )
    store = Store(spark, output)
    model = LeastSquares.fit(examples.train, examples.features, solver)
    scored_df = model.score(examples.rows).selectExpr(
        "obs_id", "split", "label AS actual", "predicted"
    )
    store.replace(scores=scored_df, coefficients=model.terms("linear_regression"))
    store.publish(
        "test_errors",
        metrics.compute_error_metrics(store.read("scores").filter("split = 'test'")),
    )
    return store.read("scores")


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    setting: Setting = UNTUNED_SETTING,
) -> DataFrame:
    """Fit the untuned random forest, write its test metrics and return actual-vs-predicted chart data."""
    examples = _load_examples(spark, data_dir)
    if not examples.train_rows:
        chart = "ideal_min int, ideal_max int, depth_limit int"
        return empty_table(
            spark, f"obs_id bigint, actual int, predicted double, {chart}"
        )
    store = Store(spark, output)
    forest = Forest.fit(examples.train, examples.features, setting)
    scored_df = forest.score(examples.test).selectExpr(
        "obs_id", "label AS actual", "predicted"
    )
    store.replace(scores=scored_df)
    store.publish("test_errors", metrics.compute_error_metrics(store.read("scores")))
    chart = metrics.with_ideal_line(store.read("scores"))
    return chart.withColumn("depth_limit", F.lit(setting.max_depth))


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[Setting] = PARAM_GRID,
) -> DataFrame:
    """Cross-validate `grid` on contiguous folds, refit and save the best forest, and return the CV scores."""
    examples = _load_examples(spark, data_dir)
    if examples.train_rows < tuning.MIN_ROWS:
        return empty_table(spark, tuning.SCORES_SCHEMA)
    store = Store(spark, output)
    search = Search.run(examples.train, examples.features, grid)
    Forest.fit(examples.train, examples.features, search.best).save(store)
    return store.publish("search", search.table(spark))


def model_reload_batch_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    setting: Setting = TUNED_SETTING,
) -> DataFrame:
    """Fit, save and reload a random forest, then score all complete rows with the original and reloaded models."""
    examples = _load_examples(spark, data_dir)
    if not examples.train_rows:
        score_fields = "predicted_before double, predicted double, feature_count int"
        return empty_table(
            spark, f"obs_id bigint, split string, actual int, {score_fields}"
        )
    store = Store(spark, output)
    fitted = Forest.fit(examples.train, examples.features, setting)
    fitted.save(store)
    store.commit()
    reloaded = Forest.load(Store(spark, store.location))
    inputs_df = fitted.features.with_inputs(examples.rows).withColumnRenamed(
        "inputs", "inputs_before"
    )
    inputs_df = fitted.score_inputs(
        reloaded.features.with_inputs(inputs_df), "predicted_before", "inputs_before"
    )
    scored_df = reloaded.score_inputs(inputs_df, "predicted").selectExpr(
        "obs_id", "split", "label AS actual", "predicted_before", "predicted"
    )
    return store.publish(
        "scores", scored_df.withColumn("feature_count", F.lit(reloaded.features.size))
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, setting: Setting = TUNED_SETTING
) -> DataFrame:
    """Rank the random forest's features by permutation importance on the test set."""
    examples = _load_examples(spark, data_dir)
    if not examples.train_rows:
        metric_fields = "base_rmse double, shuffled_rmse double, importance double"
        return empty_table(
            spark, f"feature string, test_rows bigint, {metric_fields}, position int"
        )
    feature_cols = dict(
        zip((*NUMERIC_FEATURES, *LABELS), (*NUMERIC_FEATURES, *INDICATOR_COLUMNS))
    )
    return permutation_importance(
        Forest.fit(examples.train, examples.features, setting),
        examples.test,
        feature_cols,
    )


def train_compare_and_save(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial: Setting = UNTUNED_SETTING,
    grid: Sequence[Setting] = PARAM_GRID,
) -> DataFrame:
    """Ingest CSV files, then fit and compare least squares, an untuned forest and a tuned forest.

    The tuned forest is saved to `output` and reloaded from there for evaluation.
    """
    store = Store(spark, output)
    loading.ingest_files(store, read_deliveries(spark, data_dir))
    examples = Examples.from_readings(store.read("observations"), LINES)
    train_df = examples.train
    features = examples.features
    train_count, train_mean = train_df.agg(F.count("*"), F.avg("label")).first()
    if train_count < tuning.MIN_ROWS:
        count_fields = "train_rows bigint, test_rows bigint, feature_count int"
        metric_fields = "mae double, rmse double, baseline_rmse double"
        return empty_table(
            spark, f"model string, {count_fields}, {metric_fields}, saved boolean"
        )
    _require_complete_features(examples.rows.select("label", *NUMERIC_FEATURES))

    search = Search.run(train_df, features, grid)
    untuned, tuned = fit_forests(train_df, features, [initial, search.best])
    tuned.save(store)
    store.commit()
    models = {
        LINEAR_MODEL_NAME: LeastSquares.fit(train_df, features),
        INITIAL_FOREST_NAME: untuned,
        OPTIMIZED_FOREST_NAME: Forest.load(Store(spark, store.location)),
    }
    scored_dfs = [
        model.score(examples.test).withColumn("model", F.lit(name))
        for name, model in models.items()
    ]
    store.replace(
        predictions=union_by_name(*scored_dfs).selectExpr(
            "model", *LINE_ID, "label AS actual", "predicted"
        ),
        search=search.table(spark),
    )

    baseline_rmse = examples.test.agg(
        F.sqrt(F.avg(F.pow(F.col("label") - train_mean, 2)))
    ).first()[0]
    comparison_df = metrics.compute_error_metrics(
        store.read("predictions"), "model"
    ).select(
        "model",
        F.lit(train_count).cast("bigint").alias("train_rows"),
        "test_rows",
        F.lit(features.size).alias("feature_count"),
        "mae",
        "rmse",
        F.lit(baseline_rmse).alias("baseline_rmse"),
        (F.col("model") == OPTIMIZED_FOREST_NAME).alias("saved"),
    )
    return store.publish("comparison", comparison_df)


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    setting: Setting = FORECAST_FOREST_PARAMS,
) -> DataFrame:
    """Train and save a leakage-free one-hour-ahead model and return its test predictions with a naive baseline.

    The baseline repeats the previous hour's volume. Hours with a missing lag or moving average are dropped.
    """
    hourly_df = windows.build_hourly_features(
        read_table(spark, data_dir, "observations")
    )
    complete_df = materialize(hourly_df.dropna().withColumnRenamed("volume", "label"))
    features = FeatureSpace.of_columns(spark, FORECAST_FEATURES)
    examples = Examples.split(complete_df, ("hour_start", "station_id"), features)
    if not examples.train_rows:
        volume_fields = "actual double, naive double, predicted double"
        return empty_table(
            spark, f"station_id bigint, hour_start timestamp_ntz, {volume_fields}"
        )
    store = Store(spark, output)
    forest = Forest.fit(examples.train, examples.features, setting)
    forest.save(store)
    scored_df = forest.score(examples.test).selectExpr(
        "station_id", "hour_start", "label AS actual", "lag_1 AS naive", "predicted"
    )
    return store.publish("forecasts", scored_df)


def station_lag_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each station's traffic on its previous-hour and previous-day lags."""
    return fit_lag_regressions(read_table(spark, data_dir, "traffic_records"), RECORDS)


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    if "matrix" in (store := Store(spark, data_dir)):
        return Examples.split(
            store.read("matrix").drop("features"),
            OBSERVATIONS.order,
            FeatureSpace.load(store),
        )
    return Examples.from_readings(
        read_table(spark, data_dir, "observations"), OBSERVATIONS
    )


def _require_complete_features(df: DataFrame) -> None:
    missing_counts = profile.column_counts(df).filter("missing_count > 0").collect()
    if missing_counts:
        raise ValueError(
            f"features are missing: {[row.column_name for row in missing_counts]}"
        )
