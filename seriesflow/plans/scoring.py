"""Batch scoring and forecasting with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.literals import empty_table
from seriesflow.models import metrics, serving
from seriesflow.models.forest import TUNED_SETTING, Forest, Setting
from seriesflow.models.linear_terms import FORECAST_HOURS, LinearModels
from seriesflow.operators import features, reports, splits
from seriesflow.operators.features import SERVING_HISTORY, Vocabulary
from seriesflow.operators.joins import is_broadcastable
from seriesflow.operators.ordering import OBSERVATIONS
from seriesflow.schemas import VOLUME
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table


def score_with_saved_forest(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str | None = None,
    history: int = SERVING_HISTORY,
) -> DataFrame:
    """Score each station's latest document with the random forest saved at `model` and write the predictions.

    Raises an error if the model is missing or there are no documents.
    """
    forest = Forest.load(Store(spark, model))
    docs_df = read_table(spark, data_dir, "traffic_docs")
    if docs_df.isEmpty():
        raise ValueError(
            f"there are no documents to score in {data_dir}; load some first"
        )
    predictions_df = serving.score_latest(forest, docs_df, history)
    return Store(spark, output).publish("predictions", predictions_df)


def predict_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    setting: Setting = TUNED_SETTING,
) -> DataFrame:
    """Train and save a random forest on the observations, then score each station's latest document."""
    store = Store(spark, output)
    obs_df = read_table(spark, data_dir, "observations")
    if not serving.train_and_save(store, obs_df, OBSERVATIONS, setting):
        return empty_table(spark, serving.PREDICTIONS_SCHEMA)
    store.commit()
    return score_with_saved_forest(
        spark, data_dir, model=store.location, output=store.location
    )


def align_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each station's latest features with each linear model's terms, filling missing features with 0."""
    latest_df = features.build_latest_serving_features(
        read_table(spark, data_dir, "traffic_docs")
    )
    aligned_df = _load_linear_models(spark, data_dir).align(latest_df)
    return aligned_df.selectExpr(
        "station_id", "model_name", "term_no AS position", "feature_name", "value"
    )


def saved_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the full document history with every linear model and write the scores."""
    features_df = features.build_serving_features(
        read_table(spark, data_dir, "traffic_docs"), history=None
    )
    scored_df = (
        _load_linear_models(spark, data_dir)
        .score(features_df)
        .withColumnRenamed(VOLUME, "actual")
    )
    predictions_df = scored_df.select(
        "doc_id", "model_name", "station_id", "date_time", "actual", "predicted"
    )
    return Store(spark, output).publish(
        "scores", metrics.with_abs_error(predictions_df)
    )


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear models by RMSE on the test split, the latest 20% of complete observations."""
    obs_df = read_table(spark, data_dir, "observations")
    models = _load_linear_models(spark, data_dir)
    features_df = materialize(
        features.build_training_features(
            Vocabulary.of(obs_df).encode(obs_df), OBSERVATIONS
        )
    )
    test_df = splits.with_split(features_df, OBSERVATIONS.order).filter(
        "split = 'test'"
    )
    metrics_df = metrics.compute_error_metrics(
        models.score(test_df).withColumnRenamed("label", "actual"), "model_name"
    )
    return reports.rank_groups(
        metrics_df, -F.col("rmse"), ["model_name"], few=is_broadcastable(models.terms)
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Forecast every station `hours` ahead with each linear model, using predictions as inputs to later steps."""
    docs_df = read_table(spark, data_dir, "traffic_docs")
    return _load_linear_models(spark, data_dir).forecast(docs_df, hours)


def _load_linear_models(spark: SparkSession, data_dir: str) -> LinearModels:
    return LinearModels(read_table(spark, data_dir, "model_terms"))
