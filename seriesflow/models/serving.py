"""Training the production forest and scoring each station's latest document."""

from pyspark.sql import DataFrame

from seriesflow.models.encoding import Examples
from seriesflow.models.forest import TUNED_SETTING, Forest, Setting
from seriesflow.models.linear_terms import LinearModels
from seriesflow.models.metrics import with_abs_error
from seriesflow.operators.features import SERVING_HISTORY, build_latest_serving_features
from seriesflow.operators.ordering import Series
from seriesflow.schemas import VOLUME
from seriesflow.sources.store import Store

PREDICTIONS_SCHEMA = """station_id bigint, doc_id string, date_time timestamp_ntz, holiday string,
    weather_main string, weather_description string, temp_kelvin double, actual int,
    history_rows int, predicted double, abs_error double"""


def train_and_save(
    store: Store, readings: DataFrame, series: Series, setting: Setting = TUNED_SETTING
) -> int:
    """Fit a forest on the training split of `readings`, save it, and return the training row count.

    Nothing is saved if the training split is empty.
    """
    examples = Examples.from_readings(readings, series)
    if examples.train_rows:
        Forest.fit(examples.train, examples.features, setting).save(store)
    return examples.train_rows


def score_latest(
    forest: Forest, documents: DataFrame, history: int = SERVING_HISTORY
) -> DataFrame:
    """Return each station's latest document with the forest's predicted volume and absolute error."""
    scored_df = forest.score(
        build_latest_serving_features(documents, history)
    ).selectExpr(
        "station_id",
        "doc_id",
        "date_time",
        "holiday",
        "weather.main AS weather_main",
        "weather.description AS weather_description",
        "temp_kelvin",
        f"{VOLUME} AS actual",
        "history_rows",
        "predicted",
    )
    return with_abs_error(scored_df)


def score_latest_linear(models: LinearModels, documents: DataFrame) -> DataFrame:
    """Return each station's latest document with each linear model's prediction and absolute error."""
    scored_df = models.score(
        build_latest_serving_features(documents)
    ).withColumnRenamed(VOLUME, "actual")
    output_columns = (
        "station_id",
        "model_name",
        "doc_id",
        "date_time",
        "actual",
        "history_rows",
    )
    return with_abs_error(scored_df.select(*output_columns, "predicted"))
