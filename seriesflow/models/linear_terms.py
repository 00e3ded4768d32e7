"""Scoring and forecasting with linear models stored as a table of terms."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.features import (
    INDICATOR_COLUMNS,
    NUMERIC_FEATURES,
    build_latest_serving_features,
)
from seriesflow.operators.joins import join_dimensions, cross_join
from seriesflow.operators.ordering import DOCUMENTS, Series, with_position
from seriesflow.operators.reads import get_latest_rows
from seriesflow.operators.windows import (
    HISTORY_COLUMNS,
    MAX_LOOKBACK,
    LAGS,
    MOVING_AVG_WINDOWS,
)
from seriesflow.schemas import VOLUME

INTERCEPT = "intercept"
FORECAST_HOURS = 24

_NUMERIC_TERMS = (INTERCEPT, *NUMERIC_FEATURES)
_ROW_ID = ("station_id", "date_time")


@dataclass(frozen=True)
class LinearModels:
    """A set of linear models, stored as a table of `term_id`, `model_name`, `feature_name` and `weight`.

    A term evaluates to 1 for the intercept or an active indicator, to the row's value for a numeric
    feature, and to 0 otherwise. Terms are joined to the input rows and never collected to the driver.
    """

    terms: DataFrame

    def align(self, features_df: DataFrame) -> DataFrame:
        """Return one row per input row and term, adding `model_name`, `term_no`, `feature_name` and `value`."""
        indexed_df = with_position(self.terms, Series(("term_id",), ("model_name",)))
        terms_df = indexed_df.selectExpr(
            "model_name", "int(position) AS term_no", "feature_name"
        )
        feature_name = F.col("feature_name")
        value = F.when(
            feature_name.isin(INTERCEPT, *map(F.col, INDICATOR_COLUMNS)), 1.0
        )
        for feature in NUMERIC_FEATURES:
            value = value.when(feature_name == feature, F.col(feature))
        return cross_join(features_df, terms_df, _ROW_ID).withColumn(
            "value", value.otherwise(0.0)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return one row per input row and model, adding `model_name` and `predicted`."""
        predicted = F.col("_steady") + _weighted_sum(
            {name: F.col(name) for name in HISTORY_COLUMNS}
        )
        return self._for_each_model(features_df).select(
            *features_df.columns, "model_name", predicted.alias("predicted")
        )

    def forecast(self, documents: DataFrame, hours: int = FORECAST_HOURS) -> DataFrame:
        """Forecast recursively for each station and model, feeding each prediction into the next step.

        Weather and holiday features are held at the latest document's values. Only the last `MAX_LOOKBACK`
        volumes are needed, so they fit in an array column and all steps are computed within a single row.
        """
        sorted_history = F.sort_array(
            F.collect_list(F.struct(*DOCUMENTS.order, VOLUME)), asc=False
        )
        history_df = (
            get_latest_rows(documents, DOCUMENTS, MAX_LOOKBACK)
            .groupBy("station_id")
            .agg(sorted_history[VOLUME].cast("array<double>").alias("_past"))
        )
        latest_df = build_latest_serving_features(documents, history=1).join(
            history_df, "station_id"
        )

        def prepend_next_prediction(volumes_desc: Column, _: Column) -> Column:
            def moving_avg(size: int) -> Column:
                total = F.aggregate(
                    F.slice(volumes_desc, 1, size), F.lit(0.0), lambda acc, x: acc + x
                )
                return total / F.least(F.size(volumes_desc), F.lit(size))

            feature_values = {f"lag_{k}": F.get(volumes_desc, k - 1) for k in LAGS}
            feature_values |= {
                f"ma_{size}": moving_avg(size) for size in MOVING_AVG_WINDOWS
            }
            return F.concat(
                F.array(F.col("_steady") + _weighted_sum(feature_values)), volumes_desc
            )

        extended_history = F.aggregate(
            F.sequence(F.lit(1), F.lit(hours)), F.col("_past"), prepend_next_prediction
        )
        steps = F.posexplode(F.reverse(F.slice(extended_history, 1, hours))).alias(
            "index", "predicted"
        )
        return (
            self._for_each_model(latest_df)
            .select("station_id", "model_name", "date_time", steps)
            .selectExpr(
                "station_id",
                "model_name",
                "index + 1 AS step",
                "date_time + make_dt_interval(0, index + 1) AS forecast_time",
                "predicted",
            )
        )

    def _for_each_model(self, df: DataFrame) -> DataFrame:
        """Cross join the rows with the models, adding each model's numeric weights as a `_model` struct.

        Also adds `_steady`, the part of the prediction that doesn't depend on historical volumes.
        """
        numeric_weights = (
            F.sum(F.when(F.col("feature_name") == name, F.col("weight"))).alias(name)
            for name in _NUMERIC_TERMS
        )
        joined_df = cross_join(
            df,
            self.terms.groupBy("model_name").agg(
                F.struct(*numeric_weights).alias("_model")
            ),
            _ROW_ID,
        )
        weights_df = self.terms.groupBy("model_name", "feature_name").agg(
            F.sum("weight")
        )
        dimensions = [
            (weights_df.toDF("model_name", name, f"_{name}"), ["model_name", name])
            for name in INDICATOR_COLUMNS
        ]

        indicator_sum = sum(
            F.coalesce(f"_{name}", F.lit(0.0)) for name in INDICATOR_COLUMNS
        )
        exogenous_features = {
            name: F.col(name)
            for name in NUMERIC_FEATURES
            if name not in HISTORY_COLUMNS
        }
        base_prediction = (
            _weighted_sum({INTERCEPT: F.lit(1.0), **exogenous_features}) + indicator_sum
        )
        return join_dimensions(joined_df, dimensions, _ROW_ID).withColumn(
            "_steady", base_prediction
        )


def _weighted_sum(feature_values: Mapping[str, Column]) -> Column:
    """Return the weighted sum of the features, skipping any whose weight or value is null."""
    return sum(
        F.coalesce(F.col(f"_model.{name}") * x, F.lit(0.0))
        for name, x in feature_values.items()
    )
