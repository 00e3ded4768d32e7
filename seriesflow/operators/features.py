"""Feature engineering on readings for the regression models.

One-hot encoding is sparse: a categorical column activates at most one indicator per row, so
`<column>_indicator` stores the *name* of that indicator instead of using one column per category.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.columns import all_of, all_not_null
from seriesflow.functions.labels import holiday_flag, holiday_name
from seriesflow.functions.numbers import is_finite
from seriesflow.operators import windows
from seriesflow.operators.documents import to_readings
from seriesflow.operators.ordering import (
    DOCUMENTS,
    Frame,
    Series,
    with_bounded_windows,
    with_position,
)
from seriesflow.operators.reads import get_latest_rows
from seriesflow.operators.windows import HISTORY_COLUMNS, MAX_LOOKBACK
from seriesflow.schemas import FLOAT_MEASURES, LABELS, VOLUME, WEATHER_MEASURES
from seriesflow.sources.scratch import materialize

NUMERIC_FEATURES = (*WEATHER_MEASURES, "is_holiday", *HISTORY_COLUMNS)
INDICATOR_COLUMNS = tuple(f"{label}_indicator" for label in LABELS)
# Number of most recent documents per station used for live scoring.
SERVING_HISTORY = 200


def with_indicators(readings: DataFrame, baselines: Sequence[str] = ()) -> DataFrame:
    """Add the three indicator columns. Null weather labels and baseline categories map to null."""
    category_cols = {name: F.col(name) for name in LABELS} | {
        "holiday": holiday_name(F.col("holiday"))
    }
    indicator_cols = {
        f"{name}_indicator": F.concat(F.lit(f"{name}_"), category)
        for name, category in category_cols.items()
    }
    return readings.withColumns(
        {
            name: F.when(~indicator.isin(*baselines), indicator)
            for name, indicator in indicator_cols.items()
        }
    )


def explode_active_indicators(encoded_df: DataFrame, *id_cols: str) -> DataFrame:
    """Explode each row into one row per active indicator, with `column_no` and `feature_name`."""
    indicators = F.posexplode(F.array(*INDICATOR_COLUMNS)).alias(
        "column_no", "feature_name"
    )
    return encoded_df.select(*id_cols, indicators).filter("feature_name IS NOT NULL")


@dataclass(frozen=True)
class Vocabulary:
    """One-hot encoding vocabulary of `size` indicators for a table's categorical columns.

    Each column's first category in code point order is its baseline and has no indicator.
    """

    indicators: DataFrame
    baselines: list[str]
    size: int

    @classmethod
    def of(cls, readings: DataFrame) -> "Vocabulary":
        """Build the vocabulary from flat readings in a single pass."""
        combinations_df = with_indicators(readings.select(*LABELS).distinct())
        indicators_df = materialize(
            explode_active_indicators(combinations_df).distinct()
        )
        column_stats = (
            indicators_df.groupBy("column_no")
            .agg(F.min("feature_name"), F.count("*"))
            .collect()
        )
        baselines = [baseline for _, baseline, _ in column_stats]
        size = sum(num_categories - 1 for _, _, num_categories in column_stats)
        return cls(
            indicators_df.filter(~F.col("feature_name").isin(*baselines)),
            baselines,
            size,
        )

    def encode(self, readings: DataFrame) -> DataFrame:
        """Add the three indicator columns."""
        return with_indicators(readings, self.baselines)

    def table(self, first: int = 0) -> DataFrame:
        """Assign each `feature_name` a `feature_index` starting at `first`, ordered by column and category."""
        series = Series(("column_no", "feature_name"))
        indexed_df = with_position(
            self.indicators, series, first=first, count=self.size
        )
        return indexed_df.select(
            F.col("position").cast("int").alias("feature_index"), "feature_name"
        )


def build_training_features(encoded_df: DataFrame, series: Series) -> DataFrame:
    """Build training rows from readings with a `label` and all features, which requires 720 preceding rows.

    The moving averages include the current row's volume (the target), so these features are explanatory
    only. Use `windows.build_hourly_features` for forecasting.
    """
    features_df = windows.with_history_features(
        encoded_df.dropna(subset="date_time"), series
    )
    has_finite_measures = all_of(is_finite(F.col(name)) for name in FLOAT_MEASURES)
    return (
        features_df.filter(
            has_finite_measures & all_not_null([VOLUME, "clouds_all", *HISTORY_COLUMNS])
        )
        .withColumns({"label": F.col(VOLUME), "is_holiday": _holiday_feature()})
        .select(*series.columns, "label", *NUMERIC_FEATURES, *INDICATOR_COLUMNS)
    )


def build_serving_features(
    documents: DataFrame, history: int | None = SERVING_HISTORY
) -> DataFrame:
    """Build features for each station's latest `history` documents, or all documents if it is None.

    Unlike in training, no rows are dropped: moving averages allow partial windows and missing lags are 0.
    `position` is the zero-based index within the station's `history_rows`.
    """

    def build_window_columns(frame: Frame) -> dict[str, Column]:
        return {
            "position": frame.position,
            "history_rows": frame.length,
            **{
                name: F.coalesce(lag, F.lit(0))
                for name, lag in windows.build_lag_columns(frame).items()
            },
            **windows.moving_averages(frame, partial=True),
        }

    readings = to_readings(documents)
    if history is None:
        features_df = with_bounded_windows(
            readings, DOCUMENTS, build_window_columns, MAX_LOOKBACK
        )
    else:
        recent_df = get_latest_rows(readings, DOCUMENTS, history)
        features_df = recent_df.withColumns(
            build_window_columns(Frame.of_short(DOCUMENTS))
        )
        features_df = features_df.withColumns(
            {name: F.col(name).cast("int") for name in ("position", "history_rows")}
        )
    return with_indicators(features_df.withColumn("is_holiday", _holiday_feature()))


def build_latest_serving_features(
    documents: DataFrame, history: int = SERVING_HISTORY
) -> DataFrame:
    """Build the serving features for each station's latest document."""
    return build_serving_features(documents, history).filter(
        "position = history_rows - 1"
    )


def _holiday_feature() -> Column:
    return holiday_flag(F.col("holiday")).cast("int")
