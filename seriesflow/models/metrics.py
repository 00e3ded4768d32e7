"""Regression metrics computed from the `actual` and `predicted` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numbers import absolute_error, has_multiple_values


def with_abs_error(scored_df: DataFrame) -> DataFrame:
    """Add each row's absolute error as an `abs_error` column."""
    return scored_df.withColumn(
        "abs_error", absolute_error(F.col("actual"), F.col("predicted"))
    )


def compute_error_metrics(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute `test_rows`, mean absolute error (`mae`) and root mean squared error (`rmse`) per group."""
    error = absolute_error(F.col("actual"), F.col("predicted"))
    # Enforce RMSE >= MAE, which floating-point rounding could otherwise violate.
    rmse = F.greatest(F.sqrt(F.avg(error * error)), F.avg(error))
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("test_rows"), F.avg(error).alias("mae"), rmse.alias("rmse")
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for R-squared, which is 0 if `actual` has no variance."""
    unexplained_ratio = F.try_divide(
        F.avg(F.pow(actual - predicted, 2)), F.var_pop(actual)
    )
    return F.when(has_multiple_values(actual), 1 - unexplained_ratio).otherwise(0.0)


def with_ideal_line(scored_df: DataFrame) -> DataFrame:
    """Add `ideal_min` and `ideal_max`, the endpoints of the identity line in an actual-versus-predicted plot."""
    min_actual, max_actual = scored_df.agg(F.min("actual"), F.max("actual")).first()
    data_type = scored_df.schema["actual"].dataType
    return scored_df.withColumns(
        {
            "ideal_min": F.lit(min_actual).cast(data_type),
            "ideal_max": F.lit(max_actual).cast(data_type),
        }
    )
