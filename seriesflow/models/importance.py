"""Permutation feature importance: the increase in a forest's error when one feature is shuffled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.models.forest import Forest
from seriesflow.models.metrics import compute_error_metrics
from seriesflow.operators.ordering import Series, with_position

_UNSHUFFLED = ""


def permutation_importance(
    forest: Forest, test_df: DataFrame, feature_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per feature with the RMSE before and after shuffling it.

    `feature_columns` maps feature names to column names. The test rows of `Examples` are numbered in two
    independent orders and self-joined on position, giving one exact, deterministic permutation at any scale.
    """
    indexed_df = with_position(test_df, Series(("row_hash",)))
    rehashed_df = test_df.select(
        F.xxhash64("row_hash").alias("draw"),
        F.struct(*feature_columns.values()).alias("lent"),
    )
    paired_df = indexed_df.join(
        with_position(rehashed_df, Series(("draw",))), "position"
    )
    permuted_df = paired_df.withColumn(
        "feature", F.explode(F.lit([_UNSHUFFLED, *feature_columns]))
    ).withColumns(
        {
            column: F.when(F.col("feature") == name, F.col("lent")[column]).otherwise(
                F.col(column)
            )
            for name, column in feature_columns.items()
        }
    )
    metrics_df = compute_error_metrics(
        forest.score(permuted_df.drop("lent")).withColumnRenamed("label", "actual"),
        "feature",
    )

    # These two unpartitioned windows are safe because only one row per feature remains.
    base_rmse = F.max(F.when(F.col("feature") == _UNSHUFFLED, F.col("rmse"))).over(
        Window.partitionBy()
    )
    rmse_df = metrics_df.select(
        "feature",
        "test_rows",
        base_rmse.alias("base_rmse"),
        F.col("rmse").alias("shuffled_rmse"),
    )
    return (
        rmse_df.filter(F.col("feature") != _UNSHUFFLED)
        .withColumn("importance", F.col("shuffled_rmse") - F.col("base_rmse"))
        .withColumn(
            "position",
            F.row_number().over(Window.orderBy(F.desc("importance"), "feature")),
        )
    )
