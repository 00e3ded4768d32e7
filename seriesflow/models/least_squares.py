"""Ordinary least squares with an intercept and no regularization: one wide model, or a small one per series."""

import json
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.literals import literal_table
from seriesflow.functions.numbers import floor_fraction, has_multiple_values
from seriesflow.models.encoding import FeatureSpace
from seriesflow.models.metrics import compute_error_metrics
from seriesflow.operators.joins import join_dimension
from seriesflow.operators.ordering import Frame, Series, with_bounded_windows
from seriesflow.operators.splits import TRAIN_FRACTION
from seriesflow.operators.windows import build_lag_columns
from seriesflow.schemas import VOLUME
from seriesflow.sources.scratch import materialize

HOURS_PER_DAY = 24
# Two lags are treated as collinear when their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-11
# MLlib's feature limit for the normal equation solver, and the iteration limit for each solver.
MAX_NORMAL_EQUATION_FEATURES = 4096
SOLVER_MAX_ITERATIONS = {"normal": 2000, "l-bfgs": 200}


@dataclass(frozen=True)
class LeastSquares:
    """A fitted linear model and its feature space."""

    model: LinearRegressionModel
    features: FeatureSpace

    @classmethod
    def fit(
        cls, df: DataFrame, features: FeatureSpace, solver: str | None = None
    ) -> "LeastSquares":
        """Fit a linear regression to predict `label`. Both solvers minimise the same loss but differ in cost.

        `normal` makes one pass over the data but needs memory quadratic in the feature count, so it is the
        default only up to `MAX_NORMAL_EQUATION_FEATURES`. The holiday flag is collinear with an indicator, so
        the normal equations are solved iteratively, without rescanning the data. `l-bfgs` supports any number
        of features and makes about one pass over the data per iteration, for up to 200 iterations.
        """
        solver = solver or (
            "normal" if features.size <= MAX_NORMAL_EQUATION_FEATURES else "l-bfgs"
        )
        if solver not in SOLVER_MAX_ITERATIONS:
            raise ValueError(f"solver must be one of {list(SOLVER_MAX_ITERATIONS)}")
        regression = LinearRegression(
            predictionCol="predicted",
            solver=solver,
            maxIter=SOLVER_MAX_ITERATIONS[solver],
            tol=1e-10,
        )
        train_df = features.with_vector(df).select("label", "features")
        return cls(regression.fit(materialize(train_df)), features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as a `predicted` column."""
        return self.model.transform(self.features.with_vector(df)).drop("features")

    def terms(self, model_name: str) -> DataFrame:
        """Return the coefficients in the `model_terms` schema, for use with `LinearModels`."""
        names_df = self.features.names
        weights = F.from_json(
            F.lit(json.dumps(self.model.coefficients.toArray().tolist())),
            "array<double>",
        )
        weights_df = names_df.select(
            F.col("feature_index") + 2, "feature_name", F.get(weights, "feature_index")
        )
        schema = "term_id bigint, feature_name string, weight double"
        terms_df = literal_table(
            names_df.sparkSession, [(1, "intercept", self.model.intercept)], schema
        ).union(weights_df)
        return terms_df.select(
            "term_id", F.lit(model_name).alias("model_name"), "feature_name", "weight"
        )


def fit_lag_regressions(readings: DataFrame, series: Series) -> DataFrame:
    """Fit and evaluate a regression of volume on its 1-row and 24-row lags for each series.

    With two features there is a closed-form solution in means and covariances. Spark computes these with
    partial aggregation, so no series has to be collected. A fit needs 24 training rows and a unique solution.
    """

    def build_columns(frame: Frame) -> dict[str, Column]:
        is_train = frame.position - HOURS_PER_DAY < floor_fraction(
            frame.length - HOURS_PER_DAY, TRAIN_FRACTION
        )
        return build_lag_columns(frame, (1, HOURS_PER_DAY)) | {
            "trains": F.when(frame.position >= HOURS_PER_DAY, is_train)
        }

    keys, row_id = list(series.keys), series.order[-1]
    lagged_df = with_bounded_windows(
        readings.select(*series.columns, VOLUME),
        series,
        build_columns,
        reach=HOURS_PER_DAY,
    )
    lagged_df = materialize(
        lagged_df.select(*keys, row_id, VOLUME, "lag_1", "lag_24", "trains")
    )

    y, a, b = (
        F.when(F.col("trains"), F.col(name)) for name in (VOLUME, "lag_1", "lag_24")
    )
    var_a = F.var_pop(a)
    var_b = F.var_pop(b)
    cov_ab = F.covar_pop(a, b)
    cov_ay = F.covar_pop(a, y)
    cov_by = F.covar_pop(b, y)
    determinant = var_a * var_b - cov_ab * cov_ab
    is_solvable = (
        (F.count(y) >= HOURS_PER_DAY)
        & has_multiple_values(a)
        & has_multiple_values(b)
        & (determinant > COLLINEARITY_TOLERANCE * var_a * var_b)
    )
    weight_a = F.when(
        is_solvable, F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    )
    weight_b = F.when(
        is_solvable, F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    )
    models_df = materialize(
        lagged_df.groupBy(*keys).agg(
            F.count(y).alias("train_rows"),
            F.count_if(~F.col("trains")).alias("test_rows"),
            (F.avg(y) - weight_a * F.avg(a) - weight_b * F.avg(b)).alias("intercept"),
            weight_a.alias("weight_lag_1"),
            weight_b.alias("weight_lag_24"),
        )
    )
    scored_df = join_dimension(
        lagged_df.filter("NOT trains"), models_df, keys, [row_id], "inner"
    ).selectExpr(
        *keys,
        f"{VOLUME} AS actual",
        "intercept + weight_lag_1 * lag_1 + weight_lag_24 * lag_24 AS predicted",
    )
    return models_df.join(
        compute_error_metrics(scored_df, *keys).drop("test_rows"), keys, "left"
    )
