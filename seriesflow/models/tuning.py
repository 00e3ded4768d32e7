"""Random forest hyperparameter tuning by cross-validation on contiguous folds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.literals import literal_table
from seriesflow.models.encoding import FeatureSpace
from seriesflow.models.forest import Setting, fit_forests
from seriesflow.models.metrics import r_squared
from seriesflow.operators.splits import NUM_FOLDS

PARAM_GRID = tuple(
    Setting(max_depth, trees) for max_depth in (10, 15) for trees in (50, 100)
)
# Each fold needs at least two rows to compute a variance.
MIN_ROWS = 2 * NUM_FOLDS

SCORES_SCHEMA = """trees int, max_depth int, fold int, fold_rows bigint, r2 double, mean_r2 double,
    is_best boolean"""


@dataclass(frozen=True)
class Search:
    """Grid search results: the row count of each fold and each setting's R-squared per fold."""

    fold_rows: Sequence[int]
    scores: Mapping[Setting, Sequence[float]]

    @classmethod
    def run(
        cls,
        train_df: DataFrame,
        features: FeatureSpace,
        grid: Sequence[Setting] = PARAM_GRID,
    ) -> "Search":
        """Cross-validate every setting in the grid, using the `fold` column of the training data.

        Folds run sequentially, so only one fold's rows and trees are held at a time.
        """

        def score_fold(fold: int) -> Row:
            is_validation = F.col("fold") == fold
            scored_df = features.with_inputs(train_df.filter(is_validation))
            prediction_cols = [f"by_{i}" for i in range(len(grid))]
            for forest, name in zip(
                fit_forests(train_df.filter(~is_validation), features, grid),
                prediction_cols,
            ):
                scored_df = forest.score_inputs(scored_df, name)
            return scored_df.agg(
                F.count("*"),
                *(r_squared(F.col("label"), F.col(name)) for name in prediction_cols),
            ).first()

        fold_rows, *scores = zip(*map(score_fold, range(NUM_FOLDS)))
        return cls(fold_rows, dict(zip(grid, scores)))

    @property
    def best(self) -> Setting:
        """The setting with the highest mean score. Ties go to the simplest setting."""
        return min(
            self.scores, key=lambda setting: (-fmean(self.scores[setting]), setting)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the scores as a DataFrame with one row per setting and fold."""
        rows = [
            (
                setting.trees,
                setting.max_depth,
                fold,
                count,
                score,
                fmean(scores),
                setting == self.best,
            )
            for setting, scores in self.scores.items()
            for fold, (count, score) in enumerate(zip(self.fold_rows, scores))
        ]
        return literal_table(spark, rows, SCORES_SCHEMA)
