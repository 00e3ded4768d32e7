"""Chronological train/test split: earlier rows form contiguous training folds, later rows the test set."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.ordering import (
    Series,
    build_position_predicates,
    with_position,
)

TRAIN_FRACTION = Fraction(4, 5)
NUM_FOLDS = 3


def compute_fold_boundaries(
    row_count: int,
    train_fraction: Fraction = TRAIN_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> list[int]:
    """Return each fold's exclusive end position. Rows are divided evenly, with any remainder in the earlier folds."""
    fold_size, remainder = divmod(int(row_count * train_fraction), num_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, num_folds + 1)]


def with_split(
    df: DataFrame, order: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add `split` (`train` or `test`) and, for training rows, `fold`, without shuffling the rows."""
    row_count = df.count() if row_count is None else row_count
    return _assign_split_and_fold(
        df,
        build_position_predicates(
            df, order, compute_fold_boundaries(row_count), row_count
        ),
    )


def with_numbered_split(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Like `with_split`, but sort all rows to also add a 0-based `position`."""
    row_count = df.count()
    numbered_df = with_position(df, Series(tuple(order)), count=row_count)
    return _assign_split_and_fold(
        numbered_df,
        [F.col("position") >= end for end in compute_fold_boundaries(row_count)],
    )


def _assign_split_and_fold(
    df: DataFrame, past_fold_predicates: Sequence[Column]
) -> DataFrame:
    is_train = ~past_fold_predicates[-1]
    fold = sum(is_past_fold.cast("int") for is_past_fold in past_fold_predicates)
    split = F.when(is_train, "train").otherwise("test")
    return df.withColumns({"split": split, "fold": F.when(is_train, fold)})
