"""Feature vector assembly, preserving the feature order a model was trained on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.functions.columns import named_struct
from seriesflow.functions.literals import literal_table
from seriesflow.operators.features import (
    INDICATOR_COLUMNS,
    NUMERIC_FEATURES,
    Vocabulary,
    build_training_features,
)
from seriesflow.operators.joins import join_dimensions
from seriesflow.operators.ordering import Series
from seriesflow.operators.splits import compute_fold_boundaries, with_split
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store

NAMES_TABLE = "feature_names"


@dataclass(frozen=True)
class FeatureSpace:
    """A model's `size` features: the numeric columns in `plain`, followed by one-hot indicators.

    Categories are free text and unbounded in number, so `names` stays a DataFrame of `feature_index` and
    `feature_name`.
    """

    plain: Sequence[str]
    names: DataFrame
    size: int

    @classmethod
    def of_columns(
        cls, spark: SparkSession, numeric_cols: Sequence[str]
    ) -> "FeatureSpace":
        """Create a feature space of numeric columns, without indicators."""
        return cls(
            numeric_cols,
            literal_table(
                spark, enumerate(numeric_cols), "feature_index int, feature_name string"
            ),
            len(numeric_cols),
        )

    @classmethod
    def of_vocabulary(
        cls, vocabulary: Vocabulary, numeric_cols: Sequence[str] = NUMERIC_FEATURES
    ) -> "FeatureSpace":
        """Create a feature space of numeric columns and a vocabulary's indicators."""
        numeric_space = cls.of_columns(vocabulary.indicators.sparkSession, numeric_cols)
        names = materialize(
            numeric_space.names.union(vocabulary.table(first=len(numeric_cols)))
        )
        return cls(numeric_cols, names, len(numeric_cols) + vocabulary.size)

    @classmethod
    def load(cls, store: Store) -> "FeatureSpace":
        """Load the most recently saved feature space from a store."""
        return cls(
            store.notes["features"]["plain"],
            store.read(NAMES_TABLE),
            store.notes["features"]["size"],
        )

    def save(self, store: Store) -> None:
        """Write the feature names; the store's next commit publishes them."""
        store.replace(**{NAMES_TABLE: self.names})
        store.notes["features"] = {"plain": list(self.plain), "size": self.size}

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector column `features`, looking up indicator indices with a join.

        Indicators absent from the data stay 0, and unknown categories are ignored. A null numeric value
        raises an error.
        """
        indexed_df, numeric_values, indices = self._indexed(df)
        active_indices = F.array_compact(F.array(*indices).cast("array<int>"))
        vector = _sparse_vector(
            self.size,
            F.concat(F.lit(list(range(len(self.plain)))), active_indices),
            F.concat(
                F.array(*numeric_values),
                F.array_repeat(F.lit(1.0), F.size(active_indices)),
            ),
        )
        return indexed_df.select(
            *df.columns,
            vector.alias("features", metadata={"ml_attr": {"num_attrs": self.size}}),
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the compact feature array `inputs`: the numeric values, then each category's indicator index or -1."""
        indexed_df, numeric_values, indices = self._indexed(df)
        inputs = F.array(
            *numeric_values,
            *(F.coalesce(index, F.lit(-1)).cast("double") for index in indices),
        )
        return indexed_df.select(*df.columns, inputs.alias("inputs"))

    def _indexed(self, df: DataFrame) -> tuple[DataFrame, list[Column], list[Column]]:
        indicator_cols = INDICATOR_COLUMNS if self.size > len(self.plain) else ()
        indexed_df = join_dimensions(
            df,
            [(self.names.toDF(f"_{name}", name), [name]) for name in indicator_cols],
            df.columns,
        )
        numeric_values = [
            F.coalesce(F.col(name).cast("double"), F.raise_error(f"{name} is missing"))
            for name in self.plain
        ]
        return (
            indexed_df,
            numeric_values,
            [F.col(f"_{name}") for name in indicator_cols],
        )


@dataclass(frozen=True)
class Examples:
    """Complete feature rows with `label`, split chronologically into training folds (`train_rows` rows) and a test set.

    `row_hash` identifies each row regardless of partitioning, which makes training reproducible.
    """

    rows: DataFrame
    features: FeatureSpace
    train_rows: int

    @classmethod
    def split(
        cls,
        materialized_df: DataFrame,
        order_cols: Sequence[str],
        features: FeatureSpace,
    ) -> "Examples":
        """Split a materialized DataFrame of complete rows into training and test sets, ordered by `order_cols`."""
        num_rows = materialized_df.count()
        split_df = with_split(materialized_df, order_cols, num_rows).withColumn(
            "row_hash", F.xxhash64(*order_cols)
        )
        return cls(split_df, features, compute_fold_boundaries(num_rows)[-1])

    @classmethod
    def from_readings(cls, readings: DataFrame, series: Series) -> "Examples":
        """Build features from flattened readings and apply a single train/test split across all stations."""
        vocabulary = Vocabulary.of(readings)
        features_df = materialize(
            build_training_features(vocabulary.encode(readings), series)
        )
        return cls.split(
            features_df, series.order, FeatureSpace.of_vocabulary(vocabulary)
        )

    @property
    def train(self) -> DataFrame:
        """The training set (the earlier rows). Fitting and tuning must use only these rows."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test set (the later rows)."""
        return self.rows.filter("split = 'test'")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector by parsing its JSON representation.

    MLlib's own encoders add schema metadata for every feature, which would grow with the number of categories.
    """
    vector_struct = named_struct(
        {"type": F.lit(0), "size": F.lit(size), "indices": indices, "values": values}
    )
    vector_json = F.to_json(named_struct({"vector": vector_struct}))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
