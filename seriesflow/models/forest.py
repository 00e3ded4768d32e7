"""Random forest regression: fitting, scoring, saving and loading.

A forest is stored as several sub-forests (`Grove`), each fitted on all rows. Trees are independent, so the forest's
prediction is the mean over all their trees, and any prefix of the sub-forests is a smaller forest that tuning can
evaluate without refitting.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.models.encoding import FeatureSpace
from seriesflow.models.growing import POISSON_COUNT_TABLE, BinnedRows
from seriesflow.models.trees import NODE_FIELDS, Binning, Tree, PredictionAggregator
from seriesflow.session import run_concurrently
from seriesflow.sources.scratch import short_lived_shuffles
from seriesflow.sources.shipping import ship_library
from seriesflow.sources.store import Store

GROVE_TREES = 25
# Every partition emits a histogram per active node, so training works best with a few large partitions.
MIN_PARTITIONS = 2
MIN_PARTITION_ROWS = 50_000
PARTITION_ROWS = 1_000_000
# Approximate sample size for computing bin edges. The trees are fitted on all rows.
BINNING_SAMPLE_ROWS = 10_000
# Mean predictions are rounded to this step, so trees that agree on an integer give exactly that integer.
VOTE_STEP = 2.0**-30


@dataclass(frozen=True, order=True)
class Setting:
    """Forest hyperparameters. Instances sort simplest first: by depth, then by number of trees."""

    max_depth: int
    trees: int = 100
    seed: int = 42

    def groves(self) -> list["Setting"]:
        """Return the settings of this forest's sub-forests, each with its own seed."""
        starts = range(0, self.trees, GROVE_TREES)
        # Trees use consecutive seeds starting at their sub-forest's seed, so space those far apart to avoid overlap.
        return [
            Setting(
                self.max_depth,
                min(GROVE_TREES, self.trees - start),
                self.seed + (start << 32),
            )
            for start in starts
        ]


# Model size doubles with each level, so depth must be capped. Depth 15 gives at most 6.5 million nodes.
UNTUNED_SETTING = Setting(max_depth=15)
TUNED_SETTING = Setting(max_depth=10)


@dataclass(frozen=True)
class Grove:
    """A sub-forest of trees that were trained together."""

    trees: Sequence[Tree]

    @classmethod
    def of_table(cls, table: pa.Table, binning: Binning) -> "Grove":
        """Deserialize a sub-forest from an Arrow table produced by `table()`."""

        def parse_tree(row: pa.StructScalar) -> Tree:
            fields = [row[name].values.to_numpy() for name in NODE_FIELDS]
            return Tree.of_nodes(
                binning, fields, row["ends"].as_py(), row["vote"].as_py()
            )

        return cls(list(map(parse_tree, table.sort_by("tree").to_struct_array())))

    def pruned(self, depth: int) -> "Grove":
        """Return the sub-forest pruned to `depth`, equivalent to fitting with that depth limit."""
        return Grove([tree.pruned(depth) for tree in self.trees])

    def table(self) -> pa.Table:
        """Serialize to an Arrow table with one row per tree and one array column per node field."""
        types = dict.fromkeys((*NODE_FIELDS, "ends"), pa.list_(pa.int32()))
        types |= {"value": pa.list_(pa.float64()), "vote": pa.bool_()}
        columns = {
            name: pa.array([getattr(tree, name) for tree in self.trees]).cast(
                types[name]
            )
            for name in types
        }
        return pa.table({"tree": range(len(self.trees)), **columns})


@dataclass(frozen=True)
class Forest:
    """A fitted forest of bootstrapped trees that minimize squared error and consider every feature at each split.

    On very small datasets, a tree's bootstrap sample can be empty. Such a tree predicts 0 and is not
    counted in `voters`. If every sample is empty, the forest predicts `mean_label`.
    """

    setting: Setting
    features: FeatureSpace
    binning: Binning
    groves: Sequence[Grove]
    mean_label: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSpace, setting: Setting
    ) -> "Forest":
        """Fit a forest to predict `label` from the training rows of `Examples`."""
        return fit_forests(train_df, features, [setting])[0]

    @classmethod
    def load(cls, store: Store) -> "Forest":
        """Load the most recently saved forest from a store."""
        metadata = store.notes.get("forest")
        if not metadata:
            raise FileNotFoundError(
                f"no model has been saved at {store.location}; train one first"
            )
        if "binning" not in metadata:
            raise ValueError(
                f"the model at {store.location} was saved in MLlib's format; train it again"
            )
        binning = Binning(**metadata["binning"])
        subforests = run_concurrently(
            store.spark,
            lambda part: Grove.of_table(
                store.spark.read.parquet(f"{store.location}/{part}").toArrow(), binning
            ),
            metadata["groves"],
        )
        return cls(
            Setting(**metadata["setting"]),
            FeatureSpace.load(store),
            binning,
            subforests,
            metadata["mean_label"],
        )

    @property
    def voters(self) -> int:
        """The number of trees with a non-empty bootstrap sample."""
        return sum(tree.vote for subforest in self.groves for tree in subforest.trees)

    def save(self, store: Store) -> None:
        """Write the trees, hyperparameters and feature names; the store's next commit publishes them."""
        parts = {store.new_part("forest"): subforest for subforest in self.groves}
        for part, subforest in parts.items():
            store.spark.createDataFrame(subforest.table()).write.parquet(
                f"{store.location}/{part}"
            )
        self.features.save(store)
        store.notes["forest"] = {
            "setting": asdict(self.setting),
            "binning": asdict(self.binning),
            "groves": list(parts),
            "mean_label": self.mean_label,
        }

    def score(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the mean prediction of the trees as column `name`."""
        return self.score_inputs(self.features.with_inputs(df), name).drop("inputs")

    def score_inputs(
        self, df: DataFrame, name: str, input_col: str = "inputs"
    ) -> DataFrame:
        """Score rows whose features are already assembled in `input_col`. Chained calls share one Python worker."""
        if not self.voters:
            return df.withColumn(name, F.lit(self.mean_label))
        sc = df.sparkSession.sparkContext
        binning = self.binning
        ship_library(sc)
        broadcast_model = sc.broadcast(
            PredictionAggregator(
                [tree for subforest in self.groves for tree in subforest.trees]
            )
        )

        def sum_predictions(inputs: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.total(binning.encode(inputs)))

        mean = F.arrow_udf(sum_predictions, "double")(input_col) / self.voters
        return df.withColumn(name, F.rint(mean / VOTE_STEP) * VOTE_STEP)


def fit_forests(
    train_df: DataFrame, features: FeatureSpace, settings: Sequence[Setting]
) -> list[Forest]:
    """Fit one forest per setting, caching the binned rows during training.

    A sub-forest shared by several settings is fitted once at the maximum requested depth, then pruned for the rest.

    Binning and bootstrap sampling are derived from `row_hash`, and all sums are exact, so the trees are identical on
    any cluster, even if a lost partition is recomputed. Sub-forests of equal depth are trained in the same Spark jobs.
    """
    spark = train_df.sparkSession
    label = F.col("label").cast("double")
    count, mean_label, abs_label_sum = train_df.agg(
        F.count("*"), F.avg(label), F.sum(F.abs(label))
    ).first()
    if not count:
        raise ValueError("a forest needs at least one training row")
    subforest_configs = sorted(
        config for setting in settings for config in setting.groves()
    )
    deepest_configs = {
        (config.trees, config.seed): config for config in subforest_configs
    }
    num_partitions = _choose_partition_count(
        count, spark.sparkContext.defaultParallelism
    )

    ship_library(spark.sparkContext)
    prepared_df = features.with_inputs(train_df).select(
        "inputs",
        _quantize_label(label, abs_label_sum).alias("label"),
        F.xxhash64("row_hash").alias("draw"),
    )
    binned = BinnedRows.of(
        prepared_df, _fit_binning(prepared_df, count, features), num_partitions, count
    )
    fitted = {}
    try:
        binned.blocks.persist().count()
        with short_lived_shuffles(spark):
            for depth in sorted(
                {config.max_depth for config in deepest_configs.values()}
            ):
                keys_at_depth = [
                    key
                    for key, config in deepest_configs.items()
                    if config.max_depth == depth
                ]
                trees = iter(
                    binned.grow(
                        [
                            seed + i
                            for num_trees, seed in keys_at_depth
                            for i in range(num_trees)
                        ],
                        depth,
                    )
                )
                fitted |= {
                    (num_trees, seed): Grove(list(islice(trees, num_trees)))
                    for num_trees, seed in keys_at_depth
                }
    finally:
        binned.blocks.unpersist()

    def assemble_forest(setting: Setting) -> Forest:
        subforests = [
            fitted[config.trees, config.seed].pruned(config.max_depth)
            for config in setting.groves()
        ]
        return Forest(setting, features, binned.binning, subforests, mean_label)

    return list(map(assemble_forest, settings))


def _choose_partition_count(count: int, num_cores: int) -> int:
    """Choose a partition count that balances load across as many cores as the row count justifies."""
    parallelism = max(MIN_PARTITIONS, min(num_cores, count // MIN_PARTITION_ROWS))
    return math.ceil(count / PARTITION_ROWS / parallelism) * parallelism


def _fit_binning(df: DataFrame, count: int, features: FeatureSpace) -> Binning:
    sampled_df = df.filter(
        F.pmod("draw", F.lit(math.ceil(count / BINNING_SAMPLE_ROWS))) == 0
    )
    numeric_df = (
        sampled_df.orderBy("draw", "inputs")
        .limit(2 * BINNING_SAMPLE_ROWS)
        .select(F.slice("inputs", 1, len(features.plain)))
    )
    numeric_values = np.array([row[0] for row in numeric_df.collect()]).reshape(
        -1, len(features.plain)
    )
    return Binning.of_sample(numeric_values, features.size)


def _quantize_label(label: Column, abs_label_sum: float) -> Column:
    """Round off a label's low-order fractional bits so that sums are order-independent. Integers are unchanged."""
    _, exponent = math.frexp(max(abs_label_sum, 1) * int(POISSON_COUNT_TABLE.max()))
    step = min(1.0, 2.0 ** (exponent - 52))
    return F.rint(label / step) * step
