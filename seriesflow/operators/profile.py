"""Column profiling: missing values, summary statistics and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.literals import literal_table
from seriesflow.functions.numbers import is_finite, integer_divide, nan_to_null
from seriesflow.operators.joins import join_dimension
from seriesflow.operators.ordering import Series, with_unbounded_windows
from seriesflow.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
HISTOGRAM_BINS = 50

# These sketch sizes give a rank error of about 0.02% and a standard error of 0.8% on distinct counts.
QUANTILE_SKETCH_SIZE = 16_384
SKETCH_LOG2_BUCKETS = 14
MERGE_GROUPS = 512


def column_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and missing (null or NaN) value count."""
    non_missing_counts = (
        F.count(
            nan_to_null(F.col(name)) if dtype in ("float", "double") else name
        ).alias(name)
        for name, dtype in df.dtypes
    )
    stack_args = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        stack_args += [F.lit(name), F.lit(position), F.lit(dtype), F.col(name)]
    per_column = F.stack(F.lit(len(df.columns)), *stack_args)
    return (
        df.agg(F.count("*").alias("_rows"), *non_missing_counts)
        .select(
            "_rows",
            per_column.alias("column_name", "position", "data_type", "filled_count"),
        )
        .selectExpr(
            "column_name",
            "position",
            "data_type",
            "_rows AS row_count",
            "_rows - filled_count AS missing_count",
            "filled_count",
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of finite values.

    Spark's exact `percentile` collects a column's distinct values in one task. This keeps them in a
    distributed frequency table instead, and uses cumulative counts to find the values at the quartile ranks.
    """
    frequencies = materialize(
        df.select(*(F.col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .filter(is_finite(F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("times"))
    )
    value = F.col("value")
    frequency = F.col("times")
    count = F.col("value_count")
    totals = frequencies.groupBy("column_name").agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    ranked_df = with_unbounded_windows(
        frequencies, Series(("value",), ("column_name",)), totals={"below": frequency}
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, value))

    def quantile(fraction: float) -> Column:
        rank = (count - 1) * fraction
        low = value_at_rank(F.floor(rank))
        high = value_at_rank(F.ceil(rank))
        return low + (high - low) * (rank - F.floor(rank))

    sum_of_squares = F.sum(frequency * F.pow(value - F.col("mean"), 2))
    # The totals have one row per column, so they are safe to broadcast.
    summary = (
        ranked_df.join(F.broadcast(totals), "column_name")
        .groupBy("column_name", "value_count", "mean")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("std"),
            F.min(value).alias("min"),
            *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max(value).alias("max"),
        )
    )
    column_names_df = literal_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(summary, "column_name", "left").fillna(
        {"value_count": 0}
    )


def approximate_quartiles(value: Column, accuracy: int) -> dict[str, Column]:
    """Build `p25`, `p50` and `p75` aggregates from one mergeable sketch; each is an observed value."""
    percentiles = F.percentile_approx(value, list(QUARTILES.values()), accuracy)
    return {name: F.get(percentiles, index) for index, name in enumerate(QUARTILES)}


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max of finite values, with approximate quartiles and distinct counts.

    Runs in a single scan. Per-partition sketches are first merged into at most `MERGE_GROUPS` groups, so the
    final task's work is bounded regardless of the partition count.
    """

    def build_partial_stats(name: str) -> Column:
        value = F.col(name)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.count(value).alias("count"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias("ranks"),
            F.hll_sketch_agg(hashed, SKETCH_LOG2_BUCKETS).alias("distinct"),
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        count = F.coalesce(F.sum(f"{name}.count"), F.lit(0))
        kll_sketch = F.kll_merge_agg_double(f"{name}.ranks", QUANTILE_SKETCH_SIZE)
        return F.struct(
            F.lit(name).alias("column_name"),
            count.alias("value_count"),
            F.min(f"{name}.min").alias("min"),
            *(
                F.when(
                    count > 0,
                    F.kll_sketch_get_quantile_double(kll_sketch, F.lit(fraction)),
                ).alias(quartile)
                for quartile, fraction in QUARTILES.items()
            ),
            F.max(f"{name}.max").alias("max"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.distinct")).alias(
                "distinct_estimate"
            ),
        )

    numeric_columns = {name: F.col(name).cast("double") for name in columns}
    merge_group = (F.spark_partition_id() % MERGE_GROUPS).alias("_group")
    finite_df = df.select(
        merge_group,
        *(F.when(is_finite(x), x).alias(name) for name, x in numeric_columns.items()),
    )
    partial_stats = finite_df.groupBy("_group").agg(*map(build_partial_stats, columns))
    return partial_stats.agg(
        F.array(*map(merge_partial_stats, columns)).alias("all")
    ).select(F.inline("all"))


def histogram(df: DataFrame, column: str, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram of an integer column, including empty bins.

    Bins include their lower edge; the last includes both edges. A constant column is centred in a range of width 1.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    bins_df = df.sparkSession.range(
        0 if min_value is None else num_bins, numPartitions=1
    ).toDF("bin")

    # Scale by 2 so that a constant column's bounds are integers and all arithmetic stays exact.
    padding = int(min_value == max_value)
    low = 2 * (min_value or 0) - padding
    high = 2 * (max_value or 0) + padding
    bin_index = integer_divide(
        (F.col(column).cast("bigint") * 2 - low) * num_bins, high - low
    )
    counts = (
        df.dropna(subset=column)
        .groupBy(F.least(bin_index, F.lit(num_bins - 1)).alias("bin"))
        .count()
    )

    def bin_edge(index: Column) -> Column:
        return (index * (high - low) + low * num_bins) / (2 * num_bins)

    return bins_df.join(counts, "bin", "left").select(
        (F.col("bin") + 1).cast("int").alias("bin_no"),
        bin_edge(F.col("bin")).alias("lower_edge"),
        bin_edge(F.col("bin") + 1).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )


def find_case_collisions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ only by case from another value in the same column."""
    lowercased = F.collate(F.lower(F.collate("spelling", "UNICODE")), "UTF8_BINARY")
    value_counts = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", lowercased)
    )
    duplicate_keys = (
        value_counts.groupBy("column_name", "folded").count().filter("count > 1")
    )
    collisions = value_counts.join(
        duplicate_keys, ["column_name", "folded"], "left_semi"
    )
    return collisions.select("column_name", "spelling", "folded", "row_count")


def compute_two_means(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the quiet and busy k-means centroids (k=2) per key, initialized at the min and max values.

    No iteration is needed. A cluster assignment is a split point in the sorted values, and a higher split
    never lowers the midpoint of the two centroids. The split therefore moves monotonically from its initial
    position to the first fixed point, and running totals give the midpoint for every candidate split.
    """
    frequencies = materialize(
        df.groupBy(key, F.col(column).cast("bigint").alias("value")).agg(
            F.count("*").alias("n")
        )
    )
    totals = frequencies.groupBy(key).agg(
        F.sum("n").alias("all_rows"),
        F.expr("sum(value * n) AS all_sum"),
        F.expr("min(value) + max(value) AS ends"),
    )
    # Each row represents the candidate split just below its value.
    splits = with_unbounded_windows(
        frequencies,
        Series(("value",), (key,)),
        totals={"quiet_rows": F.col("n"), "quiet_sum": F.expr("value * n")},
        previous={"below": F.col("value")},
    )
    splits = join_dimension(
        splits, materialize(totals), [key], ["value"], "inner"
    ).selectExpr(
        "*", "all_rows - quiet_rows AS busy_rows", "all_sum - quiet_sum AS busy_sum"
    )

    def is_in_quiet_cluster(value: str) -> Column:
        """Check whether a value is at most the centroids' midpoint, cross-multiplying to avoid division."""
        return F.expr(
            f"""2 * {value} * cast(quiet_rows AS decimal(13)) * cast(busy_rows AS decimal(13))
            <= quiet_sum * cast(busy_rows AS decimal(13)) + busy_sum * cast(quiet_rows AS decimal(13))"""
        )

    split_stats = F.struct(
        "quiet_rows", "quiet_sum", "busy_rows", "busy_sum", "below", "ends"
    )
    fixed_points = splits.groupBy(key).agg(
        F.min(
            F.when(
                F.expr("2 * value > ends") & ~is_in_quiet_cluster("value"), split_stats
            )
        ).alias("rising"),
        F.max(
            F.when(
                F.expr("2 * below <= ends") & is_in_quiet_cluster("below"), split_stats
            )
        ).alias("falling"),
        F.expr("max(all_sum) / max(all_rows) AS mean"),
        F.max("all_rows").alias("all_rows"),
    )
    converged_df = fixed_points.withColumn(
        "cut", F.expr("if(2 * rising.below > rising.ends, rising, falling)")
    )
    return converged_df.selectExpr(
        key,
        "coalesce(cut.quiet_sum / cut.quiet_rows, mean) AS quiet_level",
        "cut.busy_sum / cut.busy_rows AS busy_level",
        "coalesce(cut.quiet_rows, all_rows) AS quiet_rows",
        "coalesce(cut.busy_rows, 0) AS busy_rows",
    )
