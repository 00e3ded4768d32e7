"""Time series diagnostics: gaps, coverage and autocorrelation."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.columns import all_not_null
from seriesflow.functions.numbers import correlation
from seriesflow.functions.times import hours_since_epoch, seconds_between
from seriesflow.operators.joins import union_by_name
from seriesflow.operators.ordering import Series, with_bounded_windows
from seriesflow.operators.reads import get_top_rows
from seriesflow.operators.windows import MOVING_AVG_COLUMNS
from seriesflow.schemas import VOLUME
from seriesflow.sources.scratch import materialize

# Lags in a set are evaluated together, on the rows where all of them are non-null.
LAG_SETS = ((1, 24), (168,), (720,))
# Lags shown in scatter plots.
CHART_LAGS = (1, 168, 720)
TOP_GAP_COUNT = 5


def commonest_gaps(gaps_df: DataFrame, limit: int = TOP_GAP_COUNT) -> DataFrame:
    """Return the most frequent `gap_seconds` values, preferring the smaller gap on ties."""
    counts = (
        gaps_df.groupBy("gap_seconds").agg(F.count("*").alias("gap_count")).dropna()
    )
    ranked_df = get_top_rows(counts, [F.desc("gap_count"), F.asc("gap_seconds")], limit)
    return ranked_df.select("position", "gap_seconds", "gap_count")


def get_most_common_gap(gaps_df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent `gap_seconds` per key, preferring the smaller gap on ties."""
    counts = gaps_df.groupBy(key, "gap_seconds").count().dropna()
    most_common_gap = F.max_by("gap_seconds", F.struct("count", -F.col("gap_seconds")))
    return counts.groupBy(key).agg(most_common_gap.alias("usual_gap_seconds"))


def coverage(df: DataFrame, series: Series) -> DataFrame:
    """Summarize the time range, covered and missing clock hours, and longest gap of each series.

    An additional row with null keys treats all rows as a single series. Timestamps are shared across
    series, so only the distinct timestamps need sorting for that row.
    """
    timestamp_counts = materialize(df.groupBy("date_time").count())
    per_series_df = _summarize_coverage(df.withColumn("count", F.lit(1)), series)
    return union_by_name(
        per_series_df, _summarize_coverage(timestamp_counts, Series(("date_time",)))
    )


def _summarize_coverage(counts: DataFrame, series: Series) -> DataFrame:
    lagged_df = with_bounded_windows(
        counts,
        series,
        lambda frame: {"before": F.lag("date_time").over(frame.window)},
        1,
    )
    time = F.col("date_time")
    prev_time = F.col("before")
    hour_diff = hours_since_epoch(time) - hours_since_epoch(prev_time)
    is_duplicate = time.isNotNull() & (F.col("count") > 1)

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return lagged_df.groupBy(*series.keys).agg(
        sum_or_zero(F.col("count")).alias("row_count"),
        sum_or_zero(F.when(time.isNull(), F.col("count"))).alias("undated_rows"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        (F.count(time) - F.count_if(hour_diff == 0)).alias("covered_hours"),
        sum_or_zero(F.when(hour_diff > 1, hour_diff - 1)).alias("missing_hours"),
        F.max(
            F.coalesce(seconds_between(prev_time, time), F.when(is_duplicate, 0))
        ).alias("longest_gap_seconds"),
    )


def is_valid_for_lag(lag: int) -> Column:
    """Check that the volume and every lag in the same set as `lag` are non-null."""
    lag_set = next(lags for lags in LAG_SETS if lag in lags)
    return all_not_null([VOLUME, *(f"lag_{offset}" for offset in lag_set)])


def compute_lag_correlations(lagged_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of the volume and each lag set in one pass, one row per cell."""
    cells = []
    for lags in LAG_SETS:
        columns, is_valid = [VOLUME, *(f"lag_{lag}" for lag in lags)], is_valid_for_lag(
            lags[0]
        )
        pairs = [pair for pair in product(columns, columns) if pair[0] <= pair[1]]
        correlations = {
            pair: correlation(F.col(pair[0]), F.col(pair[1]), is_valid)
            for pair in pairs
        }
        label, count = F.lit(",".join(map(str, lags))), F.count_if(is_valid)
        cells += [
            F.struct(
                label, F.lit(a), F.lit(b), count, correlations[min(a, b), max(a, b)]
            )
            for a, b in product(columns, columns)
        ]
    matrix = lagged_df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return matrix.toDF("lag_set", "column_a", "column_b", "row_count", "correlation")


def build_scatter_points(lagged_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the lagged and current volume for each lag in `CHART_LAGS` and each row valid for that lag."""
    stack_args = []
    for lag in CHART_LAGS:
        stack_args += [F.lit(lag), F.when(is_valid_for_lag(lag), F.col(f"lag_{lag}"))]
    points = F.stack(F.lit(len(CHART_LAGS)), *stack_args).alias("lag", "lagged_volume")
    return (
        lagged_df.select(*id_columns, VOLUME, points)
        .filter("lagged_volume IS NOT NULL")
        .select(
            "lag", *id_columns, "lagged_volume", F.col(VOLUME).alias("current_volume")
        )
    )


def sample_points(points: DataFrame, row_id: str, size: int, seed: int) -> DataFrame:
    """Take a deterministic uniform sample of `size` scatter points per lag, with the lag's `pair_count`.

    Selects the points with the lowest hashes. A log-scale histogram of the hashes gives an upper bound
    for prefiltering, so little more than the sample itself is sorted.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "lag", row_id), 1)
    hashed_df = points.withColumns(
        {"_ticket": row_hash, "_scale": F.floor(F.log1p(row_hash))}
    )

    bucket_counts = hashed_df.groupBy("lag", "_scale").count()
    lag_window = Window.partitionBy("lag")
    preceding_count = F.sum("count").over(lag_window.orderBy("_scale")) - F.col("count")
    buckets = bucket_counts.withColumns(
        {
            "pair_count": F.sum("count").over(lag_window),
            "_needed": preceding_count < size,
        }
    )

    # A 63-bit hash falls into one of 44 log-scale buckets, which bounds the broadcast size.
    return (
        hashed_df.join(F.broadcast(buckets.filter("_needed")), ["lag", "_scale"])
        .withColumn("_draw", F.row_number().over(lag_window.orderBy("_ticket", row_id)))
        .filter(F.col("_draw") <= size)
        .select(*points.columns, "pair_count")
    )


def trend_lines(smoothed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the volume and its moving averages into `value`, producing three rows per input row."""
    value_columns = [F.col(VOLUME).cast("double").alias(VOLUME), *MOVING_AVG_COLUMNS]
    unpivoted_df = smoothed_df.unpivot(
        [*id_columns, "station_id", "date_time"], value_columns, "series", "value"
    )
    return unpivoted_df.select(
        *id_columns, "series", "station_id", "date_time", "value"
    )
