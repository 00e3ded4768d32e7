"""Time series profiling: summary statistics, distributions, sampling frequency and chart data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.columns import alias_columns
from seriesflow.functions.labels import holiday_flag
from seriesflow.functions.literals import literal_table
from seriesflow.functions.numbers import correlation
from seriesflow.operators import csv_lines, loading, profile, rhythm, windows
from seriesflow.operators.csv_lines import LINE_ID, CsvSource
from seriesflow.operators.ordering import (
    OBSERVATIONS,
    Frame,
    Series,
    with_bounded_windows,
)
from seriesflow.operators.reads import get_top_rows
from seriesflow.schemas import MEASURES, READING_COLUMNS, VOLUME
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import (
    read_dated_observations,
    read_deliveries,
    read_table,
)

# Gives approximate percentiles a rank error of 0.4%.
BAND_ACCURACY = 250


def preview_observations(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the first `num_rows` observations in input order."""
    preview_df = get_top_rows(
        read_table(spark, data_dir, "observations"), [F.asc("obs_id")], num_rows
    )
    return preview_df.select("obs_id", "position", "station_id", *READING_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the missing and non-missing counts of each observation column."""
    return profile.column_counts(read_table(spark, data_dir, "observations"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each measure."""
    return profile.describe(read_table(spark, data_dir, "observations"), MEASURES)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact measures in a single pass, with approximate quartiles and distinct counts."""
    return profile.describe_approx(
        read_table(spark, data_dir, "traffic_records"), MEASURES
    )


def approx_hourly_volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate traffic volume quartiles per station and hour of day."""
    quartiles = profile.approximate_quartiles(F.col(VOLUME), BAND_ACCURACY)
    return (
        read_table(spark, data_dir, "traffic_records")
        .groupBy("station_id", F.hour("date_time").alias("hour_of_day"))
        .agg(F.count("*").alias("record_count"), *alias_columns(quartiles))
    )


def volume_histogram(
    spark: SparkSession, data_dir: str, bins: int = profile.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of traffic volume with equal-width bins."""
    return profile.histogram(read_table(spark, data_dir, "observations"), VOLUME, bins)


def volume_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's bimodal traffic volume into a low and a high cluster."""
    return profile.compute_two_means(
        read_table(spark, data_dir, "traffic_records"), "station_id", VOLUME
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range, missing hours and longest outage per station and overall (null `station_id`)."""
    return rhythm.coverage(read_table(spark, data_dir, "observations"), OBSERVATIONS)


def sampling_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most common intervals between a station's readings, to confirm hourly sampling."""
    gaps_df = windows.with_gaps(read_dated_observations(spark, data_dir), OBSERVATIONS)
    return rhythm.commonest_gaps(gaps_df)


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic autocorrelation at row lags equivalent to an hour, a day, a week and a month."""
    lagged_df = windows.with_lags(
        read_dated_observations(spark, data_dir), OBSERVATIONS
    )
    return rhythm.compute_lag_correlations(lagged_df)


def lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the scatter plots of current against lagged traffic volume."""
    lagged_df = windows.with_lags(
        read_dated_observations(spark, data_dir), OBSERVATIONS
    )
    return rhythm.build_scatter_points(lagged_df, "obs_id", "station_id")


def lag_scatter_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 5000, seed: int = 42
) -> DataFrame:
    """Downsample each lag scatter plot to an unbiased, reproducible sample small enough to plot."""
    return rhythm.sample_points(lag_pairs(spark, data_dir), "obs_id", sample_size, seed)


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend chart series: raw traffic volume and its daily and weekly moving averages."""
    observations_df = read_dated_observations(spark, data_dir)
    smoothed_df = with_bounded_windows(
        observations_df,
        OBSERVATIONS,
        windows.moving_averages,
        max(windows.MOVING_AVG_WINDOWS),
    )
    return rhythm.trend_lines(smoothed_df, "obs_id")


def explore_csv_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the delivered CSV files and return a summary per station.

    The summary covers time range, volume statistics, sampling interval and lag correlations. Also
    writes raw missing-value counts, summary statistics, the histogram, the most common gaps and chart data.
    """
    store = Store(spark, output)
    csv_source = read_deliveries(spark, data_dir)
    loading.ingest_files(store, csv_source)
    observations_df = store.read("observations")

    def build_window_features(frame: Frame) -> dict[str, Column]:
        return (
            windows.build_lag_columns(frame)
            | windows.moving_averages(frame)
            | windows.gaps(frame)
        )

    series = Series.per_station(VOLUME, *LINE_ID)
    projected_df = observations_df.select(
        *series.columns, holiday_flag(F.col("holiday")).alias("is_holiday")
    )
    features_df = materialize(
        with_bounded_windows(
            projected_df, series, build_window_features, windows.MAX_LOOKBACK
        )
    )
    return store.publish(
        "stations",
        _summarize_stations(features_df),
        column_counts=_profile_raw_columns(csv_source, observations_df),
        numeric_summary=profile.describe(observations_df, MEASURES),
        volume_histogram=profile.histogram(observations_df, VOLUME),
        commonest_gaps=rhythm.commonest_gaps(features_df),
        trend_lines=rhythm.trend_lines(features_df, *LINE_ID),
        lag_pairs=rhythm.build_scatter_points(features_df, *LINE_ID, "station_id"),
    )


def _profile_raw_columns(csv_source: CsvSource, typed_df: DataFrame) -> DataFrame:
    """Return each column's loaded type and its raw counts, before rejecting lines or applying defaults."""
    types_df = literal_table(
        typed_df.sparkSession, typed_df.dtypes, "column_name string, data_type string"
    )
    return types_df.join(csv_lines.count_missing_values(csv_source), "column_name")


def _summarize_stations(features_df: DataFrame) -> DataFrame:
    volume = F.col(VOLUME)
    is_holiday = F.col("is_holiday")
    summary_stats = {
        "row_count": F.count("*"),
        "first_time": F.min("date_time"),
        "last_time": F.max("date_time"),
        "mean_volume": F.avg(volume),
        "std_volume": F.stddev_samp(volume),
        "normal_mean": F.avg(F.when(~is_holiday, volume)),
        "holiday_mean": F.avg(F.when(is_holiday, volume)),
    }
    correlations = {
        f"corr_{lag}": correlation(
            volume, F.col(f"lag_{lag}"), rhythm.is_valid_for_lag(lag)
        )
        for lag in windows.LAGS
    }
    return (
        features_df.groupBy("station_id")
        .agg(*alias_columns(summary_stats | correlations))
        .join(
            rhythm.get_most_common_gap(features_df, "station_id"), "station_id", "left"
        )
        .select("station_id", *summary_stats, "usual_gap_seconds", *correlations)
    )
