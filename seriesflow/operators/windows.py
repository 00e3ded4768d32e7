"""Window functions for time series: lags, moving averages and time gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.functions.columns import alias_columns
from seriesflow.functions.times import hours_since_epoch, hour_start, seconds_between
from seriesflow.operators.ordering import Frame, Series, with_bounded_windows
from seriesflow.schemas import VOLUME

# An hour, a day, a week and a month of hourly readings.
LAGS = (1, 24, 168, 720)
# A day and a week of hourly readings.
MOVING_AVG_WINDOWS = (24, 168)

LAG_COLUMNS = tuple(f"lag_{offset}" for offset in LAGS)
MOVING_AVG_COLUMNS = tuple(f"ma_{size}" for size in MOVING_AVG_WINDOWS)
HISTORY_COLUMNS = (*LAG_COLUMNS, *MOVING_AVG_COLUMNS)
MAX_LOOKBACK = max(*LAGS, *MOVING_AVG_WINDOWS)

BLOCK_HOURS = 8 * MAX_LOOKBACK


def build_lag_columns(
    frame: Frame, offsets: Sequence[int] = LAGS, value: str = VOLUME
) -> dict[str, Column]:
    """Build a `lag_k` column for each offset k. Offsets are in rows, not hours."""
    return {
        f"lag_{offset}": F.lag(value, offset).over(frame.window) for offset in offsets
    }


def moving_average(
    window: WindowSpec, size: int, least: int, value: str = VOLUME
) -> Column:
    """Return the mean of an integer column over the last `size` rows, including the current row.

    The result is null with fewer than `least` non-null values. Spark re-aggregates a sliding frame for
    every row, whereas subtracting two cumulative sums costs the same for any size and is exact for
    integers. Each sum uses its own frame because lagging a cumulative sum would need a second pass.
    """

    def cumulative(agg_expr: Column, end_offset: int) -> Column:
        return F.coalesce(
            agg_expr.over(window.rowsBetween(Window.unboundedPreceding, end_offset)),
            F.lit(0),
        )

    def rolling(agg_expr: Column) -> Column:
        return cumulative(agg_expr, Window.currentRow) - cumulative(agg_expr, -size)

    count = rolling(F.count(value))
    return F.when(count >= least, rolling(F.sum(value)) / count)


def moving_averages(
    frame: Frame,
    sizes: Sequence[int] = MOVING_AVG_WINDOWS,
    partial: bool = False,
    value: str = VOLUME,
) -> dict[str, Column]:
    """Build an `ma_n` column for each window size n, requiring a full window unless `partial` is set."""
    return {
        f"ma_{size}": moving_average(frame.window, size, 1 if partial else size, value)
        for size in sizes
    }


def gaps(frame: Frame, time: str = "date_time") -> dict[str, Column]:
    """Build `gap_seconds`, the number of whole seconds since the previous row."""
    return {"gap_seconds": seconds_between(F.lag(time).over(frame.window), F.col(time))}


def with_lags(
    df: DataFrame, series: Series, offsets: Sequence[int] = LAGS
) -> DataFrame:
    """Add lag columns for traffic volume."""
    return with_bounded_windows(
        df, series, lambda frame: build_lag_columns(frame, offsets), max(offsets)
    )


def with_gaps(df: DataFrame, series: Series) -> DataFrame:
    """Add the time since the previous row as `gap_seconds`."""
    return with_bounded_windows(df, series, gaps, reach=1)


def with_history_features(df: DataFrame, series: Series) -> DataFrame:
    """Add four volume lags and two full-window moving averages, null where history is too short."""
    return with_bounded_windows(
        df,
        series,
        lambda frame: build_lag_columns(frame) | moving_averages(frame),
        MAX_LOOKBACK,
    )


def build_hourly_features(readings_df: DataFrame) -> DataFrame:
    """Resample to one row per station and hour, with time-based lags and averages of prior hours.

    Only `volume` uses the current hour's readings, so the other columns can forecast it without leakage.
    Windows are partitioned by station and `BLOCK_HOURS` block, each with a copy of its lookback rows.
    """
    hourly_df = (
        readings_df.dropna(subset=["date_time", VOLUME])
        .groupBy("station_id", hour_start(F.col("date_time")).alias("hour_start"))
        .agg(F.avg(VOLUME).alias("volume"))
        .withColumn("_hour", hours_since_epoch(F.col("hour_start")))
    )
    own_block = F.floor(F.col("_hour") / BLOCK_HOURS)
    last_overlap_block = F.floor((F.col("_hour") + MAX_LOOKBACK) / BLOCK_HOURS)
    hourly_window = Window.partitionBy("station_id", "_block").orderBy("_hour")

    def prior_sum(value: Column, hours: int) -> Column:
        def cumulative_sum(end_offset: int) -> Column:
            frame = hourly_window.rangeBetween(Window.unboundedPreceding, end_offset)
            return F.coalesce(F.sum(value).over(frame), F.lit(0))

        return cumulative_sum(-1) - cumulative_sum(-hours - 1)

    def prior_mean(hours: int) -> Column:
        # Sum integer and fractional parts separately to avoid precision loss in long cumulative sums.
        integer_part = F.floor("volume")
        total = prior_sum(integer_part, hours) + prior_sum(
            F.col("volume") - integer_part, hours
        )
        return F.try_divide(total, prior_sum(F.lit(1), hours))

    history_features = {
        **{
            f"lag_{k}": F.max("volume").over(hourly_window.rangeBetween(-k, -k))
            for k in LAGS
        },
        **{f"prior_ma_{n}": prior_mean(n) for n in MOVING_AVG_WINDOWS},
    }
    calendar_features = {
        "hour_of_day": F.hour("hour_start"),
        "day_of_week": F.weekday("hour_start"),
    }
    return (
        hourly_df.withColumn(
            "_block", F.explode(F.sequence(own_block, last_overlap_block))
        )
        .withColumns(history_features)
        .filter(F.col("_block") == own_block)
        .select(
            "station_id",
            "hour_start",
            "volume",
            *history_features,
            *alias_columns(calendar_features),
        )
    )
