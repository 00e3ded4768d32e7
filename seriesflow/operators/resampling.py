"""Resample irregular readings to exactly one row per station and clock hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numbers import is_finite
from seriesflow.functions.times import hours_since_epoch, hour_start
from seriesflow.operators.ordering import Series, with_unbounded_windows
from seriesflow.session import get_shuffle_partitions
from seriesflow.sources.scratch import materialize

# Longer gaps, such as those caused by a mistyped year, are split into chunks and filled by multiple tasks.
HOURS_PER_PART = 10_000


def resample_hourly(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per hour from each station's first timestamp to its last, with `reading_count` and `gap_hours`.

    Each measure is the mean of its finite values in the hour. If there are none, it is linearly interpolated
    between the nearest hours with a value, or null if either side is missing. Only observed hours are sorted;
    each is then exploded to generate the missing hours that follow it.
    """
    means = (
        F.avg(F.when(is_finite(F.col(name).cast("double")), F.col(name))).alias(name)
        for name in measures
    )
    observed_df = materialize(
        readings.dropna(subset="date_time")
        .groupBy("station_id", hour_start(F.col("date_time")).alias("observed_at"))
        .agg(F.count("*").alias("readings"), *means)
        .withColumn("hour", hours_since_epoch(F.col("observed_at")))
    )
    points = {
        name: F.when(F.isnotnull(name), F.struct("hour", F.col(name).alias("value")))
        for name in measures
    }
    gaps_df = with_unbounded_windows(
        observed_df,
        Series(("hour",), ("station_id",)),
        previous={f"{name}_before": point for name, point in points.items()},
        following={f"{name}_after": point for name, point in points.items()}
        | {"next_hour": F.col("hour")},
    ).withColumn(
        "empty_hours", F.coalesce(F.col("next_hour") - F.col("hour") - 1, F.lit(0))
    )

    chunk_start = F.col("part")
    hour_offset = F.col("step")
    chunks_df = gaps_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), "empty_hours", F.lit(HOURS_PER_PART)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(readings.sparkSession),
        "station_id",
        F.col("hour") + chunk_start,
    )
    hourly_df = repartitioned_df.withColumn(
        "step",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + HOURS_PER_PART - 1, "empty_hours")
            )
        ),
    )

    def interpolate(name: str) -> Column:
        before = F.coalesce(points[name], f"{name}_before")
        after = F.col(f"{name}_after")
        weight = F.try_divide(
            F.col("hour") + hour_offset - before["hour"], after["hour"] - before["hour"]
        )
        interpolated = before["value"] + (after["value"] - before["value"]) * weight
        return F.coalesce(F.when(hour_offset == 0, F.col(name)), interpolated).alias(
            name
        )

    return hourly_df.select(
        "station_id",
        (
            F.col("observed_at") + F.make_dt_interval(F.lit(0), hour_offset.cast("int"))
        ).alias("hour_start"),
        F.when(hour_offset == 0, F.col("readings")).otherwise(0).alias("reading_count"),
        F.when(hour_offset == 0, 0).otherwise(F.col("empty_hours")).alias("gap_hours"),
        *map(interpolate, measures),
    )
