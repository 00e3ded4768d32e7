"""Streaming daily aggregates, lags and moving averages that handle arbitrarily late readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.labels import holiday_flag
from seriesflow.operators import refresh
from seriesflow.operators.ordering import OBSERVATIONS
from seriesflow.operators.windows import HISTORY_COLUMNS
from seriesflow.schemas import VOLUME
from seriesflow.sources.keyed import KeyedTable
from seriesflow.sources.store import Store
from seriesflow.streaming.runner import REPLAY_BATCHES, replay_table

STATION_DAY_KEY = ["station_id", "day"]


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each station's daily traffic aggregates from a stream of observations."""
    store = replay_table(
        spark, data_dir, "observations", output, merge_daily_traffic, batches
    )
    daily_df = (
        get_daily_traffic_table(store)
        .read()
        .withColumn("mean_volume", F.expr("volume_sum / reading_count"))
    )
    return daily_df.select(
        *STATION_DAY_KEY,
        "reading_count",
        "mean_volume",
        "min_volume",
        "max_volume",
        "is_holiday",
    )


def stream_series_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain lags and moving averages from a stream, recomputing rows affected by late readings."""
    store = replay_table(
        spark, data_dir, "observations", output, merge_series_features, batches
    )
    return (
        get_features_table(store)
        .read()
        .select("obs_id", "station_id", "date_time", *HISTORY_COLUMNS)
    )


def merge_daily_traffic(store: Store, observations: DataFrame) -> None:
    """Merge observations into the `daily_traffic` aggregates, upserting only the affected days."""
    table = get_daily_traffic_table(store)
    partial_aggregates = observations.dropna(subset=["date_time", VOLUME]).select(
        "station_id",
        F.col("date_time").cast("date").alias("day"),
        F.lit(1).alias("reading_count"),
        *(
            F.col(VOLUME).alias(name)
            for name in ("volume_sum", "min_volume", "max_volume")
        ),
        holiday_flag(F.col("holiday")).alias("is_holiday"),
    )
    if table.exists:
        partial_aggregates = partial_aggregates.unionByName(
            table.rows_for(partial_aggregates)
        )
    table.merge(
        partial_aggregates.groupBy(*STATION_DAY_KEY).agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("volume_sum").alias("volume_sum"),
            F.min("min_volume").alias("min_volume"),
            F.max("max_volume").alias("max_volume"),
            F.max("is_holiday").alias("is_holiday"),
        )
    )


def merge_series_features(store: Store, observations: DataFrame) -> None:
    """Merge observations into `features` and recompute the rows whose lookback windows they affect."""
    table = get_features_table(store)
    dated_df = observations.filter("date_time IS NOT NULL")
    if table.exists:
        inserts = dated_df.withColumn("removed", F.lit(False))
        changes = refresh.feature_changes(
            table.read(), store.read("day_counts"), inserts, OBSERVATIONS
        )
        table.merge(changes.drop("change"))
    else:
        table.reset(refresh.feature_table(dated_df, OBSERVATIONS))
    store.append(day_counts=refresh.rows_per_day(dated_df, OBSERVATIONS))
    store.tidy("day_counts")


def get_daily_traffic_table(store: Store) -> KeyedTable:
    """Return the table maintained by `merge_daily_traffic`."""
    return KeyedTable(store, "daily_traffic", ["day", "station_id"])


def get_features_table(store: Store) -> KeyedTable:
    """Return the table maintained by `merge_series_features`."""
    # Including the timestamp in the key lets time filters be pushed down to both the base and pending row scans.
    return KeyedTable(store, "features", OBSERVATIONS.order)
