"""Tables partitioned by calendar month and sorted for data skipping.

This layout replaces database indexes: time range queries prune monthly partitions, and within a
partition Parquet statistics let filters on the sort columns skip row groups.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.times import TimestampLike, format_year_month
from seriesflow.operators.reads import between
from seriesflow.sources.store import Store


def is_partitioned_by_month(store: Store, table: str) -> bool:
    """Return whether a stored table is partitioned by month."""
    return store.partition_column(table) == "period"


def collect_months(df: DataFrame) -> set[str]:
    """Collect the distinct year-month values of `date_time` to the driver."""
    return {
        month
        for (month,) in df.select(format_year_month(F.col("date_time")))
        .distinct()
        .collect()
    }


def overwrite_months(
    store: Store,
    table: str,
    df: DataFrame,
    sort_cols: Sequence[str],
    replaced: Collection[str] = (),
) -> None:
    """Overwrite the monthly partitions present in `df`, plus those in `replaced`, which may end up empty.

    `sort_cols` should end with a unique column so that a skewed month or hour is spread across many files.
    """
    period_df = df.withColumn("period", format_year_month(F.col("date_time")))
    sorted_df = period_df.repartitionByRange("period", *sort_cols).sortWithinPartitions(
        "period", *sort_cols
    )
    store.replace_partitions(table, sorted_df, "period", replaced)


def read_range(
    store: Store, table: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Read rows from `start` to `end` inclusive, scanning only the matching monthly partitions."""
    start_month, end_month = (
        datetime.fromisoformat(str(bound)).isoformat()[:7] for bound in (start, end)
    )
    return between(
        store.read(table, lambda month: start_month <= month <= end_month), start, end
    )


def read_latest_month(store: Store, table: str) -> DataFrame:
    """Read the latest non-empty monthly partition, which contains the most recent row."""
    latest_month = max(
        (folder.rpartition("=")[2] for folder in store.folders(table)), default=None
    )
    return store.read(table, lambda month: month == latest_month)
