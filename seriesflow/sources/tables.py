"""Readers for the input tables.

A data directory has one Parquet file or folder per table, named `<table>.parquet`. A job's output location
can also be used as a data directory for the tables published there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesflow.functions.literals import empty_table
from seriesflow.functions.times import TimestampLike
from seriesflow.operators.reads import between
from seriesflow.operators.star import StarSchema
from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.sources import files, monthly
from seriesflow.sources.loose_files import LooseFiles
from seriesflow.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if store := _find_store_with_table(spark, data_dir, name):
        return _conform_to_schema(store.read(name), name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_between(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Read rows from `start` to `end` inclusive, pruning partitions if the table is partitioned by month."""
    if (
        store := _find_store_with_table(spark, data_dir, name)
    ) and monthly.is_partitioned_by_month(store, name):
        return _conform_to_schema(monthly.read_range(store, name, start, end), name)
    return between(read_table(spark, data_dir, name), start, end)


def read_latest_partition(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the latest partition if the table is partitioned by month, otherwise the whole table."""
    if (
        store := _find_store_with_table(spark, data_dir, name)
    ) and monthly.is_partitioned_by_month(store, name):
        return _conform_to_schema(monthly.read_latest_month(store, name), name)
    return read_table(spark, data_dir, name)


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact table and its two dimensions."""
    store = _find_store_with_table(spark, data_dir, "traffic_records")
    last_id = store.notes.get("last_id") if store else None
    return StarSchema(
        *(read_table(spark, data_dir, name) for name in StarSchema.TABLE_NAMES), last_id
    )


def read_star_or_empty(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the existing star schema, or return empty tables for an initial load."""
    fact_table = "traffic_records"
    if files.exists(spark, table_path(data_dir, fact_table)) or _find_store_with_table(
        spark, data_dir, fact_table
    ):
        return read_star(spark, data_dir)
    return StarSchema(
        *(empty_table(spark, TABLE_SCHEMAS[name]) for name in StarSchema.TABLE_NAMES)
    )


def read_dated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations with a non-null timestamp, which is needed to order them in a station's series."""
    return read_table(spark, data_dir, "observations").filter("date_time IS NOT NULL")


def read_deduplicated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a log or staged batch, deduplicating on the first column to drop redelivered rows."""
    df = read_table(spark, data_dir, name)
    return df.dropDuplicates(df.columns[:1])


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame | LooseFiles:
    """Read incoming CSV files from the `csv_files` table, falling back to the `*.csv` files under the path."""
    if files.exists(spark, table_path(data_dir, "csv_files")):
        return read_table(spark, data_dir, "csv_files")
    return LooseFiles.under(spark, str(data_dir))


def _find_store_with_table(
    spark: SparkSession, data_dir: str, name: str
) -> Store | None:
    if files.exists(spark, table_path(data_dir, name)):
        return None
    return store if name in (store := Store(spark, data_dir)) else None


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    if missing_columns := [column for column in columns if column not in df.columns]:
        raise ValueError(
            f"the stored table '{name}' cannot serve as input: it lacks {missing_columns}"
        )
    return df.select(*columns)
