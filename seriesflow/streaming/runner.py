"""Apply a merge function to each micro-batch of a stream with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesflow.operators.joins import SPLIT_BYTES, size_in_bytes
from seriesflow.schemas import TABLE_SCHEMAS
from seriesflow.sources.files import exists, list_names, get_path_version
from seriesflow.sources.scratch import scratch_scope
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
SMALL_FILE_BYTES = 256 << 10
# By default Spark silently skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

MergeFn = Callable[[Store, DataFrame], None]


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using an input table's schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(folder)


def start(
    stream: DataFrame, output: str, merge_fn: MergeFn, **trigger
) -> StreamingQuery:
    """Start a streaming query that merges each micro-batch into the store at `output`.

    Each batch's writes are committed together with its batch id. On restart, Spark replays the last
    batch, which is skipped if it was already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output)
        if batch_id > store.notes.get("batch", -1):
            with scratch_scope(store.spark):
                merge_fn(store, batch_df)
            store.commit(batch=batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{output}/_checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str | None,
    merge_fn: MergeFn,
    batches: int,
) -> Store:
    """Replay a stored table through `merge_fn` in about `batches` micro-batches and return the output store.

    A table with enough files is streamed in place, and later runs pick up newly added files. Otherwise it
    is first copied into files range-partitioned by id. Because the stream reads that copy, later runs
    raise an error if the source table has changed.
    """
    store = Store(spark, output)
    source = table_path(data_dir, table)
    if "copied_version" in store.notes and store.notes[
        "copied_version"
    ] != _get_table_version(spark, data_dir, table):
        raise ValueError(
            f"{table} has changed since it was streamed to {store.location}; use a new output"
        )
    if "source" not in store.notes:
        file_names = _list_data_files(spark, source)
        if len(file_names) < max(batches, 2):
            store.notes["copied_version"] = _get_table_version(spark, data_dir, table)
            source, file_names = split_into_files(
                store, read_table(spark, data_dir, table), batches
            )
        store.commit(source=source, files=len(file_names))
    files_per_batch = max(1, math.ceil(store.notes["files"] / batches))
    stream = read_parquet_stream(spark, store.notes["source"], table, files_per_batch)
    start(stream, store.location, merge_fn, availableNow=True).awaitTermination()
    return Store(spark, store.location)


def split_into_files(
    store: Store, df: DataFrame, batches: int
) -> tuple[str, list[str]]:
    """Copy a table into at least `batches` files and return the folder and the file names in id order."""
    batch_bytes = size_in_bytes(df) / batches
    parallelism = store.spark.sparkContext.defaultParallelism
    files_per_batch = max(
        1, min(parallelism, batch_bytes // SMALL_FILE_BYTES), batch_bytes // SPLIT_BYTES
    )
    num_files = batches * int(files_per_batch)
    folder = f"{store.location}/{store.new_part('arrivals')}"
    df.repartitionByRange(num_files, df.columns[0]).write.parquet(folder)
    return folder, _list_data_files(store.spark, folder)


def _get_table_version(spark: SparkSession, data_dir: str, table: str) -> list:
    path = table_path(data_dir, table)
    return (
        get_path_version(spark, path)
        if exists(spark, path)
        else Store(spark, data_dir).folders(table)
    )


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]
