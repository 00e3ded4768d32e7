"""SparkSession helpers and library configuration."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHORT_SERIES_ROWS = "spark.seriesflow.shortSeriesRows"
MAX_BLOCK_ROWS = "spark.seriesflow.maxBlockRows"
MAX_BROADCAST_BYTES = "spark.seriesflow.maxBroadcastBytes"

_DEFAULTS = {
    SHORT_SERIES_ROWS: 20_000,
    MAX_BLOCK_ROWS: 10_000_000,
    MAX_BROADCAST_BYTES: 4 << 20,
}


def create_local_session(
    cores: int | str = "*", memory: str = "16g", partitions: int = 8
) -> SparkSession:
    """Get or create a local session tuned for small files, with the Spark UI disabled."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("seriesflow")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def setting(spark: SparkSession, key: str) -> int:
    """Return a `spark.seriesflow.*` config value from the session, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run a Spark action for each item in a thread pool so that the jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
