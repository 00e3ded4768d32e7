"""Scratch storage for intermediate results in the shared checkpoint directory, `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seriesflow.sources.files import get_fs_and_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/seriesflow/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back to avoid recomputing it.

    The result survives executor loss, allows column pruning on each read, and gives Spark accurate
    size statistics for join planning.
    """
    return _materialize_to_parquet(df, _scoped_folders.get([]))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it created."""
    outer_folders = _scoped_folders.get([])
    with scratch_scope(spark):
        return _materialize_to_parquet(compute(), outer_folders)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables written by `materialize` in this context and delete them on exit."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize_to_parquet(df: DataFrame, scratch_folders: list[str]) -> DataFrame:
    spark = df.sparkSession
    folder = new_scratch_path(spark, "rows")
    df.write.parquet(folder)
    scratch_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)
