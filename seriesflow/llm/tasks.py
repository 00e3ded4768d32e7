"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from seriesflow.sources.shipping import ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def batch_column(
    spark: SparkSession,
    func_factory: Callable[[], Callable],
    input_col: Column,
    return_type: str,
) -> Column:
    """Apply a vectorized function to a column as an Arrow UDF.

    `func_factory` runs once per task and returns a function that maps an Arrow array to the same number of values.
    """
    _configure_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    func_cache: list[Callable] = []

    def compute(batch: pa.Array) -> pa.Array:
        if not func_cache:
            func_cache.append(func_factory())
        return pa.array(func_cache[0](batch), arrow_type)

    return F.arrow_udf(compute, spark_type)(input_col)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    max_rows: int = sys.maxsize,
) -> DataFrame:
    """Apply `func` to each batch of at most `max_rows` rows. It returns any number of rows as a dict of columns."""
    _configure_session(df.sparkSession)
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                yield pa.RecordBatch.from_pydict(
                    func(batch[start : start + max_rows]), arrow_schema
                )

    return df.mapInArrow(compute, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and decoding invalid UTF-8 as the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured, and ship this library to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_library(spark.sparkContext)
