"""Embed small driver-side tables, such as weights or scores, in the query plan as literals.

Unlike `createDataFrame`, this does not require Python on the executors.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(rows: Iterable[Sequence], schema_ddl: str) -> Column:
    """Build a literal array with one struct per row, using a DDL schema such as `name string, n int`."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_rows(rows, schema_ddl))
    )


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_table(spark, [], schema_ddl)
