"""Helpers for adding result columns to a document DataFrame, regardless of its other columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.joins import is_broadcastable

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def document_key() -> Column:
    """Build a composite document key that tolerates null or duplicate ids. Keys sort by id, nulls first."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(doc_id, "text").alias("digest"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a `doc` key and a `row` struct, avoiding name collisions with intermediate columns."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def join_by_key(
    docs: DataFrame, lookup_df: DataFrame, how: str, join_key: str = "doc"
) -> DataFrame:
    """Join documents to a materialized table that has at most one row per document key.

    Broadcasts the table if it is small enough. Otherwise uses a shuffle hash join, which shuffles the text
    once and avoids a sort. No salting is needed, since every document has its own key.
    """
    return docs.join(
        lookup_df.hint("broadcast" if is_broadcastable(lookup_df) else "shuffle_hash"),
        join_key,
        how,
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same names.

    The struct is evaluated in a single-row generator so the optimizer doesn't inline it into downstream filters.
    """
    temp_name = f"result_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = {
        name: F.col(temp_name)[name]
        for name in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_name)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
