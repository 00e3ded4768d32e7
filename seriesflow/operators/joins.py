"""Join and repartitioning helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.session import MAX_BROADCAST_BYTES, setting, get_shuffle_partitions

SPLIT_BYTES = 32 << 20
SALTS_PER_PARTITION = 4


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a stored table) without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return size_in_bytes(df) <= setting(df.sparkSession, MAX_BROADCAST_BYTES)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table of any size that has one row, or a small bounded number, per key.

    Rows are salted by ID, so a hot or null key is spread across all partitions. Each lookup
    row is replicated only for the salts that occur with its key.
    """
    salted_df = _with_salt(df, id_cols)
    return salted_df.join(
        _lookup_salted_keys(salted_df, lookup_df, join_keys), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a dimension or other typically small table with one row per key.

    Uses a broadcast join if the table is small enough and falls back to `salted_join` otherwise.
    """
    if is_broadcastable(dim_df):
        return df.join(F.broadcast(dim_df), list(join_keys), how)
    return salted_join(df, dim_df, join_keys, id_cols, how)


def join_dimensions(
    df: DataFrame,
    dimensions: Sequence[tuple[DataFrame, Sequence[str]]],
    id_cols: Sequence[str],
) -> DataFrame:
    """Left-join several tables, each on its own join keys, using the same strategy as `join_dimension`.

    A salted join scans its input twice. All salted keys come from the original `df`, so the number of
    scans doesn't double with each join.
    """
    joined_df = salted_df = _with_salt(df, id_cols)
    for dim_df, join_keys in dimensions:
        if is_broadcastable(dim_df):
            joined_df = joined_df.join(F.broadcast(dim_df), list(join_keys), "left")
        else:
            joined_df = joined_df.join(
                _lookup_salted_keys(salted_df, dim_df, join_keys),
                [*join_keys, "_salt"],
                "left",
            )
    return joined_df.drop("_salt")


def cross_join(df: DataFrame, other_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Cross-join with a typically small table, such as a list of models.

    `other_df` is broadcast if it is small enough. Otherwise `df` is hashed into buckets and `other_df`
    is replicated for each bucket.
    """
    can_broadcast = is_broadcastable(other_df)
    num_buckets = (
        1
        if can_broadcast
        else get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION
    )
    replicated_df = other_df.withColumn(
        "_group", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    bucketed_df = df.withColumn("_group", F.pmod(F.hash(*id_cols), F.lit(num_buckets)))
    return bucketed_df.join(
        F.broadcast(replicated_df) if can_broadcast else replicated_df.hint("merge"),
        "_group",
    ).drop("_group")


def repartition_if_needed(
    df: DataFrame, id_cols: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the source has too few input splits.

    The shuffle is skipped if the source is already large enough to use every core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if size_in_bytes(df if source is None else source) >= num_cores * SPLIT_BYTES:
        return df
    return df.repartition(num_cores, *id_cols)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _with_salt(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION
    return df.withColumn("_salt", F.pmod(F.xxhash64(*id_cols), F.lit(num_salts)))


def _lookup_salted_keys(
    salted_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
