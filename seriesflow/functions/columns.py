"""Helpers for building multi-column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*alias_columns(fields))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return all_of(F.isnotnull(name) for name in column_names)


def format_failed_checks(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the failed checks, or an empty string if none failed."""
    return F.concat_ws(
        ",",
        *(F.when(failure_conditions[name], name) for name in sorted(failure_conditions))
    )


def with_expensive_columns(
    df: DataFrame, columns: Mapping[str, Column], batch_size: int = 3
) -> DataFrame:
    """Add expensive columns in small batches, evaluating each batch in a single-row generator.

    Unlike a projection, a generator is not inlined into every downstream filter or join. It also gets
    its own codegen method, which matters because the JVM only JIT-compiles methods under 8,000 bytes.
    """
    names = list(columns)
    for start in range(0, len(names), batch_size):
        batch = {name: columns[name] for name in names[start : start + batch_size]}
        df = df.select("*", F.inline(F.array(named_struct(batch))))
    return df
