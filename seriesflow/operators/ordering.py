"""Skew-tolerant window operations for series of any length.

A plain window sends an entire series to one task, which fails when one station holds a third of the
table or when the table is a single series. These operators first count the rows per series. If none
exceeds one shuffle partition's share of the rows, or a fixed limit, they use a plain window. Otherwise:

1. A bounded sample of sort keys provides boundaries that split the sort order into ranges called *cells*.
   The keys include the tie-breaker, so even a large group of rows with the same timestamp is split.
2. A single aggregation summarizes each cell of the long series. The number of boundaries limits the
   size of that summary, so it is broadcast.
3. Windows run within *blocks* of adjacent cells, and the summary supplies values from outside the block.

The rows are shuffled and sorted once either way. Sampling affects only how balanced the blocks are,
never the results, and the boundaries are literals, so a retried task sees the same rows. The input is
read more than once: materialize it first if it is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from seriesflow.functions.columns import (
    alias_columns,
    all_of,
    any_of,
    with_expensive_columns,
)
from seriesflow.functions.numbers import integer_divide
from seriesflow.session import (
    MAX_BLOCK_ROWS,
    SHORT_SERIES_ROWS,
    setting,
    get_shuffle_partitions,
)

# More blocks balance the tasks and more cells reduce overlap between blocks, but both need more boundaries.
MIN_BLOCKS = 4
BLOCKS_PER_PARTITION = 2
CELLS_PER_BLOCK = 14
MAX_BOUNDARIES = 2**18 - 1
# Using every sampled key as a boundary gives very uneven cell sizes; using every eighth evens them out.
SAMPLES_PER_BOUNDARY = 8
# Target rows per task: filling both forward and backward keeps two sorted copies of a task's rows.
UNBOUNDED_WINDOW_TASK_ROWS = 1_000_000
# With this many samples per range, range sizes vary by about 10%.
SAMPLES_PER_RANGE = 100

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Series:
    """The partition `keys` and ascending sort `order` that define a series. `order` must break all ties."""

    order: tuple[str, ...]
    keys: tuple[str, ...] = ()

    @classmethod
    def per_station(cls, *tie_breakers: str) -> "Series":
        """Define one series per station, ordered by timestamp."""
        return cls(order=("date_time", *tie_breakers), keys=("station_id",))

    @property
    def merged(self) -> "Series":
        """A single global series with the same sort order."""
        return Series(self.order)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, *self.order)


OBSERVATIONS = Series.per_station("obs_id")
RECORDS = Series.per_station("record_id")
DOCUMENTS = Series.per_station("doc_id")


class Frame(NamedTuple):
    """Window context for a row: the lookback window spec, its zero-based position and the series length."""

    window: WindowSpec
    position: Column
    length: Column

    @classmethod
    def of_short(cls, series: Series) -> "Frame":
        """Build a frame from a plain window, for series known to fit in one task."""
        series_window = Window.partitionBy(*series.keys)
        window = series_window.orderBy(*series.order)
        return cls(window, _row_index(window), F.count("*").over(series_window))


class _SizeStats(NamedTuple):
    total: int
    longest: int
    ceiling: int
    partitions: int


class _Cells(NamedTuple):
    rows: DataFrame
    longest_uncut: int
    block_rows: int
    partitions: int


def with_bounded_windows(
    df: DataFrame,
    series: Series,
    build_columns: Callable[[Frame], Mapping[str, Column]],
    reach: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Add window columns that look back at most `reach` rows.

    Each block of a long series also gets a copy of the cells covering the preceding `reach` rows. These
    copies provide lookback history and are dropped afterwards. For a series without keys, pass a known
    row `count` to skip counting.
    """
    cells = _split_into_cells(df, series, _compute_size_stats(df, series, count))
    if cells is None:
        return df.withColumns(dict(build_columns(Frame.of_short(series))))

    spans_df = _with_spans(cells, series)
    start = F.coalesce("_start", F.lit(0))
    primary_block = integer_divide(start, cells.block_rows)
    last_block = (
        integer_divide(F.col("_end") + (reach - 1), cells.block_rows)
        if reach
        else primary_block
    )
    replicated_df = spans_df.withColumn(
        "_block",
        F.explode(F.sequence(primary_block, F.coalesce(last_block, primary_block))),
    )

    # Assign each series' blocks to partitions round-robin; hashing so few blocks would cause skew.
    round_robin_index = F.col("_block") + F.hash(F.lit(0), *series.keys)
    partitioned_df = replicated_df.withColumn(
        "_partition", F.pmod(round_robin_index, F.lit(cells.partitions)).cast("int")
    )
    partitioned_df = partitioned_df.repartitionById(cells.partitions, "_partition")

    block_window = Window.partitionBy(*series.keys, "_block", "_partition")
    window = block_window.orderBy(*series.order)
    position = F.first(start).over(_cumulative_frame(window)) + _row_index(window)
    window_cols = dict(
        build_columns(
            Frame(
                window, position, F.coalesce("_length", F.count("*").over(block_window))
            )
        )
    )
    result_df = partitioned_df.withColumns(window_cols).filter(
        F.col("_block") == primary_block
    )
    return result_df.select(*dict.fromkeys([*df.columns, *window_cols]))


def with_position(
    df: DataFrame,
    series: Series,
    name: str = "position",
    first: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each series, starting at `first`."""
    return with_bounded_windows(
        df, series, lambda frame: {name: frame.position + first}, count=count
    )


def build_position_predicates(
    df: DataFrame,
    sort_cols: Sequence[str],
    positions: Sequence[int],
    count: int | None = None,
) -> list[Column]:
    """Build one predicate per position, matching rows at or after it in the global sort order.

    Only the cells containing those positions are sorted, which is much cheaper than numbering every row.
    """
    series = Series(tuple(sort_cols))
    cells = _split_into_cells(df, series, _compute_size_stats(df, series, count))
    if cells is None:
        indexed_df = df.withColumn("_place", Frame.of_short(series).position)
    else:
        contains_position = any_of(
            F.expr(f"_start <= {pos} AND {pos} < _end") for pos in positions
        )
        global_position = F.col("_start") + _row_index(
            Window.partitionBy("_cell").orderBy(*sort_cols)
        )
        indexed_df = (
            _with_spans(cells, series)
            .filter(contains_position)
            .withColumn("_place", global_position)
        )
    sort_key = F.struct(*sort_cols)
    key_schema = df.select(*sort_cols).schema
    boundary_df = indexed_df.filter(F.col("_place").isin(*positions))
    keys_by_position = dict(
        boundary_df.select(
            "_place", F.to_json(sort_key, _MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
    )
    return [
        (
            sort_key
            >= F.from_json(
                F.lit(keys_by_position[pos]), key_schema, _MICROSECOND_TIMESTAMP_OPTIONS
            )
            if pos in keys_by_position
            else F.lit(False)
        )
        for pos in positions
    ]


def repartition_by_sampled_ranges(
    df: DataFrame, sort_cols: Sequence[str], source: DataFrame
) -> DataFrame:
    """Range-partition `df` using boundaries sampled from a `source` with the same sort keys.

    Spark's built-in range partitioning samples `df` itself, which computes it twice.
    """
    series = Series(tuple(sort_cols))
    stats = _compute_size_stats(source, series)
    num_ranges = max(
        1,
        min(
            stats.partitions,
            stats.total // max(1, setting(df.sparkSession, SHORT_SERIES_ROWS)),
        ),
    )
    num_samples = min(stats.total, MAX_BOUNDARIES // 2, num_ranges * SAMPLES_PER_RANGE)
    sample, series_hashes = _sample_boundaries(
        source, series, num_samples / max(1, stats.total), 0
    )
    boundaries = [
        sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample
    ]
    return (
        _with_cell(df, series, boundaries, series_hashes)
        .repartitionById(num_ranges, "_cell")
        .drop("_cell")
    )


def with_unbounded_windows(
    df: DataFrame,
    series: Series,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns with unbounded lookback or lookahead within each series.

    `totals` gives the running sum over all preceding rows, or 0 if there are none. `previous` and
    `following` give the nearest non-null value before and after the row. The current row is always excluded.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}

    def build_window_columns(
        window: WindowSpec, sort_cols: tuple[str, ...], values: Mapping
    ) -> dict[str, Column]:
        preceding_window = _cumulative_frame(window.orderBy(*sort_cols), -1)
        following_window = _cumulative_frame(
            window.orderBy(*map(F.desc, sort_cols)), -1
        )
        return {
            **{
                name: F.coalesce(F.sum(values[name]).over(preceding_window), F.lit(0))
                for name in totals
            },
            **{
                name: F.last(values[name], True).over(preceding_window)
                for name in previous
            },
            **{
                name: F.last(values[name], True).over(following_window)
                for name in following
            },
        }

    values = {**totals, **previous, **following}
    series_window = Window.partitionBy(*series.keys)
    stats = _compute_size_stats(df, series, task_rows=UNBOUNDED_WINDOW_TASK_ROWS)

    def repartition_if_large(input_df: DataFrame, *keys: str) -> DataFrame:
        return (
            input_df.repartition(stats.partitions, *keys)
            if stats.total > stats.ceiling
            else input_df
        )

    cells = _split_into_cells(df, series, stats)
    if cells is None:
        return repartition_if_large(df, *series.keys).withColumns(
            build_window_columns(series_window, series.order, values)
        )

    def sort_key_if_not_null(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*series.order))

    cell_aggs = {
        **{f"_in_{name}": F.sum(value) for name, value in totals.items()},
        **{
            f"_in_{name}": F.max_by(value, sort_key_if_not_null(value))
            for name, value in previous.items()
        },
        **{
            f"_in_{name}": F.min_by(value, sort_key_if_not_null(value))
            for name, value in following.items()
        },
    }
    cross_cell_cols = build_window_columns(
        series_window, ("_cell",), {name: f"_in_{name}" for name in values}
    )
    enriched_df = _with_summary(
        cells,
        series,
        cell_aggs,
        {f"_out_{name}": col for name, col in cross_cell_cols.items()},
    )
    within_cell_cols = build_window_columns(
        Window.partitionBy(*series.keys, "_cut_cell"), series.order, values
    )
    return repartition_if_large(enriched_df, *series.keys, "_cut_cell").select(
        *df.columns,
        *(
            (within_cell_cols[name] + F.coalesce(f"_out_{name}", F.lit(0))).alias(name)
            for name in totals
        ),
        *(
            F.coalesce(within_cell_cols[name], f"_out_{name}").alias(name)
            for name in (*previous, *following)
        ),
    )


def _cumulative_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _row_index(window: WindowSpec) -> Column:
    return F.row_number().over(window).cast("bigint") - 1


def _compute_size_stats(
    df: DataFrame, series: Series, count: int | None = None, task_rows: float = math.inf
) -> _SizeStats:
    """Compute the row count, longest series length, per-task row limit and partition count to stay within it."""
    if series.keys:
        lengths_df = df.groupBy(*series.keys).count()
        total_rows, max_series_rows = (
            lengths_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
    else:
        total_rows = max_series_rows = df.count() if count is None else count
    max_task_rows = min(task_rows, setting(df.sparkSession, MAX_BLOCK_ROWS))
    return _SizeStats(
        total_rows,
        max_series_rows,
        max_task_rows,
        max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(total_rows / max_task_rows),
        ),
    )


def _split_into_cells(
    df: DataFrame, series: Series, stats: _SizeStats
) -> _Cells | None:
    """Assign each row a `_cell`, or return None if no series is long enough to need splitting."""
    total_rows, max_series_rows, max_task_rows, num_partitions = stats
    short_series_rows = min(max_task_rows, setting(df.sparkSession, SHORT_SERIES_ROWS))
    split_threshold = max(short_series_rows, math.ceil(total_rows / num_partitions))
    if max_series_rows <= split_threshold:
        return None

    block_rows = math.ceil(
        max(
            short_series_rows / MIN_BLOCKS,
            total_rows / num_partitions / BLOCKS_PER_PARTITION,
        )
    )
    num_blocks = math.ceil(total_rows / block_rows)
    num_boundaries = min(total_rows, MAX_BOUNDARIES // 2, num_blocks * CELLS_PER_BLOCK)
    samples_per_boundary = min(
        SAMPLES_PER_BOUNDARY, min(total_rows, MAX_BOUNDARIES // 2) // num_boundaries
    )
    sample, series_hashes = _sample_boundaries(
        df, series, num_boundaries * samples_per_boundary / total_rows, block_rows
    )
    return _Cells(
        _with_cell(df, series, sample[::samples_per_boundary], series_hashes),
        split_threshold,
        block_rows,
        min(num_blocks, num_partitions),
    )


def _sample_boundaries(
    df: DataFrame, series: Series, fraction: float, block_rows: int
) -> tuple[list[str], list[int]]:
    """Return a sorted sample of sort keys as JSON, and their distinct `_series_hash` values.

    Series estimated to be smaller than half a block are excluded.
    """
    sample_df = (
        df.select(*series.columns).sample(fraction, seed=0).limit(MAX_BOUNDARIES)
    )
    by_series_df = sample_df.groupBy(*series.keys).agg(
        F.collect_list(F.struct(*series.columns)).alias("cuts")
    )
    large_series_df = by_series_df.filter(F.size("cuts") >= fraction * block_rows / 2)
    sorted_keys = F.sort_array(F.flatten(F.collect_list("cuts")))
    json_keys = F.transform(
        sorted_keys, lambda key: F.to_json(key, _MICROSECOND_TIMESTAMP_OPTIONS)
    )
    return tuple(
        large_series_df.agg(json_keys, F.collect_set(_series_hash(series))).first()
    )


def _series_hash(series: Series) -> Column:
    """Hash the partition keys, giving the same value for all rows in a series."""
    return F.xxhash64(F.lit(0), *series.keys)


def _with_cell(
    df: DataFrame,
    series: Series,
    boundaries: Sequence[str],
    series_hashes: Sequence[int],
) -> DataFrame:
    """Add `_cell`, the number of boundaries at or below the row's sort key.

    A series without boundaries skips the search and is assigned to cell 0.

    The binary search uses one projection per step so that it stays in generated code. Each step includes
    only the boundaries it can visit, so each boundary appears once in the plan. An optimization barrier
    keeps the optimizer from inlining the steps into one expression that doubles in size with each step.
    """
    boundaries_type = ArrayType(df.select(*series.columns).schema)
    search_index = F.col("_found")
    sort_key = F.when(
        _series_hash(series).isin(*series_hashes), F.struct(*series.columns)
    )
    df = df.withColumns({"_key": sort_key, "_found": F.lit(0)})
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        step_boundaries = F.from_json(
            F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"),
            boundaries_type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        in_upper_half = F.col("_key") >= F.get(step_boundaries, search_index)
        df = df.withColumn(
            "_found",
            F.shiftleft(search_index, 1) + F.when(in_upper_half, 1).otherwise(0),
        )
    return with_expensive_columns(df, {"_cell": search_index}).drop("_key", "_found")


def _with_spans(cells: _Cells, series: Series) -> DataFrame:
    """Add each cell's position range, [`_start`, `_end`), to the rows of long series."""
    end = F.sum("_rows").over(Window.partitionBy(*series.keys).orderBy("_cell"))
    return _with_summary(
        cells, series, {}, {"_start": end - F.col("_rows"), "_end": end}
    )


def _with_summary(
    cells: _Cells,
    series: Series,
    cell_aggs: Mapping[str, Column],
    cross_cell_cols: Mapping[str, Column],
) -> DataFrame:
    """Join each cell's summary (`_cut_cell`, `_length` and `cross_cell_cols`) to the rows of long series.

    `cell_aggs` aggregates the rows of each cell, and `cross_cell_cols` holds window expressions over those
    aggregates. There are fewer long series than partitions, so the broadcast summary has at most one row
    per boundary plus one per partition.
    """
    aggregated_df = cells.rows.groupBy(*series.keys, "_cell").agg(
        F.count("*").alias("_rows"), *alias_columns(cell_aggs)
    )
    summary_df = aggregated_df.select(
        *(F.col(key).alias(f"_cut_{key}") for key in series.keys),
        F.col("_cell").alias("_cut_cell"),
        F.sum("_rows").over(Window.partitionBy(*series.keys)).alias("_length"),
        *alias_columns(cross_cell_cols),
    ).filter(F.col("_length") > cells.longest_uncut)
    join_key_pairs = [
        *((key, f"_cut_{key}") for key in series.keys),
        ("_cell", "_cut_cell"),
    ]
    join_condition = all_of(
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in join_key_pairs
    )
    return cells.rows.join(F.broadcast(summary_df), join_condition, "left")
