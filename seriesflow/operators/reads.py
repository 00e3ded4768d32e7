"""Time-based queries over facts and documents, for a single request or a batch of requests."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.numbers import integer_divide
from seriesflow.functions.times import TimestampLike, timestamp_literal
from seriesflow.operators.joins import join_dimension, salted_join, union_by_name
from seriesflow.operators.ordering import (
    Series,
    with_unbounded_windows,
    build_position_predicates,
    with_bounded_windows,
)
from seriesflow.session import get_shuffle_partitions
from seriesflow.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 200
DOCUMENT_RANGE_SIZE = 500
# Largest page offset for which the skipped rows may be sent to a single task.
SHALLOW_OFFSET = 1000
# Number of adjacent ranges that share a block replica. Higher values reduce replication but add work per join key.
RANGES_PER_COPY = 256

_RANGE_START, _ROW, _RANGE_END = 0, 1, 2


def between(df: DataFrame, start: TimestampLike, end: TimestampLike) -> DataFrame:
    """Return the rows with `date_time` between `start` and `end`, inclusive."""
    return df.filter(
        F.col("date_time").between(timestamp_literal(start), timestamp_literal(end))
    )


def get_latest_rows(df: DataFrame, series: Series, count: int = 1) -> DataFrame:
    """Return the last `count` rows of each series."""
    return _limit_per_series(df, series, count, last=True).drop("_rank")


def get_earliest_rows(df: DataFrame, series: Series, count: int = 1) -> DataFrame:
    """Return the first `count` rows of each series."""
    return _limit_per_series(df, series, count, last=False).drop("_rank")


def get_top_rows(
    df: DataFrame, order: list[Column], count: int, offset: int = 0
) -> DataFrame:
    """Return the first `count` rows after `offset` in the given order, with a 1-based `position`."""
    limited_df = df.orderBy(*order).offset(offset).limit(count)
    return limited_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def page(
    df: DataFrame, series: Series, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one newest-first page of the whole table, with a 1-based `position`.

    For large offsets, the sort key at the offset is looked up first and the skipped rows are filtered out.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE or offset < 0:
        raise ValueError(
            f"a page needs a limit from 1 to {MAX_PAGE_SIZE} and no negative offset"
        )
    if offset > SHALLOW_OFFSET:
        row_count = df.count()
        (is_skipped,) = build_position_predicates(
            df, series.order, [max(row_count - offset, 0)], row_count
        )
        df, offset = df.filter(~is_skipped), 0
    return get_top_rows(df, [F.desc(name) for name in series.order], limit, offset)


def validate_page_requests(requests: DataFrame) -> DataFrame:
    """Return the page requests with defaults applied and `fault` naming the invalid field, if any."""
    page_requests = requests.filter("kind = 'page'")
    page_requests = page_requests.fillna(
        {"page_limit": DEFAULT_PAGE_SIZE, "page_offset": 0}
    )
    invalid_field = F.when(
        ~F.col("page_limit").between(1, MAX_PAGE_SIZE), "page_limit"
    ).when(F.col("page_offset") < 0, "page_offset")
    return page_requests.select(
        "request_id",
        "station_id",
        "page_limit",
        "page_offset",
        invalid_field.alias("fault"),
    )


def fetch_pages(df: DataFrame, series: Series, page_requests: DataFrame) -> DataFrame:
    """Return the rows of each requested newest-first page, with `request_id` and a 1-based `position`.

    Each series is ranked once, roughly as far as its deepest requested page, and joined to the requests
    on rank. The cost scales with the input and output sizes rather than their product.
    """
    rank_ranges = page_requests.withColumns(
        {"_skip": F.col("page_offset").cast("bigint"), "_take": F.col("page_limit")}
    )
    depths = rank_ranges.groupBy(*series.keys).agg(
        F.max(F.col("_skip") + F.col("_take")).alias("depth")
    )
    pruned_df = materialize(prune_to_latest_days(df, series, depths))
    ranked_df = with_bounded_windows(
        pruned_df, series, lambda frame: {"_rank": frame.length - frame.position}
    )
    return _fetch_rank_ranges(ranked_df, series, rank_ranges).select(
        "request_id", "position", *df.columns
    )


def prune_to_latest_days(df: DataFrame, series: Series, depths: DataFrame) -> DataFrame:
    """For each series in `depths`, keep only the days that contain its latest `depth` rows."""
    day = F.col("date_time").cast("date")
    keys = list(series.keys)
    daily_counts = df.groupBy(*keys, day.alias("day")).count().join(depths, keys)
    newer_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(F.desc("day"))
    ) - F.col("count")
    required_days = daily_counts.withColumn("newer", newer_count).filter(
        "newer < depth"
    )
    cutoffs = materialize(
        required_days.groupBy(*keys).agg(F.min("day").alias("_first_day"))
    )
    return (
        join_dimension(df, cutoffs, keys, series.order, "inner")
        .filter(day >= F.col("_first_day"))
        .select(*df.columns)
    )


def summarize_ranges(
    df: DataFrame, series: Series, ranges: DataFrame, value: str
) -> DataFrame:
    """Compute `row_count`, the `total` of `value`, `first_id` and `last_id` for each range request.

    Start and end markers for every range are sorted with the data rows, so each aggregate is a difference
    of running totals. This avoids a range join between requests and rows. Requests with null
    or reversed bounds are dropped.
    """
    row_id = F.col(series.order[-1])
    marked_df, order = _with_range_markers(
        df.select(*series.columns, value), series, ranges
    )
    cumulative_df = with_unbounded_windows(
        marked_df,
        order,
        totals={"_count": _is_data_row().cast("int"), "_total": F.col(value)},
        previous={"_before": row_id},
        following={"_after": row_id},
    )
    summary = (
        cumulative_df.filter(~_is_data_row())
        .groupBy("request_id")
        .agg(
            (_at(_RANGE_END, "_count") - _at(_RANGE_START, "_count")).alias(
                "row_count"
            ),
            (_at(_RANGE_END, "_total") - _at(_RANGE_START, "_total")).alias("total"),
            _at(_RANGE_START, "_after").alias("first_id"),
            _at(_RANGE_END, "_before").alias("last_id"),
        )
    )
    has_rows = F.col("row_count") > 0
    return summary.withColumns(
        {name: F.when(has_rows, F.col(name)) for name in ("first_id", "last_id")}
    )


def fetch_ranges(
    df: DataFrame, series: Series, ranges: DataFrame, size: int
) -> DataFrame:
    """Return the earliest `size` rows of each range request, with a 1-based `position` and a `truncated` flag.

    Sorting the range markers with the data rows converts each time range to a range of row numbers. An
    equi-join fetches the blocks covering those rows, so the output is only expanded after the shuffle.
    Ranges with nearby starts share a salt, so only heavily requested blocks are replicated.
    """
    marked_df, order = _with_range_markers(df, series, ranges)
    totals = {
        "_before": _is_data_row().cast("int"),
        "_started": (F.col("_kind") == _RANGE_START).cast("int"),
    }
    cumulative_df = materialize(with_unbounded_windows(marked_df, order, totals=totals))
    match_count = F.max("_before") - F.min("_before")
    row_ranges = materialize(
        cumulative_df.filter(~_is_data_row())
        .groupBy("request_id", *series.keys)
        .agg(
            F.min("_before").alias("_first"),
            F.least(match_count, F.lit(size)).cast("int").alias("_shown"),
            (match_count > size).alias("truncated"),
            integer_divide(F.min("_started"), RANGES_PER_COPY).alias("_copy"),
        )
        .filter("_shown > 0")
    )

    # Larger blocks mean fewer join keys but more excess rows at range boundaries; sqrt(mean length) balances the two.
    block_size = math.isqrt(int(row_ranges.agg(F.avg("_shown")).first()[0] or 1))
    first_block = integer_divide(F.col("_first"), block_size)
    last_block = integer_divide(F.col("_first") + F.col("_shown") - 1, block_size)
    block_ranges = row_ranges.withColumns(
        {"_skip": first_block, "_take": (last_block - first_block + 1).cast("int")}
    )
    block_rank = (integer_divide(F.col("_before"), block_size) + 1).alias("_rank")
    blocks = cumulative_df.filter(_is_data_row()).select(
        *df.columns, "_before", block_rank
    )

    position = (F.col("_before") - F.col("_first") + 1).cast("int")
    matched_df = _fetch_rank_ranges(
        blocks, series, block_ranges, salt_by="_copy"
    ).filter(position.between(1, F.col("_shown")))
    return matched_df.select(
        "request_id", position.alias("position"), *df.columns, "truncated"
    )


def _fetch_rank_ranges(
    ranked_df: DataFrame,
    series: Series,
    rank_ranges: DataFrame,
    salt_by: str = "request_id",
) -> DataFrame:
    """For each request, return the rows of its series with `_rank` from `_skip + 1` to `_skip + _take`.

    Spark underestimates the size of the exploded ranks because it uses the much smaller request table,
    so the requests are repartitioned first and a merge hint prevents a broadcast. The join is salted
    because most requests may hit the same few rows. Requests with the same `salt_by` value share replicas.
    """
    requested_ranks = (
        rank_ranges.repartition(
            get_shuffle_partitions(rank_ranges.sparkSession), "request_id"
        )
        .withColumn("position", F.explode(F.sequence(F.lit(1), "_take")))
        .withColumn("_rank", F.col("_skip") + F.col("position"))
    )
    return salted_join(
        requested_ranks.hint("merge"),
        ranked_df,
        [*series.keys, "_rank"],
        [salt_by],
        "inner",
    )


def _limit_per_series(
    df: DataFrame, series: Series, count: int, last: bool
) -> DataFrame:
    """Return the first or last `count` rows of each series, with a 1-based `_rank` from that end.

    Up to its window group limit threshold, Spark applies the limit in each map task before the shuffle,
    so even a large series shuffles few rows. Larger limits use block-partitioned windows.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= threshold:
        order = [F.desc(name) if last else F.asc(name) for name in series.order]
        window = Window.partitionBy(*series.keys).orderBy(*order)
        ranked_df = df.withColumn("_rank", F.row_number().over(window))
    elif last:
        ranked_df = with_bounded_windows(
            df, series, lambda frame: {"_rank": frame.length - frame.position}
        )
    else:
        ranked_df = with_bounded_windows(
            df, series, lambda frame: {"_rank": frame.position + 1}
        )
    return ranked_df.filter(F.col("_rank") <= count)


def _with_range_markers(
    df: DataFrame, series: Series, ranges: DataFrame
) -> tuple[DataFrame, Series]:
    """Return the rows within the ranges' overall bounds plus start and end markers, and their sort order.

    On timestamp ties, start markers sort before data rows and end markers after them, so ranges are inclusive.
    """
    ranges = ranges.filter("start_time <= end_time")
    bounds = ranges.agg(
        F.min("start_time").cast("string"), F.max("end_time").cast("string")
    ).first()
    pruned_df = between(df, *bounds) if bounds[0] else df.limit(0)
    markers = ranges.selectExpr(
        "request_id",
        *series.keys,
        f"stack(2, start_time, {_RANGE_START}, end_time, {_RANGE_END}) AS (date_time, _kind)",
    )
    order = Series(("date_time", "_kind", *series.order[1:], "request_id"), series.keys)
    return union_by_name(pruned_df.withColumn("_kind", F.lit(_ROW)), markers), order


def _is_data_row() -> Column:
    return F.col("_kind") == _ROW


def _at(kind: int, column: str) -> Column:
    return F.max(F.when(F.col("_kind") == kind, F.col(column)))
