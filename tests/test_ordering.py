"""Block-partitioned windows match a sequential Python reference, regardless of how a series is partitioned."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.ordering import (
    Series,
    with_unbounded_windows,
    build_position_predicates,
    with_bounded_windows,
)
from seriesflow.operators.splits import (
    compute_fold_boundaries,
    with_numbered_split,
    with_split,
)
from seriesflow.operators.windows import moving_average
from seriesflow.session import MAX_BLOCK_ROWS, SHORT_SERIES_ROWS
from tests.support import assert_same_rows, collect_rows, settings, without

SERIES = Series(order=("time", "id"), keys=("key",))
SCHEMA = "key string, time int, id int, value int"


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Return skewed rows: about half have a null key, most share one timestamp, and many values are null."""
    rng = random.Random(1)
    return [
        {
            "key": rng.choice([None, None, None, "a", "a", f"rare {row_id % 40}"]),
            "time": rng.choice([7, 7, 7, None, rng.randrange(50)]),
            "id": row_id,
            "value": (
                rng.choice([None, rng.randrange(-9, 99)]) if row_id % 300 > 90 else None
            ),
        }
        for row_id in rng.sample(range(1200), 1200)
    ]


@pytest.fixture(
    params=[(8, 10**6), (8, 1), (64, 1)], ids=["uncut", "cut", "blocks under the reach"]
)
def cutting(request, spark):
    partitions, block_rows = request.param
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": partitions, SHORT_SERIES_ROWS: block_rows},
    ):
        yield


def sort_points(points: list[dict]) -> list[dict]:
    return sorted(
        points, key=lambda p: (p["time"] is not None, p["time"] or 0, p["id"])
    )


def group_by_series(points: list[dict]) -> list[list[dict]]:
    by_key = sorted(sort_points(points), key=lambda point: str(point["key"]))
    return [
        list(series) for _, series in groupby(by_key, key=lambda point: point["key"])
    ]


def non_null_values(points: list[dict]) -> list[int]:
    return [point["value"] for point in points if point["value"] is not None]


@pytest.mark.usefixtures("cutting")
def test_bounded_windows_span_block_boundaries(spark, points):
    def build_columns(frame):
        return {
            "position": frame.position,
            "length": frame.length,
            "lag": F.lag("value", 45).over(frame.window),
            "mean": moving_average(frame.window, size=30, least=10, value="value"),
        }

    expected = []
    for series in group_by_series(points):
        for position, point in enumerate(series):
            window_values = non_null_values(
                series[max(0, position - 29) : position + 1]
            )
            lag = series[position - 45]["value"] if position >= 45 else None
            mean = (
                sum(window_values) / len(window_values)
                if len(window_values) >= 10
                else None
            )
            expected.append(
                dict(point, position=position, length=len(series), lag=lag, mean=mean)
            )
    result_df = with_bounded_windows(
        spark.createDataFrame(points, SCHEMA), SERIES, build_columns, reach=45
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.usefixtures("cutting")
def test_unbounded_windows_span_entire_series(spark, points):
    expected = []
    for series in group_by_series(points):
        for position, point in enumerate(series):
            preceding = non_null_values(series[:position])
            following = non_null_values(series[position + 1 :])
            previous_value = [None, *preceding][-1]
            next_value = [*following, None][0]
            expected.append(
                dict(
                    point, total=sum(preceding), before=previous_value, after=next_value
                )
            )
    value_col = F.col("value")
    result_df = with_unbounded_windows(
        spark.createDataFrame(points, SCHEMA),
        SERIES,
        totals={"total": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.usefixtures("cutting")
def test_position_predicates_select_rows_at_or_after_position(spark, points):
    df = spark.createDataFrame(points, SCHEMA)
    positions = [0, 1, 700, 700, 1199, 1200]
    for position, predicate in zip(
        positions, build_position_predicates(df, SERIES.order, positions)
    ):
        assert_same_rows(
            collect_rows(df.filter(predicate)), sort_points(points)[position:]
        )


def test_skewed_series_is_spread_across_partitions(spark):
    df = spark.range(240_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "0 AS time", "id"
    )
    numbered_df = with_bounded_windows(
        df, SERIES, lambda frame: {"position": frame.position}, reach=720
    )
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(position >= 0)")
    )
    assert max(row_count for _, row_count in partition_sizes_df.collect()) < 240_000 / 4


@pytest.mark.parametrize(
    ("count", "ends"),
    [
        (280, [75, 150, 224]),
        (0, [0, 0, 0]),
        (2, [1, 1, 1]),
        (5, [2, 3, 4]),
        (15, [4, 8, 12]),
    ],
)
def test_remainder_rows_go_to_earlier_folds(count, ends):
    assert compute_fold_boundaries(count) == ends


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("count", [1, 3, 280])
def test_split_matches_numbered_split(spark, points, count):
    df = spark.createDataFrame(points[:count], SCHEMA)
    split_rows = collect_rows(with_split(df, SERIES.order))
    assert_same_rows(
        split_rows,
        without(collect_rows(with_numbered_split(df, SERIES.order)), "position"),
    )
    assert Counter(row["split"] for row in split_rows)["train"] == count * 4 // 5


def test_blocks_respect_max_rows_with_single_shuffle_partition(spark):
    def build_columns(frame):
        return {"at": frame.position, "rank": F.rank().over(frame.window)}

    with settings(spark, {"spark.sql.shuffle.partitions": 1, MAX_BLOCK_ROWS: 500}):
        numbered_df = with_bounded_windows(
            spark.range(6000), Series(("id",)), build_columns
        )
        mismatch_count, max_block_size = numbered_df.agg(
            F.count_if(F.col("at") != F.col("id")), F.max("rank")
        ).first()
    assert mismatch_count == 0 and max_block_size <= 500


@pytest.mark.parametrize("key", ["id % 1000", "if(id < 3000, 0, id % 1000)"])
def test_unbounded_window_parallelism_scales_with_row_count(spark, key):
    df = spark.range(6000).selectExpr(f"{key} AS key", "id AS time", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": 1, MAX_BLOCK_ROWS: 500}):
        result_df = with_unbounded_windows(
            df, SERIES, totals={"before": F.lit(1)}, following={"next": F.col("id")}
        )
        actual = collect_rows(result_df.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row["task"] for row in actual).values()) <= 1500
    for _, group in groupby(
        sorted(actual, key=lambda row: (row["key"], row["id"])), lambda row: row["key"]
    ):
        ids, preceding_counts, next_ids = zip(
            *((row["id"], row["before"], row["next"]) for row in group)
        )
        assert preceding_counts == tuple(range(len(ids))) and next_ids == (
            *ids[1:],
            None,
        )
