"""Range fetches return exactly the requested rows and limit shuffle volume, even when many requests overlap."""

from datetime import datetime

import pytest

from seriesflow.operators import reads
from seriesflow.operators.ordering import DOCUMENTS
from tests.made_up import HOUR
from tests.support import LARGE_DATA_CONF, settings

START = datetime(2013, 1, 1)
ROW_SCHEMA = "station_id bigint, date_time timestamp_ntz, doc_id string"
RANGE_SCHEMA = "request_id bigint, station_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"


def at(hour: int | None) -> datetime | None:
    return None if hour is None else START + hour * HOUR


def run_range_fetch(spark, rows: list[tuple], ranges: list[tuple], size: int):
    documents_df = spark.createDataFrame(
        [(station, at(hour), doc_id) for station, hour, doc_id in rows], ROW_SCHEMA
    )
    requests_df = spark.createDataFrame(
        [(*ids, at(start), at(end)) for *ids, start, end in ranges], RANGE_SCHEMA
    )
    result_df = reads.fetch_ranges(documents_df, DOCUMENTS, requests_df, size)
    return result_df.select("request_id", "position", "doc_id", "truncated")


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_result_rows_are_not_shuffled(spark):
    rows = [(1, hour, str(hour)) for hour in range(1000)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = run_range_fetch(
            spark, rows, [(i, 1, i, 999) for i in range(200)], size=500
        )
        assert len(result_df.collect()) == 200 * 500
    assert (
        0
        < count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        < 200 * 500 / 5
    )


def test_short_ranges_do_not_overfetch(spark):
    rows = [(1, hour, str(hour)) for hour in range(3000)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = run_range_fetch(
            spark,
            rows,
            [(hour, 1, hour, hour) for hour in range(0, 3000, 30)],
            size=500,
        )
        assert len(result_df.collect()) == 100
    assert count_shuffled_rows(
        result_df._jdf.queryExecution().executedPlan()
    ) < 1.25 * len(rows)


def test_hot_key_requests_are_spread_across_partitions(spark):
    requests = [(request_id, 1, 0, 0) for request_id in range(20_000)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        tasks_df = run_range_fetch(spark, [(1, 0, "a")], requests, size=500).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            count for _, count in tasks_df.groupBy("task").count().collect()
        ]
    assert (
        sum(partition_sizes) == len(requests)
        and max(partition_sizes) < len(requests) / 2
    )


@pytest.mark.parametrize("sizes", [{}, LARGE_DATA_CONF])
def test_ranges_at_block_boundaries_with_nulls_and_duplicates(
    spark, monkeypatch, sizes
):
    monkeypatch.setattr(reads, "RANGES_PER_COPY", 3, raising=False)
    # Synthetic data: null stations, timestamps, bounds and IDs, plus a duplicate document and duplicate requests.
    rows = [(1, hour, f"{hour:03d}") for hour in range(100)]
    rows += [(1, 70, "070"), (1, 71, None), (1, None, "x"), (None, 5, "y"), (2, 5, "z")]
    boundaries = (None, -1, 0, 30, 31, 32, 33, 39, 40, 63, 64, 70, 99, 100)
    station_ranges = [
        (station, start, end)
        for station in (1, 2, 3, None)
        for start in boundaries
        for end in boundaries
    ]
    ranges = [
        (request_id, *request) for request_id, request in enumerate(station_ranges)
    ] + [(None, 1, 60, 72)]

    expected = []
    for request_id, station, start, end in (
        request for request in ranges if None not in request[1:]
    ):
        matches = [
            row[1:]
            for row in rows
            if row[0] == station and row[1] is not None and start <= row[1] <= end
        ]
        matches.sort(key=lambda row: (row[0], row[1] or ""))
        expected += [
            (request_id, pos, doc_id, len(matches) > 40)
            for pos, (_, doc_id) in enumerate(matches[:40], 1)
        ]
    with settings(spark, sizes):
        actual = run_range_fetch(spark, rows, ranges + ranges[35:40], size=40).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
