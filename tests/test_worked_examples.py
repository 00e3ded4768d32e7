"""Operator tests on small datasets, with expected results computed by hand or by slicing a sorted list."""

import math
from datetime import datetime, timedelta

import pytest

from seriesflow.operators import profile, reads, resampling, rhythm, windows
from seriesflow.operators.ordering import OBSERVATIONS

pytestmark = pytest.mark.usefixtures("as_if_huge")


def at(hours: float | None) -> datetime | None:
    """Return a naive timestamp `hours` after midnight on 2013-03-10, a DST start date in some time zones."""
    return None if hours is None else datetime(2013, 3, 10) + timedelta(hours=hours)


def readings(spark, *rows: tuple):
    """Build an observations DataFrame from (station, hours, volume) tuples, with sequential IDs starting at 0."""
    records = [
        (obs_id, station, at(hours), volume)
        for obs_id, (station, hours, volume) in enumerate(rows)
    ]
    schema = (
        "obs_id bigint, station_id bigint, date_time timestamp_ntz, traffic_volume int"
    )
    return spark.createDataFrame(records, schema)


def test_coverage_per_station_and_overall(spark):
    df = readings(spark, (1, 0, 0), (1, 0.5, 0), (1, 4, 0), (1, None, 0), (2, 2, 0))
    assert {row[0]: row[1:] for row in rhythm.coverage(df, OBSERVATIONS).collect()} == {
        1: (4, 1, at(0), at(4), 2, 3, 12_600),
        2: (1, 0, at(2), at(2), 1, 0, None),
        None: (5, 1, at(0), at(4), 3, 2, 7_200),
    }


def test_longest_gap_is_zero_for_identical_timestamps(spark):
    df = readings(spark, (1, 5, 0), (1, 5, 0), (2, 5, 0), (3, None, 0), (3, None, 0))
    gaps_df = rhythm.coverage(df, OBSERVATIONS).select(
        "station_id", "longest_gap_seconds"
    )
    assert dict(gaps_df.collect()) == {1: 0, 2: None, 3: None, None: 0}


def test_quartiles_are_interpolated_between_finite_values(spark):
    df = spark.createDataFrame(
        [(x,) for x in (1.0, 2.0, 2.0, 7.0, None, math.nan, math.inf)], "x double"
    )
    expected_stddev = pytest.approx(math.sqrt(22 / 3))
    assert profile.describe(df, ["x"]).collect() == [
        ("x", 4, 3.0, expected_stddev, 1, 1.75, 2, 3.25, 7)
    ]


def test_histogram_includes_upper_bound_and_empty_bins(spark):
    df = readings(spark, *((1, 0, volume) for volume in (0, 9, 10, 39, 40, None)))
    bins = sorted(profile.histogram(df, "traffic_volume", 4).collect())
    assert [row[1:] for row in bins] == [
        (0, 10, 2),
        (10, 20, 1),
        (20, 30, 0),
        (30, 40, 2),
    ]


def test_forecast_features_use_time_based_windows_and_exclude_current_hour(spark):
    df = readings(
        spark,
        (1, 0, 10),
        (1, 0.5, 20),
        (1, 1, 45),
        (1, 24, 90),
        (1, 25, 0),
        (2, 23, 999),
    )
    features_df = (
        windows.build_hourly_features(df).filter("station_id = 1").orderBy("hour_start")
    )
    assert features_df.select(
        "volume", "lag_1", "lag_24", "prior_ma_24", "prior_ma_168"
    ).collect() == [
        (15, None, None, None, None),
        (45, 15, None, 15, 15),
        (90, None, 15, 30, 30),
        (0, 90, 45, 67.5, 50),
    ]


def test_missing_hours_are_linearly_interpolated(spark, monkeypatch):
    monkeypatch.setattr(resampling, "HOURS_PER_PART", 2)
    df = readings(
        spark,
        (1, 0, None),
        (1, 1, 5),
        (1, 1.5, 15),
        (1, 2, None),
        (1, 6, 60),
        (1, None, 7),
        (2, 3, 1),
    )
    assert sorted(resampling.resample_hourly(df, ["traffic_volume"]).collect()) == [
        (1, at(0), 1, 0, None),
        (1, at(1), 2, 0, 10),
        (1, at(2), 1, 0, 20),
        *((1, at(hour), 0, 3, 10 * hour) for hour in (3, 4, 5)),
        (1, at(6), 1, 0, 60),
        (2, at(3), 1, 0, 1),
    ]


def test_range_bounds_are_inclusive(spark):
    df = readings(
        spark, (1, 0, 1), (1, 1, 2), (1, 1, 4), (1, 2, 8), (1, 3, 16), (2, 1, 32)
    )
    requests = [
        (1, 1, at(1), at(2)),
        (2, 1, at(3), at(3)),
        (3, 1, at(4), at(9)),
        (4, 1, at(2), at(1)),
    ]
    schema = "request_id bigint, station_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"
    ranges_df = spark.createDataFrame(requests, schema)
    summary_df = reads.summarize_ranges(df, OBSERVATIONS, ranges_df, "traffic_volume")
    assert sorted(summary_df.collect()) == [
        (1, 3, 14, 1, 3),
        (2, 1, 16, 4, 4),
        (3, 0, 0, None, None),
    ]
    result_df = reads.fetch_ranges(df, OBSERVATIONS, ranges_df, size=2)
    actual_df = result_df.select("request_id", "position", "obs_id", "truncated")
    assert sorted(actual_df.collect()) == [
        (1, 1, 1, True),
        (1, 2, 2, True),
        (2, 1, 4, False),
    ]


def test_large_page_offset_does_not_affect_pruning_of_other_stations(spark):
    df = readings(spark, *((i % 3, i // 3, 0) for i in range(4500)))
    requests = [
        (1, 0, 3, 1400),
        (2, 1, 2, 0),
        (3, 1, 2, 0),
        (4, 0, 5, 1498),
        (5, 9, 5, 0),
    ]
    pages_df = spark.createDataFrame(
        requests,
        "request_id bigint, station_id bigint, page_limit int, page_offset int",
    )
    result_df = reads.fetch_pages(df, OBSERVATIONS, pages_df).select(
        "request_id", "position", "obs_id"
    )
    assert sorted(result_df.collect()) == [
        (request_id, position, obs_id)
        for request_id, station, limit, offset in requests
        for position, obs_id in enumerate(
            [n for n in range(4499, -1, -1) if n % 3 == station][offset:][:limit], 1
        )
    ]
    depths_df = spark.createDataFrame(
        [(0, 1403), (1, 2)], "station_id bigint, depth bigint"
    )
    pruned_df = reads.prune_to_latest_days(df, OBSERVATIONS, depths_df)
    assert dict(pruned_df.groupBy("station_id").count().collect()) == {0: 1404, 1: 12}


@pytest.mark.parametrize("offset", [0, 1000, 1001, 2995, 3000, 10**12])
def test_pagination_matches_sorted_slice_at_any_offset(spark, offset):
    df = readings(spark, *((1, i // 7, 0) for i in range(3000)))
    page_df = reads.page(df, OBSERVATIONS, 10, offset).select("position", "obs_id")
    assert sorted(page_df.collect()) == list(
        enumerate(range(2999, -1, -1)[offset:][:10], 1)
    )
