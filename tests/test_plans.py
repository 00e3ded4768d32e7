"""Check the physical plan properties that affect performance on large tables."""

import pytest
from pyspark.sql import functions as F

from seriesflow.functions.labels import make_doc_id
from seriesflow.functions.numbers import kelvin_to_celsius
from seriesflow.operators import ordering, windows
from seriesflow.operators.joins import join_dimension
from seriesflow.operators.ordering import RECORDS
from seriesflow.plans import profiling, reads, reports, scoring
from seriesflow.sources.tables import read_star
from tests.support import LARGE_DATA_CONF, get_executed_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def test_report_reads_two_columns_and_shuffles_once(spark, sample_dir):
    plan = get_executed_plan(reports.avg_by_hour(spark, sample_dir))
    assert "ReadSchema: struct<date_time:timestamp_ntz,traffic_volume:int>" in plan
    assert plan.count("Exchange") == 1


def test_nested_fields_are_pruned(spark, sample_dir):
    plan = get_executed_plan(reports.doc_avg_by_hour(spark, sample_dir))
    assert (
        "ReadSchema: struct<traffic_volume:int,time_features:struct<hour:int>>" in plan
    )


@pytest.mark.parametrize(
    "job", [reads.records_in_range_enriched, reads.record_range_requests]
)
def test_time_range_filters_are_pushed_down(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(date_time" in plan and "LessThanOrEqual(date_time" in plan
    )


@pytest.mark.parametrize(
    "job", [reads.latest_doc_per_station, scoring.recursive_forecast]
)
def test_latest_rows_use_partial_group_limit_before_shuffle(spark, sample_dir, job):
    limit_nodes = [
        line
        for line in get_executed_plan(job(spark, sample_dir)).splitlines()
        if "GroupLimit" in line
    ]
    assert (
        limit_nodes
        and sum(line.endswith("Partial") for line in limit_nodes)
        == len(limit_nodes) / 2
    )


def test_latest_record_avoids_full_sort(spark, sample_dir):
    plan = get_executed_plan(reads.latest_record_enriched(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan


@pytest.mark.parametrize("job", [reads.doc_range_requests, reads.record_page_requests])
def test_requests_use_salted_sort_merge_join(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "_salt" in plan


def test_model_terms_are_broadcast_only_when_small(spark, sample_dir):
    small_plan = get_executed_plan(scoring.align_latest_features(spark, sample_dir))
    with settings(spark, LARGE_DATA_CONF):
        large_plan = get_executed_plan(scoring.align_latest_features(spark, sample_dir))
    assert (
        "BroadcastHashJoin [_group" in small_plan
        and "SortMergeJoin [_group" in large_plan
    )
    assert not any(
        operator in small_plan + large_plan
        for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_approx_describe_does_not_coalesce_input_partitions(spark, sample_dir):
    assert "Coalesce" not in get_executed_plan(
        profiling.approx_describe(spark, sample_dir)
    )


def test_deep_pagination_limits_top_k_to_page_size(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=20," in get_executed_plan(
        reads.records_page(spark, sample_dir, offset=30_000)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_dimension_above_broadcast_threshold_uses_salted_join(spark, sample_dir):
    star = read_star(spark, sample_dir)
    plan = get_executed_plan(
        join_dimension(star.facts, star.holidays, ["holiday_id"], ["record_id"])
    )
    assert "Broadcast" not in plan and "_salt" in plan


def test_lags_and_moving_averages_share_one_window_operator(spark, sample_dir):
    plan = get_executed_plan(
        windows.with_history_features(read_star(spark, sample_dir).facts, RECORDS)
    )
    assert plan.count("Window [") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_only_long_series_are_split_into_cells(spark):
    df = spark.range(50_000).selectExpr(
        "if(id < 49900, 0, id) AS station_id", "id AS date_time", "id AS record_id"
    )
    cells_df = ordering._split_into_cells(
        df, RECORDS, ordering._compute_size_stats(df, RECORDS)
    ).rows
    assert cells_df.filter("station_id > 0").select("_cell").distinct().collect() == [
        (0,)
    ]
    assert cells_df.filter("station_id = 0").select("_cell").distinct().count() > 100


def test_doc_id_and_celsius_match_builtins_without_slow_string_functions(spark):
    edge_cases = "array(double('NaN'), double('inf'), 1e300, 123456789012.345d, NULL)"
    df = spark.range(-5, 400_000).selectExpr(
        "id", f"if(id < 0, get({edge_cases}, int(id + 5)), id / 1000) AS kelvin"
    )
    result_df = df.withColumns(
        {
            "doc_id": make_doc_id("a", F.col("id")),
            "celsius": kelvin_to_celsius(F.col("kelvin")),
        }
    )
    assert "translate" not in get_executed_plan(
        result_df
    ) and "rint" in get_executed_plan(result_df)
    matches_builtins = "doc_id = format_string('a%016x', id) AND string(celsius) <=> string(round(kelvin - 273.15d, 2))"
    assert result_df.filter(matches_builtins).count() == df.count()
