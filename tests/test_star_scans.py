"""Reports and ID generation avoid unnecessary fact table scans and handle null, orphaned and duplicate keys."""

from datetime import datetime

import pytest

from seriesflow.operators import reports, star
from seriesflow.operators.star import StarSchema, highest_id
from seriesflow.sources.scratch import materialize
from seriesflow.sources.tables import read_star
from tests import made_up
from tests.support import assert_same_table, count_scanned_rows, settings

NO_AQE_CONF = {"spark.sql.adaptive.enabled": False}


def test_star_reports_share_one_fact_table_scan(spark, sample_dir, monkeypatch):
    star_schema = read_star(spark, sample_dir)
    scan_counts = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: scan_counts.append(count_scanned_rows(df)) or materialize(df),
    )
    with settings(spark, NO_AQE_CONF):
        scan_counts.append(
            count_scanned_rows(
                reports.union_star_reports(reports.build_star_reports(star_schema))
            )
        )
    assert 1 <= sum(scan_counts) / star_schema.facts.count() < 1.1


def test_shared_reports_match_standalone_with_null_orphaned_and_duplicate_keys(
    spark, tmp_path
):
    # Synthetic data: a duplicate fact, null keys and volumes, and IDs that collide with hour values.
    hour_1 = datetime(2013, 1, 1, 1)
    hour_2 = datetime(2013, 1, 1, 2)
    columns = ("record_id", "date_time", "holiday_id", "weather_id", "traffic_volume")
    facts = [
        (1, hour_1, 1, 2, 10),
        (1, hour_1, 1, 2, 10),
        (2, None, 2, None, 5),
        (3, hour_2, None, 1, None),
        (4, hour_1, 9, 1, 1),
    ]
    holidays = [{"holiday_id": 1, "holiday_name": "None"}] * 2 + [
        {"holiday_id": 2},
        {"holiday_name": "Kite Day"},
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        traffic_records=[dict(zip(columns, fact)) for fact in facts],
        holidays=holidays,
        weather_conditions=[
            {"weather_id": weather_id, "weather_main": "Fair"}
            for weather_id in (1, 2, 3)
        ],
    )
    star_schema = read_star(spark, data_dir)
    min_max_cols = ("min_traffic", "max_traffic")
    shared_reports = reports.build_star_reports(star_schema)
    assert_same_table(
        shared_reports["by_hour"],
        reports.facts_by_hour(star_schema.facts).drop(*min_max_cols).toArrow(),
    )
    assert_same_table(
        shared_reports["by_holiday"], reports.facts_by_holiday(star_schema).toArrow()
    )
    assert_same_table(
        shared_reports["by_weather"],
        reports.facts_by_weather(star_schema).drop(*min_max_cols).toArrow(),
    )
    hourly_df = shared_reports["by_hour"].select(
        "hour_of_day", "avg_traffic", "record_count"
    )
    assert set(hourly_df.collect()) == {(1, 7, 3), (2, None, 1), (None, 5, 1)}


def test_current_id_high_water_mark_is_confirmed_without_scanning_facts(
    spark, sample_dir, monkeypatch
):
    star_schema = read_star(spark, sample_dir)
    scan_counts = []
    last_id = star_schema.highest_given_id()
    monkeypatch.setattr(
        star,
        "highest_id",
        lambda df, key: scan_counts.append(count_scanned_rows(df))
        or highest_id(df, key),
    )
    assert (
        StarSchema(*star_schema.tables.values(), last_id).highest_given_id() == last_id
    )
    assert scan_counts == [0]


@pytest.mark.parametrize(
    ("ids", "last_id", "highest"),
    [
        ([3, 7, 7, None], 5, 7),
        ([3], 5, 5),
        ([], 5, 5),
        ([None], None, 0),
        ([-9, -4], -4, -4),
        ([], -4, 0),
    ],
)
def test_returns_highest_assigned_id(spark, tmp_path, ids, last_id, highest):
    star_schema = read_star(
        spark,
        made_up.write_tables(
            tmp_path, traffic_records=[{"record_id": key} for key in ids]
        ),
    )
    assert (
        StarSchema(*star_schema.tables.values(), last_id).highest_given_id() == highest
    )
