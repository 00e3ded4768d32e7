"""Downstream jobs can read the stores written by upstream jobs."""

from datetime import datetime
from pathlib import Path

import pytest
from seriesflow.plans import csv_loads, reads, reports, request_logs, stores_in_use
from seriesflow.schemas import DEFAULT_PRECIPITATION
from seriesflow.sources.store import Store
from tests import made_up
from tests.support import without

DEFAULT_FACT_VALUES = {
    "station_id": 1,
    "holiday_id": 1,
    "weather_id": 1,
    "temp": 280.0,
    "clouds_all": 0,
    "traffic_volume": 5,
}
DIMENSIONS = {
    "holidays": [{"holiday_id": 1, "holiday_name": "None"}],
    "weather_conditions": [
        {"weather_id": 1, "weather_main": "Fair", "weather_description": "blue"}
    ],
}


def get_scanned_months(df) -> set[str]:
    return {
        Path(file).parent.name.removeprefix("period=")
        for file in df.inputFiles()
        if "period=" in file
    }


def test_load_replay_and_report_jobs_can_be_chained(spark, tmp_path):
    readings = made_up.make_hourly_readings(1, datetime(2013, 1, 1), 3)
    requests = [
        {"verb": "PUT", "record_id": 1, "traffic_volume": 77},
        {"verb": "DELETE", "record_id": 3},
    ]
    input_dir = made_up.write_tables(
        tmp_path / "given",
        csv_files=[
            {"file_id": 1, "station_id": 1, "content": made_up.as_csv(readings)}
        ],
        record_requests=made_up.assign_ids(requests, "request_id"),
    )
    post_request = {
        "request_id": 9,
        "verb": "POST",
        "date_time": datetime(2013, 1, 1, 9),
        **DEFAULT_FACT_VALUES,
    }
    next_log_dir = made_up.write_tables(
        tmp_path / "later", record_requests=[post_request]
    )
    loaded_dir, changed_dir, extended_dir = (
        str(tmp_path / name) for name in ("loaded", "changed", "extended")
    )

    csv_loads.csv_to_star_load(spark, input_dir, loaded_dir)
    request_logs.record_requests_replay(
        spark, loaded_dir, changed_dir, log_dir=input_dir
    )
    assert sorted(reports.avg_by_hour(spark, changed_dir).collect()) == [
        (0, 77, 1),
        (1, readings[1]["traffic_volume"], 1),
    ]
    result_df = request_logs.record_requests_replay(
        spark, changed_dir, extended_dir, log_dir=next_log_dir
    )
    assert sorted(row.record_id for row in result_df.collect()) == [1, 2, 4]
    with pytest.raises(ValueError, match="lacks .*obs_id"):
        reports.holiday_impact(spark, loaded_dir)


def test_monthly_store_writes_and_reads_only_relevant_partitions(
    spark, tmp_path, output
):
    facts = [
        {
            "date_time": datetime(2012, month, 2),
            **DEFAULT_PRECIPITATION,
            **DEFAULT_FACT_VALUES,
        }
        for month in (9, 10, 11, 12)
    ]
    requests = [
        {"verb": "PUT", "record_id": 2, "traffic_volume": 77},
        {"verb": "DELETE", "record_id": 4},
        {"verb": "GET", "record_id": 1},
        {"verb": "POST", "date_time": datetime(2012, 1, 1), **DEFAULT_FACT_VALUES},
    ]
    data_dir = made_up.write_tables(
        tmp_path / "given",
        traffic_records=made_up.assign_ids(facts, "record_id"),
        record_requests=made_up.assign_ids(requests, "request_id"),
        **DIMENSIONS,
    )
    for _ in range(2):
        result_df = stores_in_use.monthly_store_change_and_read(spark, data_dir, output)
        actual_df = result_df.select("read_kind", "record_id", "traffic_volume")
        assert sorted(actual_df.collect()) == [("latest", 3, 5), ("range", 2, 77)]
        folders = Store(spark, output).folders("traffic_records")
        version_by_month = {
            folder[-7:]: int(Path(folder).parent.name[:6]) for folder in folders
        }
        assert version_by_month == {
            "2012-01": 2,
            "2012-09": 1,
            "2012-10": 2,
            "2012-11": 1,
        }
    assert get_scanned_months(reads.records_in_range_enriched(spark, output)) == {
        "2012-10"
    }
    assert get_scanned_months(reads.latest_record_enriched(spark, output)) == {
        "2012-11"
    }
