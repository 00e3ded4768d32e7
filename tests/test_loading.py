"""Tests for loads that generate their own IDs, read standalone files, or write to a database."""

import json
import math
from datetime import datetime

import pytest

from seriesflow.jobs import load_equivalent_sql
from seriesflow.models.forest import Setting
from seriesflow.plans import csv_loads, documents
from seriesflow.plans.refresh import end_to_end_refresh
from seriesflow.sources.store import Store
from tests import made_up
from tests.support import assert_same_rows, collect_rows, run_sql, stored, without


def run_reference_sql(data_dir: str, job_name: str) -> list[dict]:
    return run_sql(data_dir, load_equivalent_sql(job_name)).to_pylist()


def test_each_csv_line_gets_own_weather_and_holiday_rows(spark, awkward_dir, output):
    joined = collect_rows(csv_loads.csv_load_linked_tables(spark, awkward_dir, output))
    lines = [
        dict(
            line,
            datetime=line["date_time"],
            holiday_name=name,
            is_holiday=name != "None",
        )
        for line in run_reference_sql(awkward_dir, "csv_ingest")
        for name in [line["holiday"]]
    ]
    expected = without(lines, "file_id", "date_time", "holiday")
    assert_same_rows(without(joined, "weather_id", "holiday_id"), expected)
    for table, key in (("weather", "weather_id"), ("holiday", "holiday_id")):
        assert Store(spark, output).read(table).count() == len(
            {row[key] for row in joined}
        )
        assert len({row[key] for row in joined}) == len(lines)


def test_ingests_standalone_csv_files(spark, tmp_path):
    readings = made_up.make_hourly_readings(42, datetime(2013, 1, 1), 5)
    (tmp_path / "station_id=42").mkdir()
    (tmp_path / "station_id=42" / "a.csv").write_text(
        made_up.as_csv(readings), "utf-8-sig"
    )
    (tmp_path / "lone.csv").write_text(made_up.as_csv(readings[:1]))
    (tmp_path / "notes.txt").write_text(made_up.as_csv(readings))
    loaded = without(
        collect_rows(csv_loads.csv_ingest(spark, str(tmp_path))), "file_id"
    )
    assert_same_rows(loaded, [*readings, readings[0] | {"station_id": 0}])


def test_inserted_documents_get_unique_ids(spark, awkward_dir, output):
    inserted = collect_rows(documents.doc_intake_insert(spark, awkward_dir, output))
    payloads = run_reference_sql(awkward_dir, "conformed_payloads")
    expected = without(
        [payload for payload in payloads if payload["accepted"]], "accepted"
    )
    assert_same_rows(without(inserted, "inserted_id"), expected)

    store = Store(spark, output)
    existing_docs = stored(awkward_dir, "traffic_docs")
    valid_df = store.read("documents").filter("doc_id RLIKE '^[0-9a-f]{24}$'")
    assert valid_df.select("doc_id").distinct().count() == len(existing_docs) + len(
        expected
    )
    assert store.read("quarantine").filter("reasons != ''").count() == len(
        payloads
    ) - len(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_json_export_round_trips(spark, awkward_dir):
    def to_json_value(value):
        if isinstance(value, dict):
            return {
                name: to_json_value(inner)
                for name, inner in value.items()
                if inner is not None
            }
        if isinstance(value, float) and not math.isfinite(value):
            return json.dumps(value)
        return value.isoformat() if isinstance(value, datetime) else value

    lines = {
        line["doc_id"]: line
        for line in collect_rows(documents.doc_json_export(spark, awkward_dir))
    }
    source_docs = stored(awkward_dir, "traffic_docs")
    assert len(lines) == len(source_docs)
    for document in source_docs:
        expected = to_json_value({"_id": document.pop("doc_id"), **document})
        line = lines[expected["_id"]]
        assert json.loads(line["json"]) == expected
        assert (line["date_time_text"], line["member_count"]) == (
            expected["date_time"],
            len(expected),
        )


def test_doc_store_setup_writes_date_range_and_latest_reports(
    spark, awkward_dir, output
):
    documents.doc_store_setup_and_reports(spark, awkward_dir, output)
    valid_ids = {
        row["payload_id"]
        for row in run_reference_sql(awkward_dir, "doc_store_validation")
        if row["valid"]
    }
    scanned = run_reference_sql(awkward_dir, "doc_json_scan")
    ordered = sorted(
        (row["date_time"], row["payload_id"])
        for row in scanned
        if row["payload_id"] in valid_ids
    )
    store = Store(spark, output)
    in_range = (
        store.read("in_range")
        .orderBy("position")
        .select("date_time", "payload_id")
        .collect()
    )
    assert in_range == [
        (time, key) for time, key in ordered if f"{time:%F}" == "2012-10-02"
    ]
    assert (
        store.read("latest").select("date_time", "payload_id").collect() == ordered[-1:]
    )


def test_end_to_end_refresh_runs_from_single_csv_file(spark, tmp_path):
    readings = made_up.make_hourly_readings(0, datetime(2013, 1, 1), 1000)
    (tmp_path / "counts.csv").write_text(made_up.as_csv(readings))
    stages = end_to_end_refresh(
        spark, str(tmp_path / "counts.csv"), setting=Setting(max_depth=3, trees=2)
    )
    assert [stage.row_count for stage in stages.collect()] == [1000, 1000, 1000, 224, 1]
