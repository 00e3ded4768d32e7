"""Check the contents of the side tables that jobs write alongside their main results."""

from collections import Counter
from statistics import fmean

import pytest

from seriesflow.jobs import load_equivalent_sql
from seriesflow.plans import backfills, documents, profiling, reads
from seriesflow.sources.store import Store
from tests.support import assert_same_rows, collect_rows, run_sql, stored, without


def run_reference_sql(data_dir: str, job_name: str) -> list[dict]:
    return run_sql(data_dir, load_equivalent_sql(job_name)).to_pylist()


def test_csv_profiling_writes_six_tables(spark, awkward_dir, output):
    profiling.explore_csv_series(spark, awkward_dir, output)
    store = Store(spark, output)
    rows = run_reference_sql(awkward_dir, "csv_ingest")
    volumes = [row["traffic_volume"] for row in rows]
    station_counts = Counter(row["station_id"] for row in rows)

    counts = collect_rows(store.read("column_counts"))
    assert_same_rows(
        without(counts, "data_type"),
        run_reference_sql(awkward_dir, "csv_missing_counts"),
    )
    assert all(row["missing_count"] for row in counts)
    assert {row["column_name"]: row["data_type"] for row in counts}[
        "date_time"
    ] == "timestamp_ntz"

    summary = (
        store.read("numeric_summary").filter("column_name = 'traffic_volume'").first()
    )
    assert (summary.value_count, summary.mean, summary.max) == (
        len(rows),
        pytest.approx(fmean(volumes)),
        max(volumes),
    )
    bins = store.read("volume_histogram").collect()
    assert len(bins) == 50 and sum(row[-1] for row in bins) == len(rows)
    assert (
        store.read("commonest_gaps").filter("position = 1").first().gap_seconds == 3600
    )
    assert store.read("trend_lines").count() == 3 * len(rows)
    assert dict(store.read("lag_pairs").groupBy("lag").count().collect()) == {
        lag: sum(max(0, row_count - lookback) for row_count in station_counts.values())
        for lag, lookback in ((1, 24), (168, 168), (720, 720))
    }


def test_rejected_page_requests_are_stored_with_reason(spark, awkward_dir, output):
    reads.record_page_requests(spark, awkward_dir, output)
    pages = [
        request
        for request in stored(awkward_dir, "read_requests")
        if request["kind"] == "page"
    ]
    reasons = {
        page["request_id"]: "page_offset"
        for page in pages
        if (page["page_offset"] or 0) < 0
    }
    reasons |= {
        page["request_id"]: "page_limit"
        for page in pages
        if page["page_limit"] not in (None, *range(1, 201))
    }
    rejected_df = (
        Store(spark, output).read("rejected_requests").select("request_id", "fault")
    )
    assert reasons and dict(rejected_df.collect()) == reasons


def test_corrupt_payload_bodies_are_preserved(spark, awkward_dir, output):
    documents.doc_json_scan(spark, awkward_dir, output)
    corrupt_ids = {
        row["payload_id"]
        for row in run_reference_sql(awkward_dir, "doc_json_scan")
        if row["corrupt"]
    }
    bodies = {
        row["payload_id"]: row["body"] for row in stored(awkward_dir, "doc_payloads")
    }
    scanned_df = (
        Store(spark, output).read("scanned").select("payload_id", "corrupt_body")
    )
    assert dict(scanned_df.collect()) == {
        key: body if key in corrupt_ids else None for key, body in bodies.items()
    }


def test_append_and_upsert_quarantine_constraint_violations(
    spark, awkward_dir, tmp_path
):
    append_dir = str(tmp_path / "appended")
    upsert_dir = str(tmp_path / "merged")
    backfills.staged_records_append(spark, awkward_dir, append_dir)
    backfills.staged_records_upsert(spark, awkward_dir, upsert_dir)
    outcomes = {
        row["stage_id"]: row["outcome"]
        for row in run_reference_sql(awkward_dir, "staged_records_append")
    }
    rejected = {
        key: outcome for key, outcome in outcomes.items() if outcome != "appended"
    }
    invalid = {
        key: outcome for key, outcome in rejected.items() if outcome != "duplicate_key"
    }
    assert (
        dict(
            Store(spark, append_dir)
            .read("quarantine")
            .select("stage_id", "outcome")
            .collect()
        )
        == rejected
    )
    assert (
        invalid
        and dict(
            Store(spark, upsert_dir)
            .read("quarantine")
            .select("stage_id", "fault")
            .collect()
        )
        == invalid
    )
