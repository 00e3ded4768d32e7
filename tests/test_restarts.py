"""Jobs are idempotent: a rerun or a restart after a crash produces the same tables as a single clean run."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from seriesflow.jobs import discover_jobs, load_equivalent_sql
from seriesflow.plans.refresh import end_to_end_refresh
from seriesflow.sources.store import Store
from seriesflow.streaming.record_changes import stream_record_changes
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    without,
)

JOBS = discover_jobs()


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit fail after its files have been written."""

    def inject_failure(fail_at: int) -> None:
        original_commit = Store.commit
        call_counter = count(1)

        def commit_or_crash(store, **metadata):
            if next(call_counter) == fail_at:
                raise SimulatedCrash
            original_commit(store, **metadata)

        monkeypatch.setattr(Store, "commit", commit_or_crash)

    return inject_failure


@pytest.mark.parametrize(
    "name",
    [
        "csv_ingest",
        "csv_load_linked_tables",
        "doc_intake_insert",
        "doc_json_export",
        "doc_requests_replay",
        "doc_store_setup_and_reports",
        "record_requests_replay",
        "staged_records_append",
        "star_to_docs_migration",
    ],
)
def test_crash_publishes_nothing_and_rerun_is_idempotent(
    spark, awkward_dir, output, stop_at_commit, name
):
    stop_at_commit(1)
    with pytest.raises(SimulatedCrash):
        JOBS[name](spark, awkward_dir, output)
    assert Store(spark, output).version == 0

    restarted_df = JOBS[name](spark, awkward_dir, output)
    if load_equivalent_sql(name):
        assert_same_table(restarted_df, run_sql(awkward_dir, load_equivalent_sql(name)))
    assert_same_rows(
        collect_rows(JOBS[name](spark, awkward_dir, output)), collect_rows(restarted_df)
    )


@pytest.mark.parametrize(
    ("name", "column", "idle"),
    [("staged_records_upsert", "change", "unchanged")],
)
def test_upsert_is_idempotent(spark, awkward_dir, output, name, column, idle):
    first_run = collect_rows(JOBS[name](spark, awkward_dir, output))
    second_run = collect_rows(JOBS[name](spark, awkward_dir, output))
    assert_same_rows(second_run, [row | {column: idle} for row in first_run])


@pytest.mark.parametrize(
    "name", [n for n in JOBS if n.startswith("stream_") and load_equivalent_sql(n)]
)
def test_stream_resumes_after_crash(spark, awkward_dir, output, stop_at_commit, name):
    stop_at_commit(3)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, awkward_dir, output, batches=4)
    assert Store(spark, output).notes["batch"] == 0
    resumed_df = JOBS[name](spark, awkward_dir, output, batches=2)
    assert_same_table(resumed_df, run_sql(awkward_dir, load_equivalent_sql(name)))


def test_committed_but_unacknowledged_batch_is_applied_exactly_once(
    spark, awkward_dir, output, monkeypatch
):
    name = "stream_daily_traffic"
    original_commit = Store.commit

    def commit_then_crash(store, **metadata):
        original_commit(store, **metadata)
        if metadata.get("batch") == 1:
            raise SimulatedCrash

    monkeypatch.setattr(Store, "commit", commit_then_crash)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, awkward_dir, output)
    resumed_df = JOBS[name](spark, awkward_dir, output)
    assert_same_table(resumed_df, run_sql(awkward_dir, load_equivalent_sql(name)))


def test_out_of_order_requests_match_batch_replay_after_restart(
    spark, awkward_dir, scattered_dir, output, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(StreamingQueryException):
        stream_record_changes(spark, scattered_dir, output)
    actual = collect_rows(stream_record_changes(spark, scattered_dir, output))

    outcomes = run_sql(
        awkward_dir, load_equivalent_sql("record_request_outcomes")
    ).to_pylist()
    post_request_ids = {
        row["record_id"]: row["request_id"] for row in outcomes if row["verb"] == "POST"
    }
    expected = [
        dict(
            record,
            created_by=post_request_ids.get(key),
            stored_record_id=None if key in post_request_ids else key,
        )
        for record in run_sql(
            awkward_dir, load_equivalent_sql("record_requests_replay")
        ).to_pylist()
        for key in [record["record_id"]]
    ]
    assert_same_rows(without(actual, "record_id"), without(expected, "record_id"))
    assert sorted(row["record_id"] for row in actual) == sorted(
        row["record_id"] for row in expected
    )
    invalid_df = Store(spark, output).read("invalid")
    assert 0 < invalid_df.count() == invalid_df.select("request_id").distinct().count()


@pytest.mark.parametrize("name", ["stream_series_features", "stream_latest_prediction"])
def test_stream_result_is_independent_of_arrival_order(
    spark, awkward_dir, scattered_dir, name
):
    assert_same_table(
        JOBS[name](spark, scattered_dir),
        run_sql(awkward_dir, load_equivalent_sql(name)),
    )
