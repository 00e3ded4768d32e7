"""Test that micro-batches read and write only the affected data and do not block on model training."""

import threading
from datetime import datetime
from pathlib import Path

import pytest

from seriesflow.models import serving
from seriesflow.models.forest import Setting
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table, table_path
from seriesflow.streaming import live_scoring, model_refresh, runner, series
from tests import made_up
from tests.support import count_scanned_rows, settings

MANY_FILES_CONF = {"spark.sql.adaptive.enabled": False}


def test_history_keeps_200_documents_per_station_and_rewrites_only_updated_stations(
    spark, sample_dir, output
):
    store = Store(spark, output)
    documents = read_table(spark, sample_dir, "traffic_docs")
    counts = dict(documents.groupBy("station_id").count().collect())
    latest = (
        documents.filter(f"station_id = {max(counts, key=counts.get)}")
        .orderBy("date_time", "doc_id")
        .tail(1)[0]
    )
    live_scoring.update_history(store, documents.filter(f"doc_id != '{latest.doc_id}'"))
    folders_before = store.folders("history")

    assert (
        live_scoring.update_history(
            store, documents.filter(f"doc_id = '{latest.doc_id}'")
        ).count()
        == 200
    )
    assert store.folders("history") == folders_before
    assert store.read("history_pending").select("station_id").collect() == [
        (latest.station_id,)
    ]
    history = live_scoring.read_history(store)
    assert dict(history.groupBy("station_id").count().collect()) == {
        key: min(n, 200) for key, n in counts.items()
    }
    assert history.filter(f"doc_id = '{latest.doc_id}'").count() == 1


def test_scan_skips_days_between_affected_days(spark, sample_dir, output):
    with settings(spark, MANY_FILES_CONF):
        series.merge_daily_traffic(
            store := Store(spark, output), read_table(spark, sample_dir, "observations")
        )
        days = sorted(
            series.get_daily_traffic_table(store)
            .read()
            .select("day", "station_id")
            .collect()
        )
        affected_df = series.get_daily_traffic_table(store).rows_for(
            spark.createDataFrame([days[0], days[-1]])
        )
        assert (
            affected_df.count() == 2 and count_scanned_rows(affected_df) < len(days) / 2
        )


def test_rejects_source_table_modified_after_copy(spark, tmp_path, output):
    readings = made_up.assign_ids(
        made_up.make_hourly_readings(1, datetime(2013, 1, 1), 9), "obs_id"
    )
    series.stream_daily_traffic(
        spark,
        made_up.write_tables(tmp_path / "in", observations=readings[:3]),
        output,
        1,
    )
    with pytest.raises(ValueError, match="observations has changed"):
        series.stream_daily_traffic(
            spark,
            made_up.write_tables(tmp_path / "in", observations=readings),
            output,
            1,
        )


def test_scoring_commits_batch_while_training_is_blocked(spark, tmp_path, monkeypatch):
    readings = made_up.make_hourly_readings(1, datetime(2013, 1, 1), 1200)
    observations = made_up.assign_ids(readings, "obs_id")
    params = Setting(max_depth=2, trees=2)
    initial_dir = made_up.write_tables(
        tmp_path / "early", observations=observations[:800]
    )
    documents = made_up.as_documents(readings)
    incremental_dir = made_up.write_tables(
        tmp_path / "late", observations=observations[800:], traffic_docs=documents
    )
    model_store = Store(spark, str(tmp_path / "model"))
    scores_dir = str(tmp_path / "scores")
    model_refresh.merge_training(
        params, model_store, read_table(spark, initial_dir, "observations")
    )
    model_store.commit()

    fit_started = threading.Event()
    resume_fit = threading.Event()
    monkeypatch.setattr(
        serving, "train_and_save", lambda *_: fit_started.set() or resume_fit.wait(300)
    )

    def start_stream(table: str, location: str, merge):
        (landing := tmp_path / table).mkdir()
        Path(table_path(incremental_dir, table)).rename(landing / "batch.parquet")
        return runner.start(
            runner.read_parquet_stream(spark, str(landing), table),
            location,
            merge,
            availableNow=True,
        )

    training = start_stream(
        "observations",
        model_store.location,
        lambda *args: model_refresh.merge_training(params, *args),
    )
    try:
        assert fit_started.wait(300)
        start_stream(
            "traffic_docs", scores_dir, model_refresh.LiveScorer(model_store.location)
        ).awaitTermination()
        assert training.isActive
        assert Store(spark, scores_dir).read("predictions").select(
            "model_version"
        ).collect() == [(1,)]
    finally:
        resume_fit.set()
        training.awaitTermination()
