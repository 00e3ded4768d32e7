"""Tests for streaming ingestion from a landing directory."""

import os
from datetime import datetime
from pathlib import Path

from seriesflow.sources.store import Store
from seriesflow.sources.tables import table_path
from seriesflow.streaming import runner, series
from tests import made_up


def test_ingests_files_regardless_of_modification_time(spark, tmp_path, output):
    landing = tmp_path / "landing"
    landing.mkdir()
    readings = made_up.assign_ids(
        made_up.make_hourly_readings(1, datetime(2013, 1, 1), 24), "obs_id"
    )
    stream_df = runner.read_parquet_stream(spark, str(landing), "observations")
    query = runner.start(stream_df, output, series.merge_daily_traffic)
    try:
        for year, observations in ((2020, readings[:20]), (2013, readings[20:])):
            data_dir = made_up.write_tables(
                tmp_path / str(year), observations=observations
            )
            file, mtime = (
                Path(table_path(data_dir, "observations")),
                datetime(year, 1, 2).timestamp(),
            )
            os.utime(file, (mtime, mtime))
            file.rename(landing / f"{year}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        day.reading_count
        for day in series.get_daily_traffic_table(Store(spark, output)).read().collect()
    ] == [24]
