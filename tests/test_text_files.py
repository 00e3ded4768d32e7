"""CSV and JSON Lines files are read in splits, round-trip without data loss, and are never silently skipped."""

from datetime import datetime

import pytest

from seriesflow.operators import csv_lines
from seriesflow.plans import csv_loads
from seriesflow.schemas import READING_COLUMNS
from seriesflow.sources import text_files
from seriesflow.sources.loose_files import LooseFiles
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_table
from tests import made_up
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    count_scanned_rows,
    settings,
    stored,
    without,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 8_000,
    "spark.sql.files.openCostInBytes": 1,
}
READINGS = made_up.make_hourly_readings(7, datetime(2013, 1, 1), 1000)


def test_files_read_in_splits_match_table_source(spark, awkward_dir, tmp_path):
    for file in stored(awkward_dir, "csv_files"):
        folder = tmp_path / f"station_id={file['station_id']}"
        folder.mkdir(exist_ok=True)
        (folder / f"file {file['file_id']}.csv").write_bytes(
            (file["content"] or "").encode()
        )
    raw_files = LooseFiles.under(spark, str(tmp_path))
    table_df = read_table(spark, awkward_dir, "csv_files")
    with settings(spark, SMALL_SPLITS_CONF):
        for operator in (csv_lines.check_lines, csv_lines.infer_types):
            assert_same_rows(
                *(
                    without(collect_rows(operator(source)), "file_id")
                    for source in (raw_files, table_df)
                )
            )


def test_single_file_is_read_in_parallel_and_numbered_in_file_order(
    spark, tmp_path, output
):
    # Synthetic data: one line with an invalid station ID and one with a missing temperature.
    lines = [
        *READINGS[:500],
        READINGS[0] | {"station_id": "x"},
        READINGS[0] | {"temp": None},
        *READINGS[500:],
    ]
    (file := tmp_path / "counts.txt").write_text(
        made_up.as_csv(lines, ("station_id", *READING_COLUMNS)[::-1])
    )
    with settings(spark, SMALL_SPLITS_CONF):
        loaded = collect_rows(
            csv_loads.load_csv_file(spark, str(file), output).orderBy("line_no")
        )
    assert len(Store(spark, output).read("observations").inputFiles()) > 3
    assert [row["line_no"] for row in loaded] == list(range(2, 1004))
    assert [(row["reasons"], row["record_id"]) for row in loaded[500:502]] == [
        ("station_id", None),
        ("temp", None),
    ]
    assert without(
        loaded[:500] + loaded[502:], "line_no", "reasons"
    ) == made_up.assign_ids(READINGS, "record_id")
    assert (
        collect_rows(
            csv_loads.load_csv_file(spark, str(file), output).orderBy("line_no")
        )
        == loaded
    )


def test_header_detection_avoids_full_scan(spark, tmp_path, monkeypatch):
    (file := tmp_path / "counts.csv").write_text(made_up.as_csv(READINGS))
    scan_counts = []
    monkeypatch.setattr(
        csv_lines,
        "materialize",
        lambda df: scan_counts.append(count_scanned_rows(df)) or materialize(df),
    )
    with settings(spark, SMALL_SPLITS_CONF | {"spark.sql.adaptive.enabled": False}):
        assert csv_lines.check_lines(LooseFiles.under(spark, str(file))).count() == len(
            READINGS
        )
    assert 0 < sum(scan_counts) < len(READINGS) / 4


@pytest.mark.parametrize("sizes", [{}, LARGE_DATA_CONF])
def test_header_is_first_non_empty_line_across_splits(spark, tmp_path, sizes):
    # Synthetic data: blank files, splits containing only empty lines, and duplicate lines.
    contents = [
        "",
        "\n\r\n",
        "\r\n" * 9000 + "temp\n\n1\n1",
        "temp\n" + "\n" * 9000 + "temp\n2\n",
        " \n3\n",
        "temp",
    ]
    for station, content in enumerate(contents):
        (folder := tmp_path / f"station_id={station}").mkdir()
        (folder / "counts.csv").write_bytes(content.encode())
    with settings(spark, SMALL_SPLITS_CONF | sizes):
        lines_df = csv_lines.check_lines(LooseFiles.under(spark, str(tmp_path)))
        actual = sorted(lines_df.select("station_id", "line_no", "temp").collect())
    assert actual == [
        (2, 9003, 1),
        (2, 9004, 1),
        (3, 9002, None),
        (3, 9003, 2),
        (4, 2, None),
    ]


def test_ingest_loads_new_files_and_rejects_modified_files(spark, tmp_path, output):
    (folder := tmp_path / "delivered").mkdir()
    (folder / "a.csv").write_text(made_up.as_csv(READINGS[:1]))
    assert csv_loads.csv_ingest(spark, str(folder), output).count() == 1
    (folder / "b.csv").write_text(made_up.as_csv(READINGS[:2]))
    assert csv_loads.csv_ingest(spark, str(folder), output).count() == 3
    (folder / "a.csv").write_text(made_up.as_csv(READINGS[:3]))
    with pytest.raises(ValueError, match="changed since it was loaded: .*a.csv"):
        csv_loads.csv_ingest(spark, str(folder), output)


def test_missing_value_markers_are_configurable(spark, tmp_path):
    content = "temp,holiday\n-,None\n,x\n1\n"
    data_dir = made_up.write_tables(
        tmp_path, csv_files=[{"file_id": 1, "station_id": 1, "content": content}]
    )
    counts = {
        name: rest
        for name, *rest in csv_loads.csv_missing_counts(
            spark, data_dir, ["-"]
        ).collect()
    }
    assert (counts["temp"], counts["holiday"], counts["snow_1h"]) == (
        [2, 0, 1, 1],
        [2, 0, 0, 2],
        [2, 2, 0, 0],
    )


def test_read_csv_preserves_quoted_newlines_and_empty_strings(spark, tmp_path):
    (file := tmp_path / "a.csv").write_text(
        'n,at,label\n1,2013-03-10T02:30:00,"two\nlines"\n2,,""\n3,,\nNA,,NA\n'
    )
    df = text_files.read_csv(spark, str(file), multi_line=True, null_marker="NA")
    assert df.dtypes == [("n", "int"), ("at", "timestamp_ntz"), ("label", "string")]
    first_row = (1, datetime(2013, 3, 10, 2, 30), "two\nlines")
    assert df.collect() == [first_row, (2, None, ""), (3, None, None), (None,) * 3]


def test_json_lines_export_round_trips(spark, awkward_dir, output):
    store = Store(spark, output)
    documents_df = read_table(spark, awkward_dir, "traffic_docs")
    text_files.write_json_lines(store, "export", documents_df)
    reloaded_df = text_files.read_json_lines(
        spark, text_files.get_export_folder(store, "export")
    )
    assert (
        reloaded_df.count() == documents_df.count()
        and reloaded_df.exceptAll(documents_df).isEmpty()
    )
