"""Check atomic commits, compaction, monthly partitions and cleanup of shared scratch storage."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from seriesflow.operators.ordering import RECORDS
from seriesflow.sources import monthly
from seriesflow.sources.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    get_shared_folder,
)
from seriesflow.sources.store import MAX_FOLDERS, Store
from seriesflow.sources.tables import read_table


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_writes_become_visible_atomically_on_commit(spark, output):
    writer = Store(spark, output)
    writer.publish("kept", spark.range(2))
    writer.write(replace={"new": spark.range(5)}, append={"kept": spark.range(3)})
    before = Store(spark, output)
    writer.commit(note=1)
    after = Store(spark, output)
    assert "new" not in before and before.read("kept").count() == 2
    assert (after.read("new").count(), after.read("kept").count(), after.notes) == (
        5,
        5,
        {"note": 1},
    )


def test_stale_writer_cannot_commit(spark, output):
    writer = Store(spark, output)
    stale_writer = Store(spark, output)
    writer.publish("table", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.publish("table", spark.range(9))
    assert Store(spark, output).read("table").count() == 1


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(FileNotFoundError, match="absent"):
        Store(spark, output).read("absent")


def test_compaction_merges_folders_and_preserves_rows(spark, output):
    store = Store(spark, output)
    for _ in range(MAX_FOLDERS + 2):
        store.append(ledger=spark.range(2, numPartitions=1))
        store.tidy("ledger")
    assert (len(store.folders("ledger")), store.read("ledger").count()) == (
        2,
        2 * (MAX_FOLDERS + 2),
    )


def test_monthly_partitions_are_sorted_pruned_and_overwritten_independently(
    spark, awkward_dir, output
):
    store = Store(spark, output)
    facts_df = read_table(spark, awkward_dir, "traffic_records")
    monthly.overwrite_months(store, "facts", facts_df, RECORDS.order)
    for file in get_input_files(store.read("facts")):
        timestamps = pq.ParquetFile(file).read()["date_time"].to_pylist()
        assert timestamps == sorted(timestamps)
        assert {f"period={timestamp:%Y-%m}" for timestamp in timestamps} == {
            file.parent.name
        }

    october_df = monthly.read_range(
        store, "facts", datetime(2012, 10, 1), "2012-10-31 23:59:59"
    )
    assert {file.parent.name for file in get_input_files(october_df)} == {
        "period=2012-10"
    }
    assert october_df.count() == facts_df.filter("month(date_time) = 10").count()
    latest_month_df = monthly.read_latest_month(store, "facts")
    assert {file.parent.name for file in get_input_files(latest_month_df)} == {
        "period=2013-03"
    }

    monthly.overwrite_months(
        store, "facts", october_df.filter("station_id = 5"), RECORDS.order
    )
    assert store.read("facts").count() == facts_df.count() - october_df.count() + 1


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
        assert all(
            file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            for file in scoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_result_outlives_intermediate_tables_but_not_enclosing_scope(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def double_ids():
        df = materialize(input_df.selectExpr("2 * id AS id"))
        intermediate_files.extend(get_input_files(df))
        return df

    with scratch_scope(spark):
        result_df = materialize_result(spark, double_ids)
        assert intermediate_files and not any(
            file.exists() for file in intermediate_files
        )
        assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]
    assert (
        not any(file.exists() for file in get_input_files(result_df))
        and input_df.count() == 3
    )


def test_compaction_skips_much_larger_folder(spark, output):
    store = Store(spark, output)
    store.append(ledger=spark.range(200_000).selectExpr("xxhash64(id) AS id"))
    (large_folder,) = store.folders("ledger")
    for _ in range(MAX_FOLDERS + 1):
        store.append(ledger=spark.range(2, numPartitions=1))
        store.tidy("ledger")
    assert store.folders("ledger")[:-1] == [large_folder]
    assert store.read("ledger").count() == 200_000 + 2 * (MAX_FOLDERS + 1)
