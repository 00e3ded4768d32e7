"""Incremental updates to a persisted star schema, with read-after-write consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.times import TimestampLike
from seriesflow.operators import loading, reports
from seriesflow.operators.joins import union_by_name
from seriesflow.operators.ordering import RECORDS, with_position
from seriesflow.operators.reads import page
from seriesflow.plans.reads import RANGE_END, RANGE_START
from seriesflow.schemas import FACT_COLUMNS
from seriesflow.sources import monthly, tables
from seriesflow.sources.store import Store


def star_change_load_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema, apply the request log and load the CSV files, returning reports for each stage.

    Each stage is committed with its reports, so a rerun with the same `output` resumes at the first
    uncommitted stage. `output` can also be passed to any report job as its data directory.
    """
    store = Store(spark, output)
    source_star = tables.read_star(spark, data_dir)

    def apply_log() -> None:
        loading.apply_record_log(
            store,
            source_star,
            tables.read_deduplicated(spark, data_dir, "record_requests"),
        )

    def load_files() -> None:
        loading.extend_star(
            store,
            source_star,
            loading.ingest_files(store, tables.read_deliveries(spark, data_dir)),
        )

    stages = {
        "setup": lambda: store.create(**source_star.tables),
        "changed": apply_log,
        "loaded": load_files,
    }
    for stage, run_stage in stages.items():
        if f"reports_{stage}" not in store:
            run_stage()
            reports_df = reports.union_star_reports(
                reports.build_star_reports(loading.load_stored_star(store))
            )
            store.publish(
                f"reports_{stage}", reports_df.select(F.lit(stage).alias("stage"), "*")
            )
    return union_by_name(*(store.read(f"reports_{stage}") for stage in stages))


def monthly_store_change_and_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: TimestampLike = RANGE_START,
    end: TimestampLike = RANGE_END,
) -> DataFrame:
    """Partition the fact table by month, apply the request log to affected partitions and query the result."""
    store = Store(spark, output)
    source_star = tables.read_star(spark, data_dir)
    if "traffic_records" not in store:
        monthly.overwrite_months(
            store, "traffic_records", source_star.facts, RECORDS.order
        )
        store.commit()
    loading.apply_record_log(
        store, source_star, tables.read_deduplicated(spark, data_dir, "record_requests")
    )
    store.commit()
    return range_and_latest_records(spark, store.location, start, end)


def range_and_latest_records(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = RANGE_START,
    end: TimestampLike = RANGE_END,
) -> DataFrame:
    """Return fact rows from `start` to `end` plus the latest row, pruning monthly partitions if present."""
    range_df = tables.read_between(spark, data_dir, "traffic_records", start, end)
    latest_df = page(
        tables.read_latest_partition(spark, data_dir, "traffic_records"),
        RECORDS,
        limit=1,
    )
    dfs_by_kind = {
        "range": with_position(range_df, RECORDS.merged, first=1),
        "latest": latest_df,
    }
    result_df = union_by_name(
        *(df.withColumn("read_kind", F.lit(kind)) for kind, df in dfs_by_kind.items())
    )
    return result_df.select("read_kind", "position", *FACT_COLUMNS)
