"""Streaming ingestion of CSV files and posted documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import loading
from seriesflow.operators.documents import POSTED_PREFIX
from seriesflow.operators.joins import union_by_name
from seriesflow.schemas import VOLUME
from seriesflow.sources.store import Store
from seriesflow.streaming.runner import REPLAY_BATCHES, replay_table


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Ingest a stream of CSV files exactly once and return a summary for each file."""
    store = replay_table(
        spark, data_dir, "csv_files", output, loading.ingest_files, batches
    )
    ingested_df = union_by_name(
        store.read("files"),
        store.read("observations").select("file_id", "station_id", "date_time", VOLUME),
        store.read("quarantine").select("file_id", "station_id", "reasons"),
    )
    return ingested_df.groupBy("file_id", "station_id").agg(
        F.count(VOLUME).alias("accepted_lines"),
        F.count("reasons").alias("rejected_lines"),
        F.coalesce(F.sum(VOLUME), F.lit(0)).alias("volume_sum"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )


def stream_doc_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Ingest a stream of payloads, maintaining each station's counts and latest reading."""
    stations = replay_table(
        spark, data_dir, "doc_payloads", output, merge_payloads, batches
    ).read("stations")
    return stations.selectExpr(
        "station_id",
        "accepted",
        "rejected",
        "latest.payload_id AS latest_payload_id",
        "latest.date_time AS latest_time",
        f"latest.{VOLUME} AS latest_volume",
    )


def merge_payloads(store: Store, payloads: DataFrame) -> None:
    """Append payloads to `documents` or `quarantine` and update the aggregates in `stations`."""
    accepted_df, rejected_df = loading.ingest_payloads(store, payloads, POSTED_PREFIX)
    latest_expr = f"struct(date_time, payload_id, {VOLUME}) AS latest"
    partial_aggregates = union_by_name(
        accepted_df.selectExpr(
            "station_id", "1L AS accepted", "0L AS rejected", latest_expr
        ),
        rejected_df.selectExpr("station_id", "0L AS accepted", "1L AS rejected"),
        *([store.read("stations")] if "stations" in store else []),
    )
    store.replace(
        stations=partial_aggregates.groupBy("station_id").agg(
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            F.max("latest").alias("latest"),
        )
    )
