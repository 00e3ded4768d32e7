"""Range, pagination and latest-row queries on the star schema and the document store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.times import TimestampLike
from seriesflow.operators import reads, star_reads
from seriesflow.operators.documents import flatten_documents
from seriesflow.operators.ordering import DOCUMENTS, RECORDS, Series, with_position
from seriesflow.operators.reads import DEFAULT_PAGE_SIZE, DOCUMENT_RANGE_SIZE
from seriesflow.schemas import VOLUME, WEATHER_LABELS
from seriesflow.sources.store import Store
from seriesflow.sources.tables import (
    read_between,
    read_latest_partition,
    read_star,
    read_table,
)

# Default time range for range reports: a single day.
RANGE_START = "2012-10-02 00:00:00"
RANGE_END = "2012-10-02 23:59:59"


def records_in_range_enriched(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = RANGE_START,
    end: TimestampLike = RANGE_END,
) -> DataFrame:
    """Return all facts from `start` to `end`, numbered in time order, with holiday and weather labels."""
    facts_df = read_between(spark, data_dir, "traffic_records", start, end)
    return star_reads.get_enriched_facts_in_range(
        replace(read_star(spark, data_dir), facts=facts_df), start, end
    )


def docs_in_range(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = RANGE_START,
    end: TimestampLike = RANGE_END,
) -> DataFrame:
    """Return all documents from `start` to `end`, with their `position` in time order."""
    docs_df = read_between(spark, data_dir, "traffic_docs", start, end)
    numbered_df = with_position(docs_df, DOCUMENTS.merged, first=1)
    return flatten_documents(numbered_df.select("position", *docs_df.columns))


def latest_record_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact across all stations, with its holiday and weather labels."""
    star = read_star(spark, data_dir)
    partition_df = read_latest_partition(spark, data_dir, "traffic_records")
    latest_df = star_reads.get_latest_enriched_fact(replace(star, facts=partition_df))
    # The latest monthly partition may contain only orphaned facts; if so, fall back to the full table.
    return (
        latest_df
        if partition_df.sameSemantics(star.facts) or not latest_df.isEmpty()
        else star_reads.get_latest_enriched_fact(star)
    )


def latest_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document across all stations."""
    partition_df = read_latest_partition(spark, data_dir, "traffic_docs")
    return flatten_documents(
        reads.page(partition_df, DOCUMENTS, limit=1).drop("position")
    )


def latest_doc_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each station."""
    return flatten_documents(
        reads.get_latest_rows(read_table(spark, data_dir, "traffic_docs"), DOCUMENTS)
    )


def records_page(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of facts across all stations, newest first."""
    return reads.page(
        read_table(spark, data_dir, "traffic_records"), RECORDS, limit, offset
    )


def docs_page(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of documents across all stations, newest first."""
    docs_df = read_table(spark, data_dir, "traffic_docs")
    return flatten_documents(reads.page(docs_df, DOCUMENTS, limit, offset))


def record_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, total volume, and first and last record ids for each range request."""
    requests_df = _read_range_requests(spark, data_dir)
    facts_df = read_table(spark, data_dir, "traffic_records")
    summaries_df = reads.summarize_ranges(facts_df, RECORDS, requests_df, VOLUME)
    has_bounds = F.isnotnull("start_time") & F.isnotnull("end_time")
    return requests_df.join(summaries_df, "request_id", "left").select(
        "request_id",
        F.when(has_bounds, "ok").otherwise("invalid").alias("outcome"),
        F.when(has_bounds, F.coalesce("row_count", F.lit(0))).alias("row_count"),
        F.when(has_bounds, F.coalesce("total", F.lit(0))).alias("volume_sum"),
        F.col("first_id").alias("first_record_id"),
        F.col("last_id").alias("last_record_id"),
    )


def doc_range_requests(
    spark: SparkSession, data_dir: str, size: int = DOCUMENT_RANGE_SIZE
) -> DataFrame:
    """Return the earliest `size` documents for each range request, flagging truncated results."""
    output_columns = ("doc_id", "date_time", VOLUME)
    docs_df = read_table(spark, data_dir, "traffic_docs").select(
        "station_id", *output_columns
    )
    results_df = reads.fetch_ranges(
        docs_df, DOCUMENTS, _read_range_requests(spark, data_dir), size
    )
    return results_df.select("request_id", "position", *output_columns, "truncated")


def record_page_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a page of a station's facts for each valid page request, and write out rejected requests."""
    facts_df = read_table(spark, data_dir, "traffic_records")
    return _process_page_requests(spark, data_dir, output, facts_df, RECORDS)


def doc_page_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a page of a station's documents for each valid page request, and write out rejected requests."""
    docs_df = flatten_documents(read_table(spark, data_dir, "traffic_docs"))
    pages_df = _process_page_requests(spark, data_dir, output, docs_df, DOCUMENTS)
    return pages_df.select(
        "request_id", "position", "doc_id", "date_time", VOLUME, *WEATHER_LABELS
    )


def _read_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "read_requests").filter("kind = 'range'")


def _process_page_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    df: DataFrame,
    series: Series,
) -> DataFrame:
    requests_df = reads.validate_page_requests(
        read_table(spark, data_dir, "read_requests")
    )
    Store(spark, output).publish(
        "rejected_requests", requests_df.filter("fault IS NOT NULL")
    )
    return reads.fetch_pages(df, series, requests_df.filter("fault IS NULL"))
