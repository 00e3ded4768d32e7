"""Ingestion jobs for the CSV files delivered by stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import csv_lines, loading
from seriesflow.operators.joins import union_by_name
from seriesflow.operators.ordering import Series, with_position
from seriesflow.operators.star import STAR_LABELS, split_into_linked_tables
from seriesflow.schemas import MEASURES, READING_COLUMNS
from seriesflow.sources.loose_files import LooseFiles
from seriesflow.sources.scratch import materialize
from seriesflow.sources.store import Store
from seriesflow.sources.tables import read_deliveries, read_star_or_empty


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid CSV lines as typed observations and quarantine the rest; return the observations.

    Files loaded by a previous run are skipped.
    """
    store = Store(spark, output)
    loading.ingest_files(store, read_deliveries(spark, data_dir))
    store.commit()
    return store.read("observations").select("file_id", "station_id", *READING_COLUMNS)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return invalid CSV lines with their rejection reasons, for the sender to fix."""
    validated_df = csv_lines.check_lines(read_deliveries(spark, data_dir))
    rejected_df = validated_df.filter("reasons != ''").select(
        *loading.QUARANTINED_LINE_COLUMNS
    )
    return Store(spark, output).publish("quarantine", rejected_df).drop("line_no")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values per CSV file to detect schema drift."""
    return csv_lines.infer_types(read_deliveries(spark, data_dir))


def csv_missing_counts(
    spark: SparkSession,
    data_dir: str,
    markers: Sequence[str] = csv_lines.MISSING_MARKERS,
) -> DataFrame:
    """Count absent fields and missing values per column in the raw CSV files, before defaults are applied."""
    return csv_lines.count_missing_values(read_deliveries(spark, data_dir), markers)


def load_csv_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one CSV file of any size in parallel, assigning ids in file order; return each line's outcome.

    `data_dir` is the path of the file itself. Reruns are idempotent, and a file modified since loading is rejected.
    """
    store = Store(spark, output)
    valid_df = loading.ingest_files(
        store, LooseFiles.under(spark, data_dir, pattern="*")
    )
    last_id = store.notes.get("last_line_id", 0)
    row_count = valid_df.count()
    store.append(
        records=with_position(
            valid_df, Series(csv_lines.LINE_ID), "record_id", last_id + 1, row_count
        )
    )
    store.commit(last_line_id=last_id + row_count)
    rejected_df = store.read("quarantine").select("line_no", "reasons")
    lines_df = union_by_name(
        store.read("records").withColumn("reasons", F.lit("")), rejected_df
    )
    return lines_df.select(
        "line_no", "record_id", "reasons", "station_id", *READING_COLUMNS
    )


def csv_load_linked_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each valid CSV line into linked weather, holiday and traffic rows; return them joined.

    The three tables and the list of loaded files are published in a single commit.
    """
    store = Store(spark, output)
    valid_df = loading.ingest_files(store, read_deliveries(spark, data_dir))
    last_link_id = store.notes.get("last_link", 0)
    keyed_df = with_position(
        valid_df, Series(csv_lines.LINE_ID), "link", first=last_link_id + 1
    )
    store.append(**split_into_linked_tables(materialize(keyed_df), "link"))
    store.commit(last_link=last_link_id + valid_df.count())
    traffic_df, weather_df, holiday_df = map(
        store.read, ("traffic_data", "weather", "holiday")
    )
    joined_df = traffic_df.join(weather_df, "weather_id").join(holiday_df, "holiday_id")
    return joined_df.select(
        *dict.fromkeys(traffic_df.columns + weather_df.columns + holiday_df.columns)
    )


def csv_to_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid CSV lines into a copy of the star schema, extending its dimensions; return all facts."""
    store = Store(spark, output)
    valid_df = loading.ingest_files(store, read_deliveries(spark, data_dir))
    star = loading.extend_star(store, read_star_or_empty(spark, data_dir), valid_df)
    store.commit()
    is_new = F.col("record_id") > store.notes["last_copied_id"]
    return star.wide("left").select(
        "record_id",
        "station_id",
        "date_time",
        *STAR_LABELS,
        *MEASURES,
        is_new.alias("is_new")
    )
