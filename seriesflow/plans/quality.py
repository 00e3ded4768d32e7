"""Data quality checks and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.labels import day_type_label, holiday_flag
from seriesflow.operators import constraints, documents, profile
from seriesflow.operators.joins import join_dimension, union_by_name
from seriesflow.operators.ordering import Series
from seriesflow.operators.reads import get_latest_rows
from seriesflow.schemas import LABELS, NO_HOLIDAY, VOLUME, WEATHER_LABELS
from seriesflow.sources.tables import read_star, read_table

STATION_TIME_KEY = ("station_id", "date_time")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare observations for analysis: fill null holidays, drop incomplete rows and flag holidays."""
    complete_df = (
        read_table(spark, data_dir, "observations")
        .fillna({"holiday": NO_HOLIDAY})
        .dropna()
    )
    is_holiday = holiday_flag(F.col("holiday"))
    return complete_df.withColumns(
        {"is_holiday": is_holiday.cast("int"), "day_type": day_type_label(is_holiday)}
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record ids across stored and staged facts, and duplicate stored (station, time) keys."""
    facts_df = read_table(spark, data_dir, "traffic_records")
    staged_df = read_table(spark, data_dir, "staged_records").select(
        "stage_id", "record_id"
    )
    ids_df = facts_df.select("record_id").union(
        staged_df.dropna().distinct().select("record_id")
    )
    violations_by_check = {
        "record_id": constraints.repeated_keys(ids_df, ["record_id"]),
        "station_time": constraints.repeated_keys(facts_df, STATION_TIME_KEY),
    }
    violations_df = union_by_name(
        *(
            df.withColumn("check_name", F.lit(name))
            for name, df in violations_by_check.items()
        )
    )
    return violations_df.select(
        "check_name", "record_id", *STATION_TIME_KEY, "row_count"
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts whose holiday or weather foreign key has no matching dimension row."""
    staged_df = read_table(spark, data_dir, "staged_records")
    validated_df = constraints.with_dangling(
        staged_df, read_star(spark, data_dir), "stage_id"
    )
    return validated_df.select("stage_id", F.inline("dangling"), "record_id").distinct()


def label_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case, which a case-insensitive database merges but the models don't."""
    return profile.find_case_collisions(
        read_table(spark, data_dir, "observations"), LABELS
    )


def doc_derived_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose holiday flag, Celsius value or calendar fields don't match their source fields."""
    return documents.find_inconsistent_fields(
        read_table(spark, data_dir, "traffic_docs")
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facts with documents, counting per station the readings that match, differ or are in only one store.

    Each store is first deduplicated by station and timestamp, keeping the row with the highest id.
    """
    star = read_star(spark, data_dir)
    facts_df = get_latest_rows(star.facts, Series(("record_id",), STATION_TIME_KEY))
    facts_df = join_dimension(facts_df, star.weather, ["weather_id"], ["record_id"])
    docs_df = get_latest_rows(
        read_table(spark, data_dir, "traffic_docs"),
        Series(("doc_id",), STATION_TIME_KEY),
    )

    record_struct = F.struct(VOLUME, "temp", *WEATHER_LABELS).alias("record")
    doc_struct = F.struct(
        VOLUME, "temp_kelvin", "weather.main", "weather.description"
    ).alias("document")
    joined_df = facts_df.select(*STATION_TIME_KEY, record_struct).join(
        docs_df.select(*STATION_TIME_KEY, doc_struct), list(STATION_TIME_KEY), "full"
    )
    return joined_df.groupBy("station_id").agg(
        F.expr("count_if(record = document) AS agreeing"),
        F.expr("count_if(record != document) AS differing"),
        F.expr("count_if(document IS NULL) AS only_in_records"),
        F.expr("count_if(record IS NULL) AS only_in_docs"),
    )
