"""Traffic reports aggregated by hour, weekday, holiday and weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.labels import day_type_label, holiday_flag
from seriesflow.functions.times import calendar_fields
from seriesflow.operators import reports
from seriesflow.operators.joins import join_dimension, is_broadcastable
from seriesflow.schemas import NO_HOLIDAY, VOLUME, WEATHER_LABELS
from seriesflow.sources.tables import read_star, read_table


def avg_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average traffic by hour of day from the fact table."""
    hourly_df = reports.facts_by_hour(read_table(spark, data_dir, "traffic_records"))
    return hourly_df.selectExpr(
        "hour_of_day", "avg_traffic", "record_count AS total_records"
    )


def stats_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank holidays and non-holidays by rounded average traffic, including min, max and record count."""
    star = read_star(spark, data_dir)
    agg_df = reports.facts_by_holiday(star)
    return reports.rank_groups(
        agg_df, F.col("avg_traffic"), ["holiday_name"], is_broadcastable(star.holidays)
    ).select(
        "holiday_name",
        "avg_traffic",
        "min_traffic",
        "max_traffic",
        "record_count",
        "position",
    )


def avg_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions in the star schema by rounded average traffic."""
    star = read_star(spark, data_dir)
    agg_df = reports.facts_by_weather(star)
    return reports.rank_groups(
        agg_df, F.col("avg_traffic"), WEATHER_LABELS, is_broadcastable(star.weather)
    ).selectExpr(
        *WEATHER_LABELS, "avg_traffic", "record_count AS observations", "position"
    )


def doc_avg_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average traffic grouped by the documents' stored hour field."""
    hourly_df = reports.documents_by_hour(read_table(spark, data_dir, "traffic_docs"))
    return hourly_df.selectExpr("hour_of_day", "avg_traffic", "record_count AS count")


def doc_holiday_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holiday and non-holiday traffic using the documents' stored `is_holiday` flag."""
    agg_df = reports.documents_by_day_type(read_table(spark, data_dir, "traffic_docs"))
    return agg_df.withColumnRenamed("record_count", "count").select(
        "is_holiday", "day_type", "avg_traffic", "min_traffic", "max_traffic", "count"
    )


def doc_avg_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions in the documents by unrounded average traffic."""
    agg_df = reports.documents_by_weather(read_table(spark, data_dir, "traffic_docs"))
    return reports.rank_groups(
        agg_df, F.expr("volume_sum / record_count"), WEATHER_LABELS
    ).selectExpr(
        *WEATHER_LABELS, "avg_traffic", "record_count AS observations", "position"
    )


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean traffic between holiday and non-holiday observations."""
    is_holiday = holiday_flag(F.col("holiday"))
    return (
        read_table(spark, data_dir, "observations")
        .groupBy(
            is_holiday.cast("int").alias("is_holiday"),
            day_type_label(is_holiday).alias("day_type"),
        )
        .agg(F.avg(VOLUME).alias("mean_volume"), F.count(VOLUME).alias("volume_count"))
    )


def station_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean non-holiday traffic by station, weekday and hour, flagging each day's peak hour."""
    star = read_star(spark, data_dir)
    non_holiday_df = star.holidays.filter(F.col("holiday_name") == NO_HOLIDAY)
    calendar = calendar_fields(F.col("date_time"))
    hourly_df = (
        join_dimension(
            star.facts, non_holiday_df, ["holiday_id"], ["record_id"], "inner"
        )
        .groupBy(
            "station_id",
            calendar["day_of_week"].alias("day_of_week"),
            calendar["hour"].alias("hour_of_day"),
            calendar["is_weekend"].alias("is_weekend"),
        )
        .agg(F.count("*").alias("record_count"), F.avg(VOLUME).alias("mean_volume"))
    )
    day_window = Window.partitionBy("station_id", "day_of_week")
    rank_window = day_window.orderBy(F.desc("mean_volume"), "hour_of_day")
    return hourly_df.withColumn("is_peak", F.row_number().over(rank_window) == 1)
