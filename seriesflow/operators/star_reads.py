"""Time-based queries on the star schema that enrich facts with dimension labels."""

from dataclasses import replace

from pyspark.sql import DataFrame

from seriesflow.functions.times import TimestampLike
from seriesflow.operators.ordering import RECORDS, with_position
from seriesflow.operators.reads import between, page
from seriesflow.operators.star import StarSchema
from seriesflow.schemas import VOLUME

RANGE_COLUMNS = (
    VOLUME,
    "holiday_name",
    "weather_main",
    "temp",
    "rain_1h",
    "clouds_all",
)


def get_latest_enriched_fact(star: StarSchema) -> DataFrame:
    """Return the latest fact that has a match in both dimensions, with its labels."""
    return page(star.wide(), RECORDS, limit=1).drop("position")


def get_enriched_facts_in_range(
    star: StarSchema, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return enriched facts from `start` to `end` inclusive, with a 1-based `position` in time order."""
    enriched_df = replace(star, facts=between(star.facts, start, end)).wide()
    numbered_df = with_position(enriched_df, RECORDS.merged, first=1)
    return numbered_df.select(
        "record_id", "position", "station_id", "date_time", *RANGE_COLUMNS
    )
