"""Star schema for traffic data: a fact table with holiday and weather dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.columns import all_of, all_not_null
from seriesflow.functions.labels import holiday_flag, holiday_name
from seriesflow.functions.numbers import nan_to_null
from seriesflow.operators.joins import join_dimension
from seriesflow.operators.ordering import Series, with_position
from seriesflow.schemas import (
    DEFAULT_PRECIPITATION,
    FLOAT_MEASURES,
    LABEL_WIDTHS,
    VOLUME,
    WEATHER_LABELS,
    WEATHER_MEASURES,
)
from seriesflow.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key column and maximum label lengths in characters."""

    table: str
    id: str
    widths: Mapping[str, int]

    @property
    def labels(self) -> list[str]:
        """The label columns that form the natural key."""
        return list(self.widths)

    def fits(self) -> Column:
        """Return a predicate that checks every label is non-null and within its length limit."""
        within_limits = all_of(
            F.length(label) <= max_length for label, max_length in self.widths.items()
        )
        return all_not_null(self.labels) & within_limits


HOLIDAY_DIM = Dimension(
    "holidays", "holiday_id", {"holiday_name": LABEL_WIDTHS["holiday"]}
)
WEATHER_DIM = Dimension(
    "weather_conditions",
    "weather_id",
    {label: LABEL_WIDTHS[label] for label in WEATHER_LABELS},
)
STAR_LABELS = (*HOLIDAY_DIM.labels, *WEATHER_DIM.labels)


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its two dimensions. `last_id` is the highest record ID ever assigned."""

    TABLE_NAMES: ClassVar = ("traffic_records", HOLIDAY_DIM.table, WEATHER_DIM.table)

    facts: DataFrame
    holidays: DataFrame
    weather: DataFrame
    last_id: int | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The fact and dimension DataFrames, keyed by table name."""
        return dict(zip(self.TABLE_NAMES, (self.facts, self.holidays, self.weather)))

    @property
    def dimensions(self) -> list[tuple[Dimension, DataFrame]]:
        """Each dimension's definition paired with its DataFrame."""
        return [(HOLIDAY_DIM, self.holidays), (WEATHER_DIM, self.weather)]

    def highest_given_id(self) -> int:
        """Return the record ID high-water mark. New facts start above it to avoid reusing deleted IDs.

        Only IDs above `last_id` can raise the mark, so the scan skips row groups without any.
        """
        if self.last_id is None:
            return highest_id(self.facts, "record_id")
        # Skip the filter when `last_id` is negative: an empty result would yield 0 and override it.
        candidates = (
            self.facts
            if self.last_id < 0
            else self.facts.filter(F.col("record_id") > self.last_id)
        )
        return max(highest_id(candidates, "record_id"), self.last_id)

    def wide(self, how: str = "inner") -> DataFrame:
        """Denormalize the facts with their three label columns. A `left` join keeps orphaned facts."""
        joined_df = self.facts
        for dimension, dimension_df in self.dimensions:
            joined_df = join_dimension(
                joined_df, dimension_df, [dimension.id], ["record_id"], how
            )
        return joined_df.select(*self.facts.columns, *STAR_LABELS)


def highest_id(df: DataFrame, column: str) -> int:
    """Return the maximum ID in `column`, or 0 if the DataFrame is empty."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def with_holiday_name(readings: DataFrame) -> DataFrame:
    """Add `holiday_name`, the holiday dimension's natural key, to flat readings."""
    return readings.withColumn("holiday_name", holiday_name(F.col("holiday")))


def count_labels(readings: DataFrame, dimension: Dimension) -> DataFrame:
    """Count flat readings per combination of the dimension's labels, as `observation_count`."""
    grouped = with_holiday_name(readings).groupBy(*dimension.labels)
    return materialize(grouped.agg(F.count("*").alias("observation_count")))


def build_id_lookup(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to one surrogate key, using the lowest ID if there are duplicates."""
    return dimension_df.groupBy(*dimension.labels).agg(
        F.min(dimension.id).alias(dimension.id)
    )


def build_new_dimension_rows(
    dimension_df: DataFrame, labels: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build rows for valid labels missing from the dimension, assigning the next sequential IDs.

    `labels` must already be deduplicated.
    """
    valid_labels = labels.filter(dimension.fits()).select(*dimension.labels)
    new_labels = valid_labels.join(dimension_df, dimension.labels, "left_anti")
    next_id = highest_id(dimension_df, dimension.id) + 1
    numbered_df = with_position(
        new_labels, Series(tuple(dimension.labels)), dimension.id, next_id
    )
    return numbered_df.select(dimension.id, *dimension.labels)


def build_dimension(
    readings: DataFrame, dimension: Dimension, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Build a dimension from flat readings, with IDs from 1 in label order and `observation_count`.

    Spellings that compare equal under the collation are merged into one row with the most frequent
    spelling, breaking ties by code point order. `spelling_count` is the number of spellings merged.
    """
    label_counts = count_labels(readings, dimension).filter(dimension.fits())
    collated_keys = [F.collate(label, collation) for label in dimension.labels]
    merged_df = label_counts.groupBy(*collated_keys).agg(
        F.min(F.struct(-F.col("observation_count"), *dimension.labels)).alias(
            "commonest"
        ),
        F.count("*").alias("spelling_count"),
        F.sum("observation_count").alias("observation_count"),
    )
    count_columns = ("spelling_count", "observation_count")
    dimension_df = merged_df.select(
        *(f"commonest.{label}" for label in dimension.labels), *count_columns
    )
    numbered_df = with_position(
        dimension_df, Series(tuple(dimension.labels)), dimension.id, first=1
    )
    return numbered_df.select(dimension.id, *dimension.labels, *count_columns)


def resolve_dimension_keys(
    readings: DataFrame, star: StarSchema, row_id: Sequence[str]
) -> DataFrame:
    """Convert flat readings to candidate fact rows, recording any rejection reason in `fault`.

    Dimension keys are looked up by exact label match. NaN is treated as null, and null rain or
    snow defaults to zero.
    """
    df = with_holiday_name(readings)
    df = df.withColumns(
        {name: nan_to_null(F.col(name)) for name in FLOAT_MEASURES}
    ).fillna(DEFAULT_PRECIPITATION)
    for dimension, dimension_df in star.dimensions:
        df = join_dimension(
            df, build_id_lookup(dimension_df, dimension), dimension.labels, row_id
        )
    return df.withColumn(
        "fault",
        F.when(~all_not_null(["date_time", "temp", "clouds_all", VOLUME]), "incomplete")
        .when(F.isnull("holiday_id"), "unknown_holiday")
        .when(F.isnull("weather_id"), "unknown_weather"),
    )


def split_into_linked_tables(
    readings: DataFrame, key_column: str
) -> dict[str, DataFrame]:
    """Split each reading into weather, holiday and traffic rows linked by its unique `key_column`.

    Unlike the star schema's dimensions, these tables are not deduplicated.
    """
    weather_id = F.col(key_column).alias("weather_id")
    holiday_id = F.col(key_column).alias("holiday_id")
    return {
        "weather": readings.select(weather_id, *WEATHER_MEASURES, *WEATHER_LABELS),
        "holiday": readings.select(
            holiday_id,
            F.col("holiday").alias("holiday_name"),
            holiday_flag(F.col("holiday")).alias("is_holiday"),
        ),
        "traffic_data": readings.select(
            "station_id",
            F.col("date_time").alias("datetime"),
            VOLUME,
            weather_id,
            holiday_id,
        ),
    }
