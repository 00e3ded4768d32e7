"""Conversions and checks for documents: one row per reading, with nested weather and calendar fields."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.columns import named_struct
from seriesflow.functions.labels import make_doc_id, holiday_flag, holiday_name
from seriesflow.functions.numbers import FREEZING_KELVIN, is_finite, kelvin_to_celsius
from seriesflow.functions.times import calendar_fields
from seriesflow.operators.payloads import MEASURE_MEMBERS
from seriesflow.schemas import (
    CALENDAR_FIELDS,
    DEFAULT_WEATHER,
    DOCUMENT_COLUMNS,
    WEATHER_MEASURES,
)

# Document IDs start with eight hex digits that identify the document's source.
MIGRATED_PREFIX = "fac70000"
POSTED_PREFIX = "add00000"

# Celsius is stored to two decimals, so allow 0.005 for rounding plus a margin for floating-point error.
CELSIUS_TOLERANCE = 0.006


def from_facts(denormalized_df: DataFrame) -> DataFrame:
    """Convert denormalized facts to documents, keeping `record_id` and deriving `doc_id` from it."""
    document_cols = {
        "doc_id": make_doc_id(MIGRATED_PREFIX, F.col("record_id")),
        "holiday": F.col("holiday_name"),
        "is_holiday": holiday_flag(F.col("holiday_name")),
        **{field: F.col(name) for name, field in MEASURE_MEMBERS.items()},
        "temp_celsius": kelvin_to_celsius(F.col("temp")),
        "weather": named_struct(
            {"main": F.col("weather_main"), "description": F.col("weather_description")}
        ),
        "time_features": named_struct(calendar_fields(F.col("date_time"))),
    }
    return denormalized_df.withColumns(document_cols).select(
        "record_id", *DOCUMENT_COLUMNS
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the `weather` and `time_features` structs into top-level columns, preserving nulls."""
    return documents.selectExpr(
        "* EXCEPT (weather, time_features)",
        "weather.main AS weather_main",
        "weather.description AS weather_description",
        "time_features.*",
    )


def to_readings(documents: DataFrame) -> DataFrame:
    """Add the flat reading columns, filling missing measures with 0 and missing labels with defaults."""
    flat_df = documents.withColumns(
        {
            "holiday": holiday_name(F.nullif("holiday", F.lit(""))),
            "weather_main": F.col("weather.main"),
            "weather_description": F.col("weather.description"),
            **{name: F.col(field) for name, field in MEASURE_MEMBERS.items()},
        }
    )
    return flat_df.fillna(DEFAULT_WEATHER).fillna(0, subset=list(WEATHER_MEASURES))


def unused_id_prefix(documents: DataFrame) -> str:
    """Find an eight-digit hex prefix that no stored ID uses, so new IDs cannot collide with them."""
    candidates = (f"{number:08x}" for number in count(int(POSTED_PREFIX, 16)))
    return next(
        prefix
        for prefix in candidates
        if not documents.filter(F.col("doc_id").startswith(prefix)).count()
    )


def find_inconsistent_fields(documents: DataFrame) -> DataFrame:
    """Return one row per derived `field` whose `stored` and `expected` values differ, both cast to double."""
    calendar = calendar_fields(F.col("date_time"))
    derived_fields = {
        "is_holiday": (F.col("is_holiday"), holiday_flag(F.col("holiday"))),
        "temp_celsius": (F.col("temp_celsius"), F.col("temp_kelvin") - FREEZING_KELVIN),
        **{
            name: (F.col(f"time_features.{name}"), calendar[name])
            for name in CALENDAR_FIELDS
        },
    }
    stack_args = []
    for name, (stored, expected) in derived_fields.items():
        stack_args += [F.lit(name), stored.cast("double"), expected.cast("double")]
    unpivot_expr = F.stack(F.lit(len(derived_fields)), *stack_args).alias(
        "field", "stored", "expected"
    )

    stored = F.col("stored")
    expected = F.col("expected")
    tolerance = F.when(F.col("field") == "temp_celsius", CELSIUS_TOLERANCE).otherwise(
        0.0
    )
    is_mismatch = (
        is_finite(stored) & is_finite(expected) & (F.abs(stored - expected) > tolerance)
    )
    return documents.select("doc_id", unpivot_expr).filter(is_mismatch)
