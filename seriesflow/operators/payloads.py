"""Parse raw JSON payloads (`payload_id`, `station_id`, `body`) under different validation rules.

* `parse_payloads` extracts correctly typed fields and ignores the rest.
* `validate_payloads` applies the collection schema: strict types, few required fields, no defaults.
* `conform_payloads` applies the ingestion rules: numeric coercion, most fields required, defaults for the rest.
* `flatten` produces model input and also supports the legacy flat field names.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import json_text as js
from seriesflow.functions.columns import (
    alias_columns,
    all_not_null,
    any_of,
    format_failed_checks,
    with_expensive_columns,
)
from seriesflow.functions.labels import holiday_name
from seriesflow.functions.times import parse_day_first
from seriesflow.operators.joins import repartition_if_needed
from seriesflow.schemas import (
    CALENDAR_FIELDS,
    DEFAULT_WEATHER,
    DOCUMENT_FIELDS,
    NO_HOLIDAY,
    VOLUME,
    WEATHER_LABELS,
)

REQUIRED_MEMBERS = ("date_time", VOLUME, "weather", "temp_kelvin")
INTAKE_DEFAULTS = {
    "holiday": NO_HOLIDAY,
    "is_holiday": False,
    "rain_1h_mm": 0.0,
    "snow_1h_mm": 0.0,
}
NESTED_MEMBERS = {"weather": ("main", "description"), "time_features": CALENDAR_FIELDS}
# Maps each measure's flat column name to its document field name.
MEASURE_MEMBERS = {
    "temp": "temp_kelvin",
    "rain_1h": "rain_1h_mm",
    "snow_1h": "snow_1h_mm",
    "clouds_all": "clouds_pct",
    VOLUME: VOLUME,
}

FieldParser = Callable[[Column], Column]

_RAW_COLUMNS = ("raw", *(f"raw_{name}" for name in NESTED_MEMBERS))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add a `corrupt` flag and the document fields, each null unless its JSON type matches exactly."""
    typed_df = _with_typed_fields(payloads, js.as_number, js.as_integer)
    return typed_df.withColumn("corrupt", F.isnull("raw")).drop(*_RAW_COLUMNS)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add the document fields and a `reasons` column listing those that violate the schema.

    `REQUIRED_MEMBERS` must be present, including both string fields of `weather`. Any known field that is present
    must have the expected type, so an explicit null fails. A body that is not a single JSON object gets `not_object`.
    """

    def has_type_mismatch(raw_field: str, typed_field: str) -> Column:
        return F.isnotnull(raw_field) & F.isnull(typed_field)

    violations = {
        name: has_type_mismatch(f"raw.{name}", name) for name in DOCUMENT_FIELDS
    }
    violations |= {name: ~_whole(name) for name in REQUIRED_MEMBERS}
    violations["time_features"] |= any_of(
        has_type_mismatch(f"raw_time_features.{field}", f"time_features.{field}")
        for field in CALENDAR_FIELDS
    )
    return _with_rejection_reasons(
        _with_typed_fields(payloads, js.as_number, js.as_integer), violations
    )


def conform_payloads(payloads: DataFrame) -> DataFrame:
    """Add the fields as ingestion would store them, and a `reasons` column listing the invalid ones.

    Numeric strings are coerced to numbers, and whole decimals to integers. All fields are required except those
    in `INTAKE_DEFAULTS`. Defaults apply only to missing fields; an explicit null is invalid.
    """
    filled_df = _with_typed_fields(
        payloads, js.coerce_number, js.coerce_integer
    ).withColumns(
        {
            name: F.when(F.isnull(f"raw.{name}"), default).otherwise(F.col(name))
            for name, default in INTAKE_DEFAULTS.items()
        }
    )
    return _with_rejection_reasons(
        filled_df, {name: ~_whole(name) for name in DOCUMENT_FIELDS}
    )


def flatten(payloads: DataFrame) -> DataFrame:
    """Extract the nine flat columns from every payload that is a JSON object.

    Each value comes from its document field, falling back to the flat field and then to a default.
    The first field present is used, so a type mismatch yields null rather than a fallback.
    """

    def parse_first_present(
        fields: Sequence[str], parser: FieldParser, default
    ) -> Column:
        raw_value = F.coalesce(*fields)
        return F.when(F.isnull(raw_value), default).otherwise(parser(raw_value))

    measures = {
        flat: parse_first_present([f"raw.{nested}", f"raw.{flat}"], js.as_number, 0.0)
        for flat, nested in MEASURE_MEMBERS.items()
    }
    labels = {
        flat: parse_first_present(
            [f"raw_weather.{nested}", f"raw.{flat}"],
            js.as_string,
            DEFAULT_WEATHER[flat],
        )
        for flat, nested in zip(WEATHER_LABELS, NESTED_MEMBERS["weather"])
    }
    field_names = [
        "date_time",
        "holiday",
        "weather",
        *labels,
        *measures,
        *MEASURE_MEMBERS.values(),
    ]
    objects_df = _with_raw_fields(payloads, list(dict.fromkeys(field_names))).filter(
        F.isnotnull("raw")
    )
    return objects_df.select(
        "payload_id",
        "station_id",
        js.as_string(F.col("raw.date_time")).alias("date_time_text"),
        holiday_name(F.nullif(js.as_string(F.col("raw.holiday")), F.lit(""))).alias(
            "holiday"
        ),
        *alias_columns(measures | labels),
    )


def parse_legacy_payloads(payloads: DataFrame) -> DataFrame:
    """Parse JSON objects like `parse_payloads`, also accepting day-first timestamps, and add `source_format`."""
    raw_timestamp = F.col("raw.date_time")
    objects_df = _with_typed_fields(payloads, js.as_number, js.as_integer).filter(
        F.isnotnull("raw")
    )
    source_format = (
        F.when(F.isnotnull("date_time"), "iso")
        .when(F.isnotnull("day_first"), "day_first")
        .when(F.isnull(raw_timestamp) | F.is_variant_null(raw_timestamp), "missing")
        .otherwise("unreadable")
    )
    return (
        objects_df.withColumn("day_first", parse_day_first(js.as_string(raw_timestamp)))
        .withColumn("source_format", source_format)
        .withColumn("date_time", F.coalesce("date_time", "day_first"))
        .drop(*_RAW_COLUMNS, "day_first")
    )


def _with_raw_fields(payloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add top-level fields as variants in `raw`, and each nested object's fields in `raw_<object>`."""
    js.allow_duplicate_json_keys(payloads.sparkSession)
    raw = {"raw": js.parse_object(F.col("body"), fields)}
    nested = {
        f"raw_{name}": js.extract_members(F.col(f"raw.{name}"), subfields)
        for name, subfields in NESTED_MEMBERS.items()
        if name in fields
    }
    return with_expensive_columns(
        with_expensive_columns(repartition_if_needed(payloads, ["payload_id"]), raw),
        nested,
    )


def _with_typed_fields(
    payloads: DataFrame, number_parser: FieldParser, integer_parser: FieldParser
) -> DataFrame:
    """Add the raw fields and one typed column per field, using the given numeric parsers."""
    parsers = {
        "date_time": js.as_time,
        **dict.fromkeys(("holiday", "main", "description"), js.as_string),
        **dict.fromkeys(
            ("temp_kelvin", "temp_celsius", "rain_1h_mm", "snow_1h_mm"), number_parser
        ),
        **dict.fromkeys(("clouds_pct", VOLUME, *CALENDAR_FIELDS), integer_parser),
        **dict.fromkeys(("is_holiday", "is_weekend"), js.as_boolean),
    }
    parents = {
        field: f"raw_{name}"
        for name, subfields in NESTED_MEMBERS.items()
        for field in subfields
    }
    values = {
        name: parser(F.col(f"{parents.get(name, 'raw')}.{name}"))
        for name, parser in parsers.items()
    }
    structs = {
        name: F.when(F.isnotnull(f"raw_{name}"), F.struct(*subfields))
        for name, subfields in NESTED_MEMBERS.items()
    }
    return (
        with_expensive_columns(_with_raw_fields(payloads, DOCUMENT_FIELDS), values)
        .withColumns(structs)
        .drop(*parents)
    )


def _whole(field: str) -> Column:
    """Check that a typed field and all of its nested fields are non-null."""
    return all_not_null(
        [field, *(f"{field}.{subfield}" for subfield in NESTED_MEMBERS.get(field, ()))]
    )


def _with_rejection_reasons(
    typed_df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    reasons = F.when(F.isnull("raw"), "not_object").otherwise(
        format_failed_checks(violations)
    )
    return typed_df.withColumn("reasons", reasons).drop(*_RAW_COLUMNS)
