"""Strict parsing of JSON object fields, without Spark's default leniency.

Fields are parsed as variants, which preserve their JSON type. A missing field is SQL null, while a
JSON `null` is a non-null variant that every accessor below converts to null. For duplicate keys, the
last value is used at every nesting level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.times import parse_iso

PLAIN_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys for the whole session, since Spark has no per-expression option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants, or null unless the text is exactly one JSON object.

    Parsing is all-or-nothing, so a malformed field is never mistaken for a missing one.
    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel. The sentinel is only parsed as the second element
    if there is no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return F.try_variant_get(
        F.get(validated, 0), "$[0]", f"struct<{_variant_fields(field_names)}>"
    )


def extract_members(value: Column, field_names: Sequence[str]) -> Column:
    """Extract the named fields of a nested object as a struct of variants, or null if it is not an object."""
    return value.try_cast(f"struct<{_variant_fields(field_names)}>")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Return the value if it is a 32-bit JSON integer with no fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_time(value: Column) -> Column:
    """Parse a JSON string as an ISO timestamp, returning null for any other value."""
    return parse_iso(as_string(value))


def coerce_number(value: Column) -> Column:
    """Coerce a JSON number or plain decimal string to a double, returning null for any other value."""
    from_string = F.when(
        as_string(value).rlike(PLAIN_DECIMAL), value.try_cast("double")
    )
    return F.coalesce(as_number(value), from_string)


def coerce_integer(value: Column) -> Column:
    """Return the result of `coerce_number` as an int if it is a whole number within 32 bits, otherwise null."""
    return F.when(
        coerce_number(value) % 1 == 0, value.try_cast("double").try_cast("int")
    )


def _variant_fields(field_names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` variant" for name in field_names)
