"""Expressions for splitting a CSV line into fields and parsing their values.

Spark's CSV reader applies one header to all files and pads or truncates lines with the wrong field
count. Column order varies between station files and every malformed line must be reported, so lines
are split with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.functions.numbers import is_finite

INTEGER = r"\A[+-]?\d++\z"
DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_FIELD = r'((?: *+"(?:[^"]++|"")*+"|(?! *+"))[^,]*+),'
_BALANCED_QUOTES = rf"\A(?:{_FIELD})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on unquoted commas, returning null if a quoted field is unterminated.

    A quote only opens a quoted field at the start of that field. Elsewhere it is literal, e.g. an inch mark.
    """
    terminated_line = F.concat(line, F.lit(","))
    regex_fields = F.regexp_extract_all(terminated_line, F.lit(_FIELD), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(_BALANCED_QUOTES), regex_fields
    )


def field_text(field: Column) -> Column:
    """Strip enclosing quotes and surrounding spaces from a raw field, and unescape doubled quotes."""
    trimmed = F.trim(field)
    unquoted = F.replace(
        F.substr(trimmed, F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.like('"%"'), F.trim(unquoted)).otherwise(trimmed)


def parse_integer(text: Column, width: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows the `width` type."""
    return F.when(text.rlike(INTEGER), text.try_cast(width).cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, returning null for any other input."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & is_finite(number), number)
