"""Expressions for holiday labels and document ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.schemas import NO_HOLIDAY

DOCUMENT_ID = r"\A[0-9a-fA-F]{24}\z"


def holiday_name(holiday: Column) -> Column:
    """Return the holiday name, defaulting to `NO_HOLIDAY` when null."""
    return F.coalesce(holiday, F.lit(NO_HOLIDAY))


def holiday_flag(holiday: Column) -> Column:
    """Return true for any non-null holiday name other than the exact string `None`."""
    return holiday_name(holiday) != NO_HOLIDAY


def day_type_label(is_holiday: Column) -> Column:
    """Return `Holiday` where the flag is true, otherwise `Normal Day`."""
    return F.when(is_holiday, "Holiday").otherwise("Normal Day")


def canonical_doc_id(text: Column) -> Column:
    """Normalize a document id to its stored lowercase form, or null unless it is exactly 24 hex digits."""
    return F.when(text.rlike(DOCUMENT_ID), F.translate(text, "ABCDEF", "abcdef"))


def make_doc_id(prefix: str, number: Column) -> Column:
    """Build a document id from an 8-digit hex prefix and a 64-bit number. Distinct numbers never collide."""
    hex_digits = F.hex(number)
    # Unlike `translate`, `replace` operates on bytes and does not allocate a string per character.
    for letter in "ABCDEF":
        hex_digits = F.replace(hex_digits, F.lit(letter), F.lit(letter.lower()))
    return F.concat(F.lit(prefix), F.lpad(hex_digits, 16, "0"))
