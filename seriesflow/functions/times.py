"""Expressions for timezone-naive timestamps (`timestamp_ntz`).

`date_format`, `date_trunc` and `timestamp_diff` convert through the session time zone, which shifts
readings that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = r"\A(\d{1,2})-(\d{1,2})-((?!0000)\d{4}) (\d{1,2}:\d{1,2})\z"
ISO = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?\z"
SATURDAY = 5

TimestampLike = str | datetime


def parse_day_first(text: Column) -> Column:
    """Parse `day-month-year hour:minute` with optional zero padding. Other formats and invalid dates yield null."""
    year_first = F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4")
    return F.when(text.rlike(DAY_FIRST), year_first.try_cast("timestamp_ntz"))


def parse_iso(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with an optional `Z`. Other formats and invalid dates yield null."""
    return F.when(text.rlike(ISO), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def format_time(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp to the second, appending six fractional digits only if the fraction is nonzero."""
    text = F.translate(timestamp.cast("string"), " ", separator)
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    padded = F.concat_ws(".", F.substring_index(text, ".", 1), fraction)
    return F.when(text.contains("."), padded).otherwise(text)


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a `timestamp_ntz` literal that supports predicate pushdown to Parquet scans."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def hours_since_epoch(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch, treating every day as 24 hours."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Extract the year, month, day, hour, day of week (Monday = 0) and a Saturday/Sunday weekend flag."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "hour": F.hour(timestamp),
        "day_of_week": F.weekday(timestamp),
        "is_weekend": F.weekday(timestamp) >= SATURDAY,
    }
