"""Numeric expressions and aggregates for measurements."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

FREEZING_KELVIN = 273.15


def is_finite(value: Column) -> Column:
    """Return false for NaN or infinite values and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert to Celsius with two decimals. Spark's string-based `round` is slow, so it is a fallback for near ties."""
    celsius = kelvin - FREEZING_KELVIN
    hundredths = F.rint(celsius * 100)
    use_fast_path = (F.abs(celsius * 100 - hundredths) < 0.499) & (
        F.abs(hundredths) < 1e9
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.when(use_fast_path, hundredths / 100 + 0.0).otherwise(F.round(celsius, 2))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute `floor(count * fraction)` without floating-point error."""
    return integer_divide(count * fraction.numerator, fraction.denominator)


def rounded_mean(total: Column, count: Column, half_even: bool = False) -> Column:
    """Round `total / count` to an integer, with ties away from zero, or to even if `half_even` is set.

    Uses integer arithmetic, since the floating-point mean of a very large group can look like a tie
    when it is not.
    """
    quotient = integer_divide(F.abs(total), count)
    twice_remainder = F.abs(total) % count * 2
    round_tie_up = (quotient % 2 == 1) if half_even else F.lit(True)
    round_up = (twice_remainder > count) | ((twice_remainder == count) & round_tie_up)
    return (quotient + round_up.cast("bigint")) * F.signum(total).cast("bigint")


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error of an unrounded prediction, or null if the actual value is missing."""
    return F.abs(actual - predicted)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Avoids variance, which may not be exactly 0."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column, condition: Column) -> Column:
    """Compute a group's Pearson correlation over rows where `condition` holds and both values are non-null.

    Returns null if either column is constant or there are fewer than two rows.
    """
    is_valid_pair = condition & x.isNotNull() & y.isNotNull()
    x = F.when(is_valid_pair, x)
    y = F.when(is_valid_pair, y)
    corr = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0)),
    )
