"""Numeric expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    covar_samp,
    lit,
    log,
    pmod,
    rint,
    signum,
    stddev_samp,
    when,
)

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A standard deviation below this is treated as zero.
MIN_SPREAD = 1e-9

# Adding this to the logarithm of any positive double gives a positive number.
_LOG_OFFSET = 746.0


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def parse_finite(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding whitespace. Anything else is null."""
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(_DECIMAL_NUMBER), number)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_percent(count: Column, percent: int) -> Column:
    """Compute `ceil(count * percent / 100)` using exact integer arithmetic."""
    return floor_div(count * percent + 99, 100)


def round_to_whole(number: Column) -> Column:
    """Round to a whole number, ties away from zero, without the slow string step in `round`."""
    nearest_even = rint(number)
    is_tie = F.abs(number - nearest_even) == 0.5
    # Adding 0.0 normalizes negative zero.
    return when(is_tie, number + signum(number) * 0.5).otherwise(nearest_even + 0.0)


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point noise before ranking or comparing with a threshold."""
    return F.round(value, 6)


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale bucket index.

    Each bucket has a relative width of about `1 / resolution` at any scale, so histograms over
    these buckets need no extra pass to find the range and don't lose resolution to outliers.
    """
    magnitude = ceil((log(F.abs(value)) + _LOG_OFFSET) * resolution)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant."""
    left_stddev = stddev_samp(left)
    right_stddev = stddev_samp(right)
    return when(
        (left_stddev >= MIN_SPREAD) & (right_stddev >= MIN_SPREAD),
        covar_samp(left, right) / (left_stddev * right_stddev),
    )
