"""Sums, ratios and the three rounding modes used by the report's metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

# At or above this magnitude, adjacent doubles are more than 0.1 apart.
_TENTHS_PRECISION_LIMIT = 2.0**49


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow, so that ratios can be compared exactly."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def percentage(count: Column, attempts: Column) -> Column:
    """Compute a percentage rounded half up to two decimals; null if ``attempts`` is zero."""
    return F.round(try_divide(count, attempts) * 100, 2)


def count_from_percentage(pct: Column, attempts: Column) -> Column:
    """Reconstruct a count from a rounded percentage; exact up to 10,000 attempts."""
    return rint(pct * attempts / 100).try_cast("long")


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding half up to the nearest integer."""
    return int_div(dividend * 2 + divisor, lit(divisor) * 2)


def round_binary_to_tenth(value: Column) -> Column:
    """Round a double to one decimal as Python does: by its binary value, ties to even.

    Spark's ``bround`` uses the decimal representation instead, so it treats 0.35 (stored as
    0.34999...) as a tie. Both terms of ``8x + 2x`` are exact, so the rounding error of their sum
    can be recovered, and its sign shows which side of an apparent tie the value is on.
    """
    scaled = value * 8 + value * 2
    rounding_error = value * 2 - (scaled - value * 8)
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    tie_correction = when(is_tie, signum(rounding_error) / 2).otherwise(0.0)
    return when(
        F.abs(value) < _TENTHS_PRECISION_LIMIT, rint(scaled + tie_correction) / 10
    ).otherwise(value)
