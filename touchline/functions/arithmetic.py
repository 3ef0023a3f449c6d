"""Ratio and aggregate expressions, with safeguards against floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INTEGER_TYPE = "decimal(30,0)"
_FLOAT_TOLERANCE = 1e-14


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integer columns, rounding the exact fraction half away from zero.

    The denominator must be a count; the result is null when it is 0.
    """
    scale = 10**places
    dividend = F.abs(numerator.cast(_WIDE_INTEGER_TYPE))
    divisor = denominator.cast(_WIDE_INTEGER_TYPE)
    scaled_ratio = F.call_function("div", dividend * (2 * scale) + divisor, divisor * 2)
    return F.when(
        denominator > 0,
        F.when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale,
    )


def rounded_mean(column: str, places: int) -> Column:
    """Return the mean of an integer column, ignoring nulls and rounding as in ``rounded_ratio``."""
    return rounded_ratio(F.sum(column), F.count(column), places)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_variance(column: str) -> Column:
    """Return whether the values in a group differ by more than the floating-point tolerance."""
    min_value = F.min(column).cast("double")
    max_value = F.max(column).cast("double")
    return max_value - min_value > F.abs(max_value) * _FLOAT_TOLERANCE
