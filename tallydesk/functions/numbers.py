"""Numeric expressions that safely handle null, NaN and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_number(value: Column) -> Column:
    """Return whether ``value`` is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. NaN fails because Spark orders it above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether ``value`` is finite and greater than zero."""
    return is_finite(value) & (value > 0)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half to even to four decimals. Return null if ``denominator`` is zero."""
    return F.bround(F.try_divide(numerator, denominator), 4)
