"""Helpers that supplement Spark's built-in column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform truncating integer division, exact for all 64-bit integers."""
    return F.call_function("div", dividend, F.lit(divisor))
