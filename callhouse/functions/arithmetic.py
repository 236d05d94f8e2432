"""Rates and averages computed with decimal arithmetic, so that ties round exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse import schemas


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide counts or monetary amounts, returning null if the denominator is zero.

    The result has a scale of 16, so rounding it to two decimal places matches rounding the exact
    fraction for any denominator below 10^14 rows or cents.
    """
    return F.try_divide(
        numerator.cast("decimal(22,2)"), denominator.cast("decimal(20,2)")
    )


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half away from zero to two decimal places."""
    return F.round(safe_divide(part * 100, total), 2).cast(schemas.PERCENT)
