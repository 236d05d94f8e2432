"""Exact order statistics of integer seconds, computed from a histogram instead of sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with any additional aggregates in `aggs`.

    `frequency` is the value's row count, `reached` the inclusive cumulative count, and `population`
    the group total. Rows are pre-aggregated before the shuffle, so a group's size is its number of
    distinct values, regardless of call volume.
    """
    group_window = Window.partitionBy(*group_cols)
    counts = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("frequency"), *aggs
    )
    return counts.withColumns(
        {
            "reached": F.sum("frequency").over(group_window.orderBy(value_col)),
            "population": F.sum("frequency").over(group_window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a `histogram` to the value at a one-based position in sort order."""
    return F.min(F.when(F.col("reached") >= position, F.col(value_col)))


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Aggregate a `histogram` to the smallest value that covers `percentile` % of the rows."""
    return F.min(
        F.when(
            F.col("reached") * 100 >= F.col("population") * percentile, F.col(value_col)
        )
    )


def interpolated_quantile(
    value_col: str, quantile: float, group_cols: Sequence[str]
) -> Column:
    """Compute the group's linearly interpolated quantile on every row of a `histogram`."""
    group_window = Window.partitionBy(*group_cols)
    position = quantile * (F.col("population") - 1)
    lower = value_at(value_col, F.floor(position) + 1).over(group_window).cast("double")
    upper = value_at(value_col, F.ceil(position) + 1).over(group_window).cast("double")
    return lower + (position - F.floor(position)) * (upper - lower)
