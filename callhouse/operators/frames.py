"""General-purpose DataFrame helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, ensuring that their expensive expressions are evaluated only once.

    With `withColumn`, predicate pushdown inlines the expression into every later filter on the
    column. Spark can't push such filters through a generator, so a single-row one is used instead.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*single_row_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
