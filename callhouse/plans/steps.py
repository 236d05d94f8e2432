"""Shared helpers for jobs that write to the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callhouse.operators.keys import anti_join_stored
from callhouse.storage.table import Table


def run_in_parallel(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order. Errors propagate."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_audit_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Set the given audit columns to the current timestamp."""
    return df.withColumns(dict.fromkeys(columns, F.localtimestamp()))


def append_new(
    table: Table, df: DataFrame, keys: Sequence[str], at_most: int | None
) -> int:
    """Append rows whose key is not already in the table and return the number appended.

    `at_most` is a known upper bound on the row count of `df`, or None if unknown.
    """
    if at_most == 0:
        return 0
    return table.append(anti_join_stored(df, table.read(), keys, at_most))


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a job's metrics."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
