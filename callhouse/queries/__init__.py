"""Expose every job and report as a `(spark, data_dir)` function over a directory of Parquet tables.

The directory is never modified: jobs that write use a scratch copy and return the stored rows.
Each module has a matching `<module>_sql.py` with reference queries in DuckDB SQL that use none of
the library's code. The tests check that both produce the same results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callhouse.queries import audits, loads, models, records, reports, scores, streams

MODULES = (records, loads, scores, reports, audits, streams, models)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in `MODULES`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
