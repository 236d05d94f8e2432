"""Incrementally update the wallboard and alert tables from newly loaded warehouse rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse.operators import marts
from callhouse.storage.warehouse import FACT, SILVER, Warehouse
from callhouse.streaming import boards, delays, sessions, streaks
from callhouse.streaming.by_day import DailyPartitionedResult, day_number


@dataclass(frozen=True)
class Monitor:
    """A monitor's source tables, result definition and reader function."""

    tables: Sequence[str]
    result: DailyPartitionedResult
    read: Callable[[SparkSession, str], DataFrame]


def _compute_windows(fact: DataFrame) -> DataFrame:
    return boards.wallboard_windows(fact).withColumn(
        "day", day_number(F.col("window_start"))
    )


def _merge_windows(new: DataFrame, windows: DataFrame) -> dict[str, DataFrame]:
    grouped = windows.unionByName(new).groupBy("day", "window_start")
    return {
        "windows": marts.with_sales_measures(
            grouped.agg(*marts.rollup_aggregates(*boards.WINDOW_ADDITIVE_COLUMNS))
        )
    }


def _read_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _WINDOW_RESULT.open(spark, folder).read("windows").drop("day")


_WINDOW_RESULT = DailyPartitionedResult(
    {"windows": boards.WALLBOARD_SCHEMA}, _compute_windows, _merge_windows
)

MONITORS = {
    "wallboard": Monitor([FACT], _WINDOW_RESULT, _read_windows),
    "sessions": Monitor([FACT], sessions.SESSION_RESULT, sessions.read_sessions),
    "streaks": Monitor([FACT], streaks.STREAK_RESULT, streaks.read_streak_alerts),
    "delays": Monitor([SILVER, FACT], delays.DELAY_RESULT, delays.read_delay_alerts),
}


def update_monitor(warehouse: Warehouse, name: str) -> DataFrame:
    """Update one of the `MONITORS` with the rows added since its last run and return its result.

    Like a mart, the result is committed with the source table versions it covers, and is fully
    rebuilt if a source table was rewritten, for example by a rescore.
    """
    monitor = MONITORS[name]
    folder = f"{warehouse.root}/monitors/{name}"
    state = monitor.result.open(warehouse.spark, folder)
    sources = {table_name: warehouse.table(table_name) for table_name in monitor.tables}
    increments = [
        table.since(state.marks.get(table_name, 0))
        for table_name, table in sources.items()
    ]
    if any(increment.is_whole_table for increment in increments):
        state.forget()
        increments = [table.since(0) for table in sources.values()]
    if (
        versions := {table_name: table.version for table_name, table in sources.items()}
    ) != state.marks:
        events = monitor.result.events(*(increment.rows for increment in increments))
        monitor.result.apply(events, state, **versions)
    return monitor.read(warehouse.spark, folder)
