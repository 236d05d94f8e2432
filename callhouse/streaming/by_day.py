"""Streaming results that grow with call volume and can be updated by late-arriving calls.

Results are partitioned by day and hold only current rows. Each batch reads and overwrites only the
affected partitions, so its cost is independent of the amount of history.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callhouse.functions.clock import to_calendar_date
from callhouse.storage.days import DayTables
from callhouse.streaming.runs import start


def day_number(timestamp: Column) -> Column:
    """Return the `day` partition value for a timestamp, in days since the Unix epoch."""
    return F.unix_date(to_calendar_date(timestamp))


@dataclass(frozen=True)
class DailyPartitionedResult:
    """The table schemas of a day-partitioned result and the two functions that maintain it."""

    tables: Mapping[str, StructType]
    # Maps batch or streaming source rows to narrow events with a `day` column.
    events: Callable[..., DataFrame]
    # Maps new events and their days' existing rows (passed by table name) to the updated rows.
    revise: Callable[..., Mapping[str, DataFrame]]

    def open(self, spark: SparkSession, folder: str) -> DayTables:
        """Open the tables in `folder` at their latest version."""
        return DayTables(spark, folder, self.tables)

    def apply(self, events: DataFrame, state: DayTables, **marks: int) -> None:
        """Apply a batch of events and commit it atomically with the progress markers."""
        # Safe to collect: there is only one row per date.
        days = [day for (day,) in events.select("day").distinct().collect()]
        existing_rows = {name: state.read(name, days) for name in self.tables}
        state.replace(days, self.revise(events, **existing_rows) if days else {}, marks)

    def keep(
        self, *streams: DataFrame, folder: str, every: str | None
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch exactly once by committing its ID with it."""

        def apply_batch(events: DataFrame, batch_id: int) -> None:
            state = self.open(streams[0].sparkSession, folder)
            if batch_id > state.marks.get("batch", -1):
                self.apply(events, state, batch=batch_id)

        return start(self.events(*streams), f"{folder}/checkpoint", apply_batch, every)
