"""Alerts for stored calls that weren't scored within the one-minute schedule.

A stream-stream outer join requires watermarks and would misclassify a call whose fact row is read
much earlier or later. Instead, both streams are merged into one table of open calls, partitioned by
the day an on-time call must have been stored. A call is removed once it is confirmed to be on time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callhouse import schemas
from callhouse.functions.clock import minute_interval
from callhouse.operators.frames import union_by_name
from callhouse.streaming.by_day import DailyPartitionedResult, day_number

SCHEDULE_MINUTES = 1

OPEN_CALLS_SCHEMA = schemas.struct(
    call_id=schemas.STRING,
    agent_name=schemas.STRING,
    stored_at=schemas.TIMESTAMP_NTZ,
    scored_at=schemas.TIMESTAMP_NTZ,
)


def keep_delay_alerts(
    calls: DataFrame, fact: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain delay alerts from both streams, retracting any for calls confirmed to be on time."""
    return DELAY_RESULT.keep(calls, fact, folder=folder, every=every)


def read_delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored calls that have no on-time fact row so far."""
    open_calls = DELAY_RESULT.open(spark, folder).read("open_calls")
    return open_calls.filter(F.col("stored_at").isNotNull()).drop("scored_at", "day")


def _extract_events(calls: DataFrame, fact: DataFrame) -> DataFrame:
    """Union both inputs as events. Fact rows in a day's first minute also go to the prior day."""
    created_at = F.col("created_at")
    days = F.sequence(
        day_number(created_at - minute_interval(SCHEDULE_MINUTES)),
        day_number(created_at),
    )
    stored_calls = calls.select("call_id", "agent_name", created_at.alias("stored_at"))
    return union_by_name(
        stored_calls.withColumn("day", day_number(F.col("stored_at"))).dropna(
            subset="day"
        ),
        fact.select(
            "call_id", created_at.alias("scored_at"), F.explode(days).alias("day")
        ),
    )


def _update_open_calls(
    events: DataFrame, open_calls: DataFrame
) -> dict[str, DataFrame]:
    merged_calls = (
        open_calls.unionByName(events)
        .groupBy("day", "call_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("agent_name", "stored_at", "scored_at")
            )
        )
    )
    stored_at = F.col("stored_at")
    is_on_time = F.col("scored_at").between(
        stored_at, stored_at + minute_interval(SCHEDULE_MINUTES)
    )
    return {"open_calls": merged_calls.filter(~is_on_time.eqNullSafe(True))}


DELAY_RESULT = DailyPartitionedResult(
    {"open_calls": OPEN_CALLS_SCHEMA}, _extract_events, _update_open_calls
)
