"""Sessionization: group an agent's calls that start at most 30 minutes apart.

Spark's `session_window` needs a watermark to emit sessions, which would drop late calls. Instead,
new calls are merged with the stored sessions for the same days. A session that crosses midnight is
stored as one row per day, so partitions stay independent even if an agent is continuously active.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callhouse import schemas
from callhouse.functions.clock import floor_minutes, minute_interval
from callhouse.operators.frames import union_by_name
from callhouse.operators.marts import rollup_aggregates, additive_aggregates
from callhouse.streaming.by_day import DailyPartitionedResult, day_number

SESSION_GAP_MINUTES = 30

SESSIONS_SCHEMA = schemas.struct(
    agent_name=schemas.STRING,
    session_start=schemas.TIMESTAMP_NTZ,
    last_call_at=schemas.TIMESTAMP_NTZ,
    total_calls=schemas.LONG,
    total_conversions=schemas.LONG,
)
_COUNT_COLUMNS = ("total_calls", "total_conversions")


def keep_sessions(
    fact: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the sessions in `folder`. A late call can extend a session or merge two."""
    return SESSION_RESULT.keep(fact, folder=folder, every=every)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sessions, including open ones, merged across day boundaries."""
    sessions = SESSION_RESULT.open(spark, folder).read("sessions")
    gap = minute_interval(SESSION_GAP_MINUTES)
    is_near_midnight = day_number(F.col("session_start") - gap) < day_number(
        F.col("last_call_at") + gap
    )
    merged_sessions = _merge_intervals(sessions.filter(is_near_midnight), "agent_name")
    return union_by_name(sessions.filter(~is_near_midnight), merged_sessions).select(
        *SESSIONS_SCHEMA.names
    )


def _extract_events(fact: DataFrame) -> DataFrame:
    day = day_number(F.col("call_timestamp")).alias("day")
    return fact.select("agent_name", "call_timestamp", "is_conversion", day)


def _update_sessions(calls: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    return {
        "sessions": _merge_intervals(
            sessions.unionByName(_aggregate_to_intervals(calls)), "agent_name", "day"
        )
    }


def _aggregate_to_intervals(calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls by agent and 30-minute bucket; each group belongs to a single session.

    This bounds the output at 17,520 rows per agent per year, regardless of call volume.
    """
    timestamp = F.col("call_timestamp")
    return (
        calls.groupBy(
            "agent_name",
            "day",
            floor_minutes(timestamp, SESSION_GAP_MINUTES).alias("half_hour"),
        )
        .agg(
            F.min(timestamp).alias("session_start"),
            F.max(timestamp).alias("last_call_at"),
            *additive_aggregates(*_COUNT_COLUMNS),
        )
        .drop("half_hour")
    )


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge intervals with the same keys that overlap or are at most the session gap apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("last_call_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause",
            F.col("session_start")
            > max_previous_end + minute_interval(SESSION_GAP_MINUTES),
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_call_at").alias("last_call_at"),
            *rollup_aggregates(*_COUNT_COLUMNS),
        )
    )


SESSION_RESULT = DailyPartitionedResult(
    {"sessions": SESSIONS_SCHEMA}, _extract_events, _update_sessions
)
