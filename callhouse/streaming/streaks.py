"""Alerts for agents with several consecutive negative calls.

A late call can split a streak at any point, so a narrow `ledger` table stores the sort key and
sentiment of every call. A `runs` table stores each day's streaks, plus the negative runs of any
length at the start and end of an agent's day. These boundary runs are merged across days on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callhouse import schemas
from callhouse.operators.frames import union_by_name
from callhouse.operators.ordering import with_running_total
from callhouse.streaming.by_day import DailyPartitionedResult, day_number

MIN_STREAK_LENGTH = 3

STREAKS_SCHEMA = schemas.struct(
    first_call_id=schemas.STRING,
    agent_name=schemas.STRING,
    started_at=schemas.TIMESTAMP_NTZ,
    ended_at=schemas.TIMESTAMP_NTZ,
    calls=schemas.LONG,
)
# `run` identifies a run by the count of the agent's earlier non-negative calls that day.
_RUNS_SCHEMA = schemas.struct(STREAKS_SCHEMA, run=schemas.LONG, at_edge=schemas.BOOLEAN)
_LEDGER_SCHEMA = schemas.struct(
    agent_name=schemas.STRING,
    call_timestamp=schemas.TIMESTAMP_NTZ,
    call_id=schemas.STRING,
    is_negative=schemas.BOOLEAN,
)
_CALL_ORDER = ("call_timestamp", "call_id")
_AGENT_DAY_KEYS = ("agent_name", "day")


def keep_streak_alerts(
    fact: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the streak alerts in `folder`, retracting any invalidated by a late call."""
    return STREAK_RESULT.keep(fact, folder=folder, every=every)


def read_streak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return current alerts, including open streaks. An agent-day has at most two boundary runs."""
    runs = STREAK_RESULT.open(spark, folder).read("runs")
    window = Window.partitionBy("agent_name").orderBy("day", "run")
    merged_runs = (
        runs.filter("at_edge")
        .withColumn("streak", F.count_if(F.col("run") > 0).over(window))
        .groupBy("agent_name", "streak")
        .agg(
            F.min_by("first_call_id", "started_at").alias("first_call_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
        )
    )
    streaks = union_by_name(
        runs.filter("NOT at_edge"),
        merged_runs.filter(F.col("calls") >= MIN_STREAK_LENGTH),
    )
    return streaks.select(*STREAKS_SCHEMA.names)


def _extract_events(fact: DataFrame) -> DataFrame:
    return fact.select(
        "agent_name",
        *_CALL_ORDER,
        F.col("sentiment_score").eqNullSafe("negative").alias("is_negative"),
        day_number(F.col("call_timestamp")).alias("day"),
    )


def _update_streak_state(
    events: DataFrame, ledger: DataFrame, runs: DataFrame
) -> dict[str, DataFrame]:
    calls = ledger.unionByName(events)
    return {"ledger": calls, "runs": _find_negative_runs(calls)}


def _find_negative_runs(calls: DataFrame) -> DataFrame:
    """Return runs of negative calls that qualify as streaks or start or end an agent's day."""
    is_negative = F.col("is_negative")
    negative_timestamp = F.when(is_negative, F.col("call_timestamp"))
    negative_sort_key = F.when(is_negative, F.struct(*_CALL_ORDER))
    runs = (
        with_running_total(
            calls, (~is_negative).cast("int"), "run", _CALL_ORDER, _AGENT_DAY_KEYS
        )
        .groupBy(*_AGENT_DAY_KEYS, "run")
        .agg(
            F.min_by("call_id", negative_sort_key).alias("first_call_id"),
            F.min(negative_timestamp).alias("started_at"),
            F.max(negative_timestamp).alias("ended_at"),
            F.count(negative_timestamp).alias("calls"),
        )
    )
    last_runs = calls.groupBy(*_AGENT_DAY_KEYS).agg(
        F.count_if(~is_negative).alias("run")
    )
    return (
        runs.join(
            last_runs.withColumn("is_last", F.lit(True)),
            [*_AGENT_DAY_KEYS, "run"],
            "left",
        )
        .withColumn("at_edge", (F.col("run") == 0) | F.col("is_last").isNotNull())
        .filter(F.col("at_edge") | (F.col("calls") >= MIN_STREAK_LENGTH))
    )


STREAK_RESULT = DailyPartitionedResult(
    {"ledger": _LEDGER_SCHEMA, "runs": _RUNS_SCHEMA},
    _extract_events,
    _update_streak_state,
)
