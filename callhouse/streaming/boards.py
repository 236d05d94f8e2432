"""Per-period metrics tables maintained by streaming aggregations.

Spark's state store holds one row of aggregates per period, so state grows with the number of
periods rather than with call volume. Each micro-batch emits updated totals for the affected
periods, which makes the writes idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callhouse import schemas
from callhouse.functions.arithmetic import percent
from callhouse.functions.clock import floor_minutes
from callhouse.operators import marts
from callhouse.operators.bronze import MISSING_FIELD_REASONS
from callhouse.operators.frames import with_columns_evaluated_once
from callhouse.operators.keys import upsert_rows
from callhouse.operators.scoring import fact_rows, score_calls
from callhouse.operators.silver import INVALID_VALUE_REASONS, reject_reason
from callhouse.plans.marts import upsert_days
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.storage.table import Table
from callhouse.streaming.runs import start

WALLBOARD_SCHEMA = schemas.struct(
    window_start=schemas.TIMESTAMP_NTZ,
    total_calls=schemas.LONG,
    total_conversions=schemas.LONG,
    conversion_rate=schemas.PERCENT,
    total_upsell_amount=schemas.TOTAL,
    negative_calls=schemas.LONG,
)
REJECT_MONITOR_SCHEMA = schemas.struct(
    hour_start=schemas.TIMESTAMP_NTZ,
    outcome=schemas.STRING,
    records=schemas.LONG,
    share_pct=schemas.PERCENT,
)

# Partial aggregation before the shuffle keeps the state small at any volume. One state store per
# shuffle partition would add thousands of commits to every batch on a large cluster, so prefer
# reading the input in a session from `create_streaming_session` with this partition count.
STATE_PARTITIONS = 2

WINDOW_ADDITIVE_COLUMNS = (*marts.ADDITIVE_SALES_MEASURES, "negative_calls")

ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, *MISSING_FIELD_REASONS, *INVALID_VALUE_REASONS)


def read_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that `keep_daily_mart` maintains in `folder`."""
    return Table(spark, folder, schemas.DAILY_MART).read()


def keep_daily_mart(
    calls: DataFrame,
    folder: str,
    every: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Score a stream of stored calls and upsert their daily metrics, however late they arrive."""
    daily_metrics = marts.DAILY_MART_SPEC.tally(fact_rows(score_calls(calls, rules)))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_days(Table(calls.sparkSession, folder, schemas.DAILY_MART), batch_df)

    return start(daily_metrics, f"{folder}/checkpoint", upsert_batch, every)


def read_wallboard(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that `keep_wallboard` maintains in `folder`."""
    return Table(spark, folder, WALLBOARD_SCHEMA).read()


def keep_wallboard(
    fact: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts `wallboard_windows` into the table in `folder`."""
    return _start_upsert_stream(
        wallboard_windows(fact), folder, WALLBOARD_SCHEMA, ["window_start"], every
    )


def wallboard_windows(fact: DataFrame) -> DataFrame:
    """Aggregate sales and negative calls over one-hour windows that slide every 15 minutes."""
    aggregates = fact.groupBy(
        F.window("call_timestamp", "60 minutes", "15 minutes")
    ).agg(*marts.additive_aggregates(*WINDOW_ADDITIVE_COLUMNS))
    windows = marts.with_sales_measures(aggregates).withColumn(
        "window_start", F.col("window.start")
    )
    return windows.select(*WALLBOARD_SCHEMA.names)


def read_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that `keep_reject_monitor` maintains in `folder`."""
    return Table(spark, folder, REJECT_MONITOR_SCHEMA).read()


def keep_reject_monitor(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of accepted and rejected raw records by arrival hour and reject reason.

    All outcomes for an hour share one state row, because a new record changes every percentage.
    """
    classified_records = with_columns_evaluated_once(
        records, outcome=F.coalesce(reject_reason(), F.lit(ACCEPTED))
    )
    counts = F.array(*(F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES))
    outcomes = (
        classified_records.groupBy(
            floor_minutes(F.col("received_at"), 60).alias("hour_start")
        )
        .agg(
            F.count("*").alias("total"),
            F.map_from_arrays(F.lit(list(OUTCOMES)), counts).alias("counts"),
        )
        .select("hour_start", "total", F.explode("counts").alias("outcome", "records"))
        .filter(F.col("records") > 0)
        .withColumn("share_pct", percent(F.col("records"), F.col("total")))
    )
    return _start_upsert_stream(
        outcomes, folder, REJECT_MONITOR_SCHEMA, ["hour_start", "outcome"], every
    )


def _start_upsert_stream(
    aggregates: DataFrame,
    folder: str,
    schema: StructType,
    keys: list[str],
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = Table(aggregates.sparkSession, folder, schema)
        table.replace(upsert_rows(table.read(), batch_df, keys))

    return start(aggregates, f"{folder}/checkpoint", upsert_batch, every)
