"""Keep the mart tables in sync with the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.functions.clock import truncate_to_month
from callhouse.operators.keys import upsert_rows
from callhouse.operators.marts import (
    AGENT_MART_SPEC,
    DAILY_MART_SPEC,
    rollup_aggregates,
    metric_date,
)
from callhouse.plans.steps import run_in_parallel, with_audit_timestamps
from callhouse.storage.table import Table
from callhouse.storage.warehouse import AGENT_MART, DAILY_MART, FACT, Warehouse

MARTS = {AGENT_MART: AGENT_MART_SPEC, DAILY_MART: DAILY_MART_SPEC}


def refresh_mart(warehouse: Warehouse, name: str) -> None:
    """Incrementally refresh one of the `MARTS` so that it covers the whole fact table.

    Each mart commit records the fact version it covers. Rows appended since that version are
    merged into the aggregates exactly once, without reading older rows. If the fact table was
    overwritten, the mart is rebuilt. Errors propagate and leave the existing mart unchanged.
    """
    spec = MARTS[name]
    table = warehouse.table(name)
    fact = warehouse.table(FACT)
    increment = fact.since(table.mark("fact_version"))
    if increment.count == 0 and not increment.is_whole_table:
        return
    aggregates = with_audit_timestamps(spec.tally(increment.rows), spec.stamp)
    if not increment.is_whole_table:
        aggregates = (
            aggregates.unionByName(table.read().select(*aggregates.columns))
            .groupBy(spec.key)
            .agg(
                *rollup_aggregates(*spec.tally_names),
                F.max(spec.stamp).alias(spec.stamp)
            )
        )
    table.replace(spec.with_measures(aggregates), fact_version=fact.version)


def refresh_marts(warehouse: Warehouse) -> None:
    """Refresh both marts in parallel."""
    run_in_parallel(
        warehouse.spark, *(partial(refresh_mart, warehouse, name) for name in MARTS)
    )


def upsert_days(daily_mart: Table, aggregates: DataFrame) -> None:
    """Upsert daily aggregates, leaving other days unchanged. Each must cover all calls of its day.

    The mart no longer corresponds to a known fact version afterwards, so the next `refresh_mart`
    rebuilds it to avoid double counting.
    """
    rows = with_audit_timestamps(
        DAILY_MART_SPEC.with_measures(aggregates), DAILY_MART_SPEC.stamp
    )
    daily_mart.replace(upsert_rows(daily_mart.read(), rows, [DAILY_MART_SPEC.key]))


def recompute_affected_days(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Recompute the daily mart rows affected by a batch of new or late-arriving fact rows.

    Only the affected month partitions are read. Returns the updated rows with their previous call
    counts in `calls_before`. Rerunning with the same batch leaves the measures unchanged.
    """
    day = F.unix_date(metric_date())
    month = F.unix_date(truncate_to_month(F.col("call_timestamp")))
    # Safe to collect to the driver: there is only one row per date.
    month_by_day = dict(batch.select(day, month).distinct().collect())
    days = list(month_by_day)
    months = list(set(month_by_day.values()))

    mart = warehouse.table(DAILY_MART)
    previous_counts = mart.read().select(
        DAILY_MART_SPEC.key, F.col("total_calls").alias("calls_before")
    )
    calls = warehouse.read(FACT).filter(
        F.unix_date("call_month").isin(months) & day.isin(days)
    )
    upsert_days(mart, DAILY_MART_SPEC.tally(calls))
    recomputed = (
        mart.read()
        .select(*DAILY_MART_SPEC.columns)
        .filter(F.unix_date(DAILY_MART_SPEC.key).isin(days))
    )
    return recomputed.join(previous_counts, DAILY_MART_SPEC.key, "left").fillna(
        {"calls_before": 0}
    )
