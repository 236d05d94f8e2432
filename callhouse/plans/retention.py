"""Move calls that are past their retention date from the warehouse to an archive."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.clock import truncate_to_month
from callhouse.operators.frames import union_by_name
from callhouse.operators.keys import broadcast_if_small
from callhouse.plans.gold import settled_calls
from callhouse.plans.marts import refresh_marts
from callhouse.plans.steps import append_new, run_in_parallel
from callhouse.storage.scratch import checkpointed
from callhouse.storage.warehouse import CALL_QUARANTINE, FACT, SILVER, Warehouse


def archive_expired(
    warehouse: Warehouse, archive: Warehouse, cutoff: datetime
) -> dict[str, int]:
    """Archive silver and fact rows before `cutoff` unchanged; return expired row counts by table.

    The silver timestamp determines expiry in both tables. Rows are copied before being deleted,
    and fact rows are deleted before silver rows, so an interrupted run never loses data or orphans
    a fact row, and the next run completes the move. Both marts are then refreshed from the
    remaining fact rows.
    """
    warehouse, archive = warehouse.opened(), archive.opened()
    calls = warehouse.table(SILVER)
    fact = warehouse.table(FACT)
    if calls.uri == archive.table(SILVER).uri:
        raise ValueError("The archive must be another folder than the warehouse")
    cutoff_ts = F.lit(cutoff.isoformat()).cast(schemas.TIMESTAMP_NTZ)
    is_expired = (F.col("call_month") <= truncate_to_month(cutoff_ts)) & (
        F.col("call_timestamp") < cutoff_ts
    )

    fact_rows = with_expired_flag(fact.read(), calls.read(), is_expired)
    expired = {
        SILVER: calls.read().filter(is_expired),
        FACT: fact_rows.filter("expired"),
    }

    def copy_to_archive(name: str) -> int:
        count = expired[name].count()
        append_new(archive.table(name), expired[name], ["call_id"], count)
        return count

    expired_call_count, expired_fact_count = run_in_parallel(
        calls.spark, *(partial(copy_to_archive, name) for name in expired)
    )
    if expired_call_count or expired_fact_count:
        live_calls = calls.read().filter(~is_expired)
        settled_marks = settled_calls(
            warehouse.table(CALL_QUARANTINE), live_calls, fact.read()
        )
        fact.replace(fact_rows.filter("NOT expired"), **settled_marks)
    if expired_call_count:
        calls.take_out(is_expired)
    refresh_marts(warehouse)
    return {SILVER: expired_call_count, FACT: expired_fact_count}


def with_expired_flag(
    fact: DataFrame, calls: DataFrame, is_expired: Column
) -> DataFrame:
    """Add `expired` to each fact row, based on its silver row or, for orphans, its own values.

    The tables nearly always agree, so only IDs are shuffled to find the mismatches.
    """
    silver_flags = calls.select("call_id", is_expired.alias("call_is_old"))
    negated_fact_flags = fact.select("call_id", (~is_expired).alias("call_is_old"))
    overrides = checkpointed(
        silver_flags.join(negated_fact_flags, silver_flags.columns, "left_semi")
    )
    joined = fact.join(
        broadcast_if_small(overrides, overrides.count()), "call_id", "left"
    )
    return joined.withColumn("expired", F.coalesce("call_is_old", is_expired)).drop(
        "call_is_old"
    )


def locate_calls(warehouse: Warehouse, archive: Warehouse) -> DataFrame:
    """Return the location (`live` or `archive`) of each call's silver and fact rows.

    Includes the timestamp that determines the call's expiry.
    """
    location_dfs = (
        source.read(table).select(
            "call_id",
            F.col("call_timestamp").alias(layer),
            F.lit(location).alias(f"{layer}_place"),
        )
        for location, source in (("live", warehouse), ("archive", archive))
        for layer, table in (("silver", SILVER), ("fact", FACT))
    )
    return (
        union_by_name(*location_dfs)
        .groupBy("call_id")
        .agg(
            F.coalesce(F.max("silver"), F.max("fact")).alias("call_timestamp"),
            *(F.max(name).alias(name) for name in ("silver_place", "fact_place")),
        )
    )
