"""Reprocess quarantined files with relaxed validation that tolerates two common format errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.functions.clock import strip_timezone
from callhouse.functions.documents import strip_byte_order_mark
from callhouse.operators import bronze, silver
from callhouse.operators.frames import with_columns_evaluated_once, union_by_name
from callhouse.operators.keys import skew_join, semi_join_batch
from callhouse.plans import gold
from callhouse.plans.intake import DELIVERY_KEY
from callhouse.plans.marts import refresh_marts
from callhouse.plans.steps import append_new, with_audit_timestamps
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.storage.scratch import checkpointed
from callhouse.storage.warehouse import FILE_QUARANTINE, SILVER, Warehouse


def reprocess_quarantine(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Load quarantined files rejected only for a byte-order mark or a time zone suffix.

    Only the payloads stored in quarantine are read. Returns one row per unresolved file, with its
    `old_reason`, its `new_reason` or its cleaned call, and its `outcome`: `rejected`,
    `already_stored`, `loaded`, or `repeated` if a file with a lower key contains the same call.

    Files are marked as resolved last, so the next run completes an interrupted one.
    """
    warehouse = warehouse.opened()
    quarantine = warehouse.table(FILE_QUARANTINE)
    calls = warehouse.table(SILVER)
    is_pending = F.col("resolved_as").isNull()
    count = quarantine.count()
    pending = quarantine.read().filter(is_pending)
    resolved = quarantine.read().filter(~is_pending)
    outcomes = checkpointed(
        _with_outcomes(checkpointed(_revalidate_files(pending)), calls.read(), count)
    )
    results = pending.withColumnRenamed("reason", "old_reason").join(
        outcomes, list(DELIVERY_KEY)
    )

    loaded = outcomes.filter(F.col("outcome") == "loaded")
    append_new(
        calls,
        with_audit_timestamps(loaded, "created_at", "updated_at"),
        ["call_id"],
        count,
    )
    gold.score_backlog(warehouse, rules)
    refresh_marts(warehouse)

    new_reason = F.col("new_reason")
    if not results.filter(~new_reason.eqNullSafe(F.col("old_reason"))).isEmpty():
        reason = F.coalesce(new_reason, "old_reason")
        status_updates = {
            "reason": reason,
            "stage": bronze.rejection_stage(reason),
            "resolved_as": F.when(new_reason.isNull(), F.col("outcome")),
        }
        quarantine.replace(union_by_name(resolved, results.withColumns(status_updates)))
    return results.select("old_reason", *outcomes.columns)


def _revalidate_files(quarantined: DataFrame) -> DataFrame:
    """Reparse each file with relaxed validation and return its raw record with `new_reason`."""
    normalized = with_columns_evaluated_once(
        quarantined, relaxed=strip_byte_order_mark(F.col("payload"))
    )
    files = normalized.selectExpr(
        "source_file AS object_key", "received_at AS modified_at", "relaxed AS payload"
    )
    return (
        bronze.parse_files(files)
        .withColumn("raw_timestamp", strip_timezone(F.col("raw_timestamp")))
        .withColumn("new_reason", F.coalesce("reason", silver.reject_reason()))
        .drop("payload", "reason")
    )


def _with_outcomes(
    records: DataFrame, stored_calls: DataFrame, at_most: int
) -> DataFrame:
    is_accepted = F.col("new_reason").isNull()
    delivery_key = F.struct(*DELIVERY_KEY)
    accepted = silver.with_clean_id(records.filter(is_accepted))
    existing = semi_join_batch(stored_calls, accepted, ["call_id"], at_most).select(
        "call_id", F.struct("source_file").alias("stored")
    )
    first_keys = union_by_name(
        accepted.select("call_id", delivery_key.alias("first")), existing
    )
    first_keys = first_keys.groupBy("call_id").agg(
        *(F.min(c).alias(c) for c in ("first", "stored"))
    )
    # If silver already has the call from its first quarantined file, an interrupted run loaded it.
    is_from_other_file = ~F.col("stored.source_file").eqNullSafe(
        F.col("first.source_file")
    )
    outcome = (
        F.when(F.col("stored").isNotNull() & is_from_other_file, "already_stored")
        .when(delivery_key == F.col("first"), "loaded")
        .otherwise("repeated")
    )
    classified = skew_join(accepted, first_keys, "call_id", at_most).withColumn(
        "outcome", outcome
    )
    rejected = records.filter(~is_accepted).select(*DELIVERY_KEY, "new_reason")
    return union_by_name(
        silver.with_clean_values(classified.drop("first", "stored")),
        rejected.withColumn("outcome", F.lit("rejected")),
    )
