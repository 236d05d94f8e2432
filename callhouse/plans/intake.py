"""Ingest files and raw records into bronze and silver, quarantining those that fail validation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callhouse.operators import bronze, silver
from callhouse.operators.keys import deduplicate_new_rows
from callhouse.plans.steps import append_new, run_in_parallel, with_audit_timestamps
from callhouse.sources.call_files import (
    PREFIX,
    Source,
    read_source_files,
    filter_call_documents,
)
from callhouse.storage.scratch import cached, checkpointed, staged
from callhouse.storage.warehouse import (
    BRONZE,
    FILE_QUARANTINE,
    RECORD_QUARANTINE,
    SILVER,
    Warehouse,
)

# Identifies one version of a source file, so re-ingesting that version is a no-op.
DELIVERY_KEY = ("source_file", "received_at")


@dataclass(frozen=True)
class FileIngestStats:
    """Counts of files read, files rejected at each stage and rows inserted."""

    files: int
    unreadable: int
    incomplete: int
    invalid: int
    inserted: int


@dataclass(frozen=True)
class RecordIngestStats:
    """Counts of raw records read, rejected (by reason) and inserted."""

    records: int
    rejected: dict[str, int]
    inserted: int


def ingest_bronze(
    source: Source, warehouse: Warehouse, prefix: str = PREFIX
) -> FileIngestStats:
    """Load complete documents into bronze uncleaned, so the small files are read only once."""

    def write_valid(records: DataFrame, count: int) -> int:
        rows = records.withColumn("ingestion_timestamp", F.col("raw_timestamp"))
        table = warehouse.table(BRONZE)
        return append_new(
            table, with_audit_timestamps(rows, "ingested_at"), DELIVERY_KEY, count
        )

    files = filter_call_documents(
        read_source_files(warehouse.spark, source, prefix), prefix=prefix
    )
    return _route_files(bronze.parse_files(files), warehouse, write_valid)


def load_files(
    files: DataFrame, warehouse: Warehouse, order: Sequence[str] = silver.LISTING_ORDER
) -> FileIngestStats:
    """Load new calls from files into silver, keeping the first file per call by `order`."""
    write_valid = partial(_insert_new_calls, warehouse=warehouse, order=order)
    return _route_files(silver.validate_files(files), warehouse, write_valid)


def load_documents(documents: DataFrame, warehouse: Warehouse) -> FileIngestStats:
    """Load content-addressed documents, such as those from an export, as `load_files` does.

    Duplicate calls are resolved by keeping the document with the lowest raw ID.
    """

    def write_valid(records: DataFrame, count: int) -> int:
        # Drop the unused timestamp up front. Otherwise Spark prunes it only for unique calls and
        # runs a second scan for the duplicates.
        records = records.drop("received_at")
        return _insert_new_calls(
            records, count, warehouse, order=("raw_id", "source_file")
        )

    validated = silver.validate_files(documents).withColumn("raw_id", F.col("call_id"))
    return _route_files(validated, warehouse, write_valid, identity=("source_file",))


def load_records(
    records: DataFrame,
    warehouse: Warehouse,
    order: Sequence[str] = silver.LISTING_ORDER,
) -> RecordIngestStats:
    """Load new calls from raw records into silver, keeping the first record per call by `order`.

    A single pass counts the records, captures the rejects and extracts the deduplication keys.
    Spark can't prune the columns of a micro-batch, so every pass over one reads its transcripts.
    """
    reject = F.when(silver.reject_reason().isNotNull(), F.struct("*")).alias("reject")
    key_columns = [name for name in records.columns if name in ("call_id", *order)]
    observation = Observation()
    validated = silver.with_clean_id(records.select(*key_columns, reject))
    validated = checkpointed(
        validated.observe(observation, F.count("*").alias("records"))
    )
    count = observation.get["records"]
    rejects = validated.filter(F.col("reject").isNotNull()).select("reject.*")
    dedup_keys = validated.filter(F.col("reject").isNull()).select(*key_columns)
    counts_by_reason, inserted_count = run_in_parallel(
        warehouse.spark,
        lambda: quarantine_records(rejects, warehouse),
        lambda: _insert_new_calls(
            silver.valid_records(records), count, warehouse, order, dedup_keys
        ),
    )
    return RecordIngestStats(count, counts_by_reason, inserted_count)


def quarantine_files(
    validated: DataFrame,
    warehouse: Warehouse,
    at_most: int | None = None,
    identity: Sequence[str] = DELIVERY_KEY,
) -> int:
    """Quarantine rejected files with their original bytes, skipping any already quarantined."""
    reason = F.col("reason")
    rejects = validated.filter(reason.isNotNull()).withColumns(
        {"stage": bronze.rejection_stage(reason), "resolved_as": F.lit(None)}
    )
    table = warehouse.table(FILE_QUARANTINE)
    return append_new(
        table, with_audit_timestamps(rejects, "quarantined_at"), identity, at_most
    )


def quarantine_records(records: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Quarantine invalid records in full and return their counts by rejection reason."""
    with cached(silver.rejected_records(records)) as rejects:
        counts_by_reason = dict(rejects.groupBy("reason").count().collect())
        table = warehouse.table(RECORD_QUARANTINE)
        rows = with_audit_timestamps(rejects, "quarantined_at")
        append_new(table, rows, DELIVERY_KEY, sum(counts_by_reason.values()))
    return counts_by_reason


def _insert_new_calls(
    records: DataFrame,
    count: int,
    warehouse: Warehouse,
    order: Sequence[str],
    dedup_keys: DataFrame | None = None,
) -> int:
    """Insert the first valid record of each new call, cleaning only the records inserted.

    `count` is an upper bound on the number of records. `dedup_keys` holds their cleaned IDs and
    `order` columns, if those have already been read.
    """
    if count == 0:
        return 0
    table = warehouse.table(SILVER)
    records = silver.with_clean_id(records)
    new_calls = deduplicate_new_rows(
        records, table.read(), "call_id", order, count, dedup_keys
    )
    if new_calls is None:
        return 0
    return table.append(
        with_audit_timestamps(
            silver.with_clean_values(new_calls), "created_at", "updated_at"
        )
    )


def _route_files(
    validated: DataFrame,
    warehouse: Warehouse,
    write_valid: Callable[[DataFrame, int], int],
    identity: Sequence[str] = DELIVERY_KEY,
) -> FileIngestStats:
    """Read the files once, quarantine the rejects and pass the rest to `write_valid`."""
    is_rejected = F.col("reason").isNotNull()
    stage = bronze.rejection_stage(F.col("reason"))
    observation = Observation()
    validated = validated.withColumn(
        "payload", F.when(is_rejected, F.col("payload"))
    ).observe(
        observation,
        F.count("*").alias("files"),
        F.count_if(stage == "parse").alias("unreadable"),
        F.count_if(stage == "bronze").alias("incomplete"),
        F.count_if(stage == "silver").alias("invalid"),
    )
    with staged(validated) as rows:
        counts = observation.get
        rejected_count = counts["unreadable"] + counts["incomplete"] + counts["invalid"]
        _, inserted_count = run_in_parallel(
            warehouse.spark,
            lambda: quarantine_files(rows, warehouse, rejected_count, identity),
            lambda: write_valid(
                rows.filter(~is_rejected).drop("payload", "reason"),
                counts["files"] - rejected_count,
            ),
        )
    return FileIngestStats(**counts, inserted=inserted_count)
