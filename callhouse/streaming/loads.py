"""Streaming ingestion into the warehouse.

Calls are deduplicated against the silver table, so duplicates are detected however late they
arrive, and reprocessing a micro-batch is idempotent.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callhouse import schemas
from callhouse.operators.silver import ARRIVAL_ORDER
from callhouse.plans.intake import load_records
from callhouse.plans.load import run_load
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.sources.call_files import PREFIX, filter_call_documents
from callhouse.sources.listing import list_files, with_payloads
from callhouse.storage.scratch import checkpointed, scratch_folder
from callhouse.storage.warehouse import TAKEN_FILES, Warehouse
from callhouse.streaming.runs import start

_ARRIVAL_ORDER = ("modified_at", "object_key")


def load_file_stream(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: Rules = STANDARD_RULES,
    prefix: str = PREFIX,
    files_per_run: int | None = None,
) -> StreamingQuery:
    """Run the load pipeline on a stream of file rows, keeping each call's first occurrence."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        for file_batch in _split_into_batches(
            filter_call_documents(batch_df, prefix=prefix), files_per_run
        ):
            run_load(
                file_batch, warehouse, rules=rules, prefix=prefix, order=ARRIVAL_ORDER
            )

    return start(files, f"{warehouse.root}/checkpoints/files", load_batch, every)


def load_folder_stream(
    root: str,
    warehouse: Warehouse,
    every: str | None = None,
    rules: Rules = STANDARD_RULES,
    prefix: str = PREFIX,
    files_per_run: int | None = None,
) -> StreamingQuery:
    """Like `load_file_stream`, but poll a directory of per-call files, which need not exist yet.

    Spark's file source skips some file names and tracks the rest in memory. Instead, each trigger
    lists the directory on the executors, and files are recorded in a table once they are loaded.
    """
    spark = warehouse.spark

    def load_new_files(_: DataFrame, __: int) -> None:
        opened_warehouse = warehouse.opened()
        listing = list_files(spark, root, prefix)
        processed_files = opened_warehouse.table(TAKEN_FILES)
        new_files = checkpointed(
            filter_call_documents(listing, prefix=prefix).join(
                processed_files.read(), [*_ARRIVAL_ORDER], "left_anti"
            )
        )
        for file_batch in (
            () if new_files.isEmpty() else _split_into_batches(new_files, files_per_run)
        ):
            files = with_payloads(file_batch, root)
            run_load(
                files, opened_warehouse, rules=rules, prefix=prefix, order=ARRIVAL_ORDER
            )
            processed_files.append(file_batch)

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(trigger_stream, scratch_folder(spark, "ticks"), load_new_files, every)


def _split_into_batches(
    files: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield file batches ordered by arrival and key, so batching doesn't affect deduplication."""
    if not batch_size:
        yield files
        return
    sort_key = F.struct(*_ARRIVAL_ORDER)
    string_key = sort_key.cast("struct<time: string, key: string>")
    remaining = files
    while (
        last_key := remaining.orderBy(*_ARRIVAL_ORDER)
        .limit(batch_size)
        .agg(F.max_by(string_key, sort_key))
        .first()[0]
    ):
        upper_bound = F.struct(
            F.lit(last_key.time).cast(schemas.TIMESTAMP_NTZ), F.lit(last_key.key)
        )
        yield remaining.filter(sort_key <= upper_bound)
        remaining = files.filter(sort_key > upper_bound)


def load_record_stream(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load a stream of raw records into silver, keeping the first valid record for each call."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_records(batch_df, warehouse, ARRIVAL_ORDER)

    return start(records, f"{warehouse.root}/checkpoints/records", load_batch, every)
