"""Jobs that ingest, validate and clean raw files and records for the silver table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.clock import parse_call_time
from callhouse.operators import silver
from callhouse.plans import exports, intake
from callhouse.sources import call_files
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.scratch import scratch_folder
from callhouse.storage.warehouse import (
    BRONZE,
    FILE_QUARANTINE,
    RECORD_QUARANTINE,
    SILVER,
)

log = logging.getLogger(__name__)


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total size of the files under the source prefix."""
    return call_files.inventory(Dataset(spark, data_dir).read(CALL_FILES))


def source_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that a load with a batch size of 50 would process."""
    return call_files.next_batch(
        Dataset(spark, data_dir).read(CALL_FILES), batch_size=50
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the call files, quarantine the invalid ones, and return the bronze table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    log.info(
        "%s", intake.ingest_bronze(dataset.read(CALL_FILES, spread=True), warehouse)
    )
    return warehouse.read(BRONZE).drop("received_at", "ingested_at")


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files with their raw bytes, and return each rejection stage and reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    files_df = call_files.filter_call_documents(dataset.read(CALL_FILES, spread=True))
    intake.quarantine_files(silver.validate_files(files_df), warehouse)
    return warehouse.read(FILE_QUARANTINE).select("source_file", "stage", "reason")


def transcript_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace, strip control characters, and return each transcript with its size."""
    metrics_df = silver.with_transcript_metrics(
        Dataset(spark, data_dir).read(BRONZE, spread=True)
    )
    return metrics_df.select(
        *intake.DELIVERY_KEY, "clean_text", "transcript_length", "word_count"
    )


def call_duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's duration estimates by word count and by character count."""
    metrics_df = silver.with_transcript_metrics(
        Dataset(spark, data_dir).read(BRONZE, spread=True)
    )
    return metrics_df.select(
        *intake.DELIVERY_KEY, "seconds_by_words", "seconds_by_characters"
    )


def agent_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw agent name with its normalized form and record count."""
    return silver.count_agent_spellings(Dataset(spark, data_dir).read(BRONZE))


def call_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp with its parsed value, which is null for unsupported formats."""
    parsed = parse_call_time(F.col("raw_timestamp")).alias("call_timestamp")
    return (
        Dataset(spark, data_dir)
        .read(BRONZE)
        .select("source_file", "raw_timestamp", parsed)
    )


def silver_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw records as cleaned calls, before deduplication."""
    bronze_df = Dataset(spark, data_dir).read(BRONZE, spread=True)
    return silver.clean_calls(bronze_df).select(*schemas.CALL.names)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records, and return each with its first failed validation check."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    log.info(
        "Rejected records: %s",
        intake.quarantine_records(dataset.read(BRONZE), warehouse),
    )
    return warehouse.read(RECORD_QUARANTINE).select(
        *intake.DELIVERY_KEY, "call_id", "reason"
    )


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new calls from bronze into silver, and return the updated silver table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER)
    log.info("%s", intake.load_records(dataset.read(BRONZE, spread=True), warehouse))
    return warehouse.read(SILVER).select(*schemas.CALL.names)


def call_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver calls as raw JSON documents, and read them back."""
    export_dir = scratch_folder(spark, "documents")
    exports.export_documents(Dataset(spark, data_dir).read(SILVER), export_dir)
    return exports.read_documents(spark, export_dir).withColumnRenamed(
        "timestamp", "raw_timestamp"
    )


def export_replay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver calls, reload them into an empty silver table, and return that table."""
    dataset = Dataset(spark, data_dir)
    export_dir = scratch_folder(spark, "documents")
    exports.export_documents(dataset.read(SILVER, spread=True), export_dir)
    warehouse = dataset.working_copy()
    log.info("%s", exports.load_export(export_dir, warehouse))
    return warehouse.read(SILVER).select(*schemas.CALL.names)
