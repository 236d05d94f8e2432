"""Data quality checks on the warehouse tables and source data."""

from pyspark.sql import DataFrame, SparkSession

from callhouse.reports import quality
from callhouse.sources.call_files import filter_call_documents
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.warehouse import BRONZE, FACT, SILVER


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared key, not-null, length and default constraints."""
    dataset = Dataset(spark, data_dir)
    return quality.constraint_audit(dataset.read(SILVER), dataset.read(FACT))


def silver_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the fact table and return unscored, orphaned and mismatched calls."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile(dataset.read(SILVER), dataset.read(FACT))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected files and raw records by rejection reason."""
    dataset = Dataset(spark, data_dir)
    return quality.rejects_by_reason(
        filter_call_documents(dataset.read(CALL_FILES, spread=True)),
        dataset.read(BRONZE),
    )


def ingest_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by silver load outcome for each arrival date."""
    dataset = Dataset(spark, data_dir)
    return quality.ingest_funnel(dataset.read(BRONZE), dataset.read(SILVER))


def repeated_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls delivered more than once and whether the duplicates differ."""
    return quality.repeated_calls(Dataset(spark, data_dir).read(BRONZE, spread=True))


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag by call date."""
    return quality.arrival_lag(Dataset(spark, data_dir).read(SILVER))
