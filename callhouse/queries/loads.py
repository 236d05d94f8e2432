"""Jobs that load and backfill the fact table and marts, each on a copy of the stored tables."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.clock import to_calendar_date
from callhouse.operators.backlog import get_latest_unscored_calls
from callhouse.operators.frames import cross_join_all, union_by_name
from callhouse.operators.marts import (
    AGENT_MART_SPEC,
    DAILY_MART_SPEC,
    additive_aggregates,
)
from callhouse.operators.scoring import fact_rows, score_calls
from callhouse.plans import exports, gold, marts, recovery, retention
from callhouse.plans.load import run_incremental, run_load
from callhouse.plans.steps import create_report_df
from callhouse.sources.call_files import filter_by_prefix
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.scratch import scratch_folder
from callhouse.storage.warehouse import AGENT_MART, DAILY_MART, FACT, RUN_LOG, SILVER

log = logging.getLogger(__name__)

_PREFIX_RUNS = schemas.struct(
    run_number=schemas.INT,
    source_prefix=schemas.STRING,
    total_files=schemas.LONG,
    total_bytes=schemas.LONG,
    files_listed=schemas.LONG,
    files_rejected=schemas.LONG,
    silver_rows=schemas.LONG,
    fact_rows=schemas.LONG,
    total_conversions=schemas.LONG,
    total_upsell_amount=schemas.TOTAL,
)


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all call files into the silver, fact and mart tables, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER, FACT)
    log.info("%s", run_load(dataset.read(CALL_FILES, spread=True), warehouse))
    return warehouse.read(FACT).select(*schemas.SCORED_CALL.names)


def etl_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load twice and return the logged counters; the second run inserts no calls."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER, FACT)
    files_df = dataset.read(CALL_FILES, spread=True)
    for _ in range(2):
        run_load(files_df, warehouse)
    return warehouse.read(RUN_LOG).select("run_number", *schemas.RUN_COUNTERS.names)


def etl_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart a load after the silver and fact stages, and return the daily mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER, FACT)
    files_df = dataset.read(CALL_FILES, spread=True)
    for stop_after in ("silver", "fact", None):
        log.info("%s", run_load(files_df, warehouse, stop_after=stop_after))
    return warehouse.read(DAILY_MART).select(*DAILY_MART_SPEC.columns)


def new_warehouse_prefix_load(
    spark: SparkSession,
    data_dir: str,
    prefixes: tuple[str, ...] = ("incoming/", "bronze", ""),
) -> DataFrame:
    """Load a new warehouse one key prefix at a time, and return the metrics for each run."""
    dataset = Dataset(spark, data_dir)
    run_metrics = []
    warehouse = dataset.working_copy()
    for run_number, prefix in enumerate(prefixes, start=1):
        run = run_load(dataset.read(CALL_FILES, spread=True), warehouse, prefix=prefix)
        file_stats_df = filter_by_prefix(dataset.read(CALL_FILES), prefix).agg(
            F.count("*").alias("total_files"), F.sum("size_bytes").alias("total_bytes")
        )
        sales_df = warehouse.read(FACT).agg(
            *additive_aggregates("total_conversions", "total_upsell_amount")
        )
        counters = {
            "run_number": run_number,
            "source_prefix": prefix,
            "files_listed": run.files_listed,
            "files_rejected": run.files_unreadable + run.errors + run.silver_errors,
            "silver_rows": warehouse.table(SILVER).count(),
            "fact_rows": warehouse.table(FACT).count(),
        }
        run_metrics.append(
            counters
            | cross_join_all(file_stats_df, sales_df).fillna(0).first().asDict()
        )
    return create_report_df(spark, run_metrics, _PREFIX_RUNS)


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, retry quarantined files with relaxed validation, and return the outcomes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER, FACT)
    run_load(dataset.read(CALL_FILES, spread=True), warehouse)
    files_df = recovery.reprocess_quarantine(warehouse)
    is_loaded = F.col("outcome") == "loaded"
    score_columns = ("is_conversion", "upsell_amount", "sentiment_score")
    scores_df = fact_rows(score_calls(files_df.filter(is_loaded))).select(
        "call_id", *score_columns
    )
    scored_files_df = files_df.filter(is_loaded).join(scores_df, "call_id", "left")
    return union_by_name(scored_files_df, files_df.filter(~is_loaded)).select(
        *("source_file", "old_reason", "new_reason", "outcome"),
        *("call_id", "agent_name", "call_timestamp", "transcript_text", *score_columns),
    )


def call_retention_archive(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 2, 4)
) -> DataFrame:
    """Move calls before `cut_off` to a new archive, and return the location of each call's rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER, FACT)
    archive = dataset.working_copy()
    marts.refresh_marts(warehouse)
    log.info("Expired rows: %s", retention.archive_expired(warehouse, archive, cut_off))
    return retention.locate_calls(warehouse, archive)


def gold_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from scratch by scoring every silver call, and return it."""
    warehouse = Dataset(spark, data_dir).working_copy(SILVER)
    gold.rebuild_fact(warehouse)
    return warehouse.read(FACT).select(*schemas.SCORED_CALL.names)


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the calls without a fact row, upsert both marts, and return the inserted fact rows."""
    warehouse = Dataset(spark, data_dir).working_copy(SILVER, FACT)
    start_version = warehouse.table(FACT).version
    log.info("%s", run_incremental(warehouse))
    return (
        warehouse.table(FACT)
        .since(start_version)
        .rows.select(*schemas.SCORED_CALL.names)
    )


def gold_backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backlog in monthly batches, newest first, and return one row per run."""
    return gold.catch_up(Dataset(spark, data_dir).working_copy(SILVER, FACT))


def fact_rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all calls, merge into the fact table, and return it with each row's merge action."""
    merged_df = gold.rescore_fact(Dataset(spark, data_dir).working_copy(SILVER, FACT))
    return merged_df.select(*schemas.SCORED_CALL.names, "merge_action")


def unprocessed_calls_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent unscored silver calls."""
    dataset = Dataset(spark, data_dir)
    return get_latest_unscored_calls(
        dataset.read(SILVER), dataset.read(FACT), limit=100
    )


def agent_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the agent mart from the fact table, and return the mart."""
    warehouse = Dataset(spark, data_dir).working_copy(FACT)
    marts.refresh_mart(warehouse, AGENT_MART)
    return warehouse.read(AGENT_MART).select(*AGENT_MART_SPEC.columns)


def daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily mart from the fact table, and return the mart."""
    warehouse = Dataset(spark, data_dir).working_copy(FACT)
    marts.refresh_mart(warehouse, DAILY_MART)
    return warehouse.read(DAILY_MART).select(*DAILY_MART_SPEC.columns)


def late_calls_daily_repair(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 4, 7)
) -> DataFrame:
    """Build the daily mart as of `cut_off`, then recompute and return days with later arrivals."""
    warehouse = Dataset(spark, data_dir).working_copy(FACT)
    fact_df = warehouse.read(FACT)
    is_before_cut_off = (to_calendar_date(F.col("created_at")) < cut_off).eqNullSafe(
        True
    )
    marts.upsert_days(
        warehouse.table(DAILY_MART),
        DAILY_MART_SPEC.tally(fact_df.filter(is_before_cut_off)),
    )
    return marts.recompute_affected_days(
        warehouse, batch=fact_df.filter(~is_before_cut_off)
    )


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eleven dashboard datasets, read them back, and return their row counts."""
    dataset = Dataset(spark, data_dir)
    paths = exports.export_dashboard(
        dataset.read_as_stored(SILVER),
        dataset.read_as_stored(FACT),
        scratch_folder(spark, "dashboard"),
    )
    return union_by_name(
        *(
            df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
            for name, df in zip(paths, map(spark.read.parquet, paths.values()))
        )
    )
