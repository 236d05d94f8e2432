"""Scheduled jobs: the end-to-end load from files and the incremental silver-to-gold update."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Literal

from callhouse.operators.silver import LISTING_ORDER
from callhouse.plans import gold, intake
from callhouse.plans.marts import refresh_marts
from callhouse.plans.steps import create_report_df, with_audit_timestamps
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.sources.call_files import (
    PREFIX,
    Source,
    read_source_files,
    filter_call_documents,
)
from callhouse.storage.warehouse import RUN_LOG, Warehouse


@dataclass
class RunReport:
    """One row of the run log. A counter is None if the run never reached its step."""

    job: str
    status: Literal["succeeded", "stopped", "failed"] = "failed"
    files_listed: int | None = None
    # Files that can't be parsed as a single UTF-8 JSON object.
    files_unreadable: int | None = None
    # Documents missing a required field.
    errors: int | None = None
    bronze_records_fetched: int | None = None
    # Complete documents with a value that fails silver validation.
    silver_errors: int | None = None
    # Rows inserted, excluding duplicates and calls already in silver.
    silver_records_processed: int | None = None
    gold_records_created: int | None = None
    # Silver calls that still have no fact row.
    calls_unscored: int | None = None
    duration_seconds: float = 0.0


def run_load(
    source: Source,
    warehouse: Warehouse,
    batch_size: int | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    prefix: str = PREFIX,
    order: Sequence[str] = LISTING_ORDER,
    stop_after: Literal["silver", "fact"] | None = None,
) -> RunReport:
    """Load call files into silver, score pending calls into the fact table and upsert the marts.

    `source` is a root directory or a DataFrame of call files. `batch_size` limits the load to the
    first N files in key order. Each step derives its work from stored state, so reruns are
    idempotent and complete any run that failed or was stopped by `stop_after`.
    """
    warehouse = warehouse.opened()
    with _log_run(warehouse, "load") as report:
        warehouse.create_missing()
        files = filter_call_documents(
            read_source_files(warehouse.spark, source, prefix), batch_size, prefix
        )
        stats = intake.load_files(files, warehouse, order)
        report.files_listed = stats.files
        report.files_unreadable = stats.unreadable
        report.errors = stats.incomplete
        report.bronze_records_fetched = (
            stats.files - stats.unreadable - stats.incomplete
        )
        report.silver_errors = stats.invalid
        report.silver_records_processed = stats.inserted

        if stop_after != "silver":
            report.gold_records_created = gold.score_backlog(warehouse, rules)
        if stop_after is None:
            report.calls_unscored = gold.count_quarantined_calls(warehouse)
            refresh_marts(warehouse)
        report.status = "stopped" if stop_after else "succeeded"
    return report


def run_incremental(
    warehouse: Warehouse, limit: int | None = None, *, rules: Rules = STANDARD_RULES
) -> RunReport:
    """Score pending silver calls, or only the latest `limit`, and upsert the marts."""
    warehouse = warehouse.opened()
    with _log_run(warehouse, "incremental") as report:
        report.gold_records_created = gold.score_backlog(warehouse, rules, limit)
        refresh_marts(warehouse)
        report.status = "succeeded"
    return report


@contextmanager
def _log_run(warehouse: Warehouse, job: str) -> Iterator[RunReport]:
    """Time a run and append its report to the run log, even if the run fails."""
    report = RunReport(job)
    start_time = time.monotonic()
    try:
        yield report
    finally:
        report.duration_seconds = time.monotonic() - start_time
        log = warehouse.table(RUN_LOG)
        entry = {"run_number": log.count() + 1, **asdict(report)}
        log.append(
            with_audit_timestamps(
                create_report_df(warehouse.spark, [entry], log.schema), "finished_at"
            )
        )
