"""Load the fact table from silver: incremental scoring, monthly backfill or full refresh."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.operators import backlog, scoring
from callhouse.operators.keys import semi_join_batch, anti_join_stored
from callhouse.plans.marts import refresh_marts
from callhouse.plans.steps import append_new, create_report_df, with_audit_timestamps
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.storage.scratch import cached, checkpointed, staged
from callhouse.storage.table import Table
from callhouse.storage.warehouse import CALL_QUARANTINE, FACT, SILVER, Warehouse

CATCH_UP_RUNS = schemas.struct(
    run_number=schemas.INT,
    month_start=schemas.DATE,
    calls_taken=schemas.LONG,
    rows_added=schemas.LONG,
    fact_rows_after=schemas.LONG,
    backlog_after=schemas.LONG,
)


class _Scorer:
    """Holds the silver, fact and quarantine tables for a scoring job, each opened once.

    The fact table's `silver_version` high-water mark is the latest silver version whose calls
    have all been processed. Only calls stored after that version are considered.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules):
        self.rules = rules
        self.silver = warehouse.table(SILVER)
        self.fact = warehouse.table(FACT)
        self.quarantine = warehouse.table(CALL_QUARANTINE)
        self.all_tried = {"silver_version": self.silver.version}

    def untried(self, limit: int | None = None) -> DataFrame | None:
        """Return calls not yet scored or quarantined, or None if silver has no new rows."""
        increment = self.silver.since(self.fact.mark("silver_version"), spread=True)
        if increment.count == 0:
            return None
        processed_ids = (
            self.fact.read()
            .select("call_id")
            .union(self.quarantine.read().select("call_id"))
        )
        if limit:
            return backlog.get_latest_unscored_calls(
                increment.rows, processed_ids, limit
            )
        if increment.is_whole_table and self.fact.folders:
            return backlog.get_unscored_calls_by_id(increment.rows, processed_ids)
        return anti_join_stored(
            increment.rows, processed_ids, ["call_id"], increment.count
        )

    def append(self, calls: DataFrame, **marks: int) -> int:
        """Score unprocessed calls and append the results.

        The fact table is written last, so its high-water marks also cover the quarantine.
        """
        with cached(scoring.score_calls(calls, self.rules)) as scored:
            self.quarantine.append(_to_quarantine(scored))
            return self.fact.append(_to_fact(scored), **marks)


def score_backlog(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES, limit: int | None = None
) -> int:
    """Score unprocessed calls, or only the latest `limit`; return the number of fact rows added."""
    scorer = _Scorer(warehouse, rules)
    calls = scorer.untried(limit)
    if calls is None:
        return 0
    return scorer.append(calls) if limit else scorer.append(calls, **scorer.all_tried)


def count_quarantined_calls(warehouse: Warehouse) -> int:
    """Count quarantined silver calls that still have no fact row, using only table metadata."""
    return warehouse.table(CALL_QUARANTINE).count() - warehouse.table(FACT).mark(
        "settled_calls"
    )


def settled_calls(
    quarantine: Table, calls: DataFrame, fact: DataFrame
) -> dict[str, int]:
    """Return the `settled_calls` metadata to commit when the fact table is overwritten.

    It counts the quarantined calls that now have a fact row or are no longer in `calls`.
    """
    count = quarantine.count()
    quarantined_ids = quarantine.read().select("call_id")
    stored_ids = semi_join_batch(
        calls.select("call_id"), quarantined_ids, ["call_id"], count
    )
    return {
        "settled_calls": count
        - anti_join_stored(stored_ids, fact, ["call_id"], count).count()
    }


def catch_up(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES, max_runs: int | None = None
) -> DataFrame:
    """Backfill the fact table one month per run, newest first, and return per-run metrics.

    The backlog is computed once and staged in monthly partitions, so each run reads only its own
    calls. Each run commits before the next starts, so calling this again resumes the backfill
    after `max_runs` or a failure.
    """
    scorer, runs = _Scorer(warehouse, rules), []
    if (calls := scorer.untried()) is not None:
        with staged(calls, partition_by=["call_month"]) as pending_calls:
            runs = list(islice(_iter_monthly_runs(scorer, pending_calls), max_runs))
    refresh_marts(warehouse)
    return create_report_df(warehouse.spark, runs, CATCH_UP_RUNS)


def _iter_monthly_runs(scorer: _Scorer, pending_calls: DataFrame) -> Iterator[dict]:
    """Lazily score and commit one month per iteration, yielding each run's metrics."""
    month_str = F.col("call_month").cast("string")
    month_counts = sorted(
        pending_calls.groupBy("call_month").count().collect(), reverse=True
    )
    fact_count = scorer.fact.count()
    remaining = sum(call_count for _, call_count in month_counts)
    for run_number, (month, call_count) in enumerate(month_counts, start=1):
        remaining -= call_count
        marks = {} if remaining else scorer.all_tried
        rows_added = scorer.append(
            pending_calls.filter(month_str == month.isoformat()), **marks
        )
        fact_count += rows_added
        yield {
            "run_number": run_number,
            "month_start": month,
            "calls_taken": call_count,
            "rows_added": rows_added,
            "fact_rows_after": fact_count,
            "backlog_after": remaining,
        }


def rebuild_fact(warehouse: Warehouse, rules: Rules = STANDARD_RULES) -> int:
    """Rebuild the fact table entirely from silver and return its row count."""
    scorer = _Scorer(warehouse, rules)
    with cached(scoring.score_calls(scorer.silver.read(spread=True), rules)) as scored:
        scorer.quarantine.replace(_to_quarantine(scored))
        return scorer.fact.replace(_to_fact(scored), **scorer.all_tried)


def rescore_fact(warehouse: Warehouse, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Rescore all calls, merge the results into the fact table and rebuild the marts.

    Returns the merged fact rows with their `merge_action`; see `backlog.merge_scores`.
    """
    scorer = _Scorer(warehouse, rules)
    with cached(scoring.score_calls(scorer.silver.read(spread=True), rules)) as scored:
        append_new(scorer.quarantine, _to_quarantine(scored), ["call_id"], at_most=None)
        merged = checkpointed(
            backlog.merge_scores(scorer.fact.read(), scoring.fact_rows(scored))
        )
    settled_marks = settled_calls(scorer.quarantine, scorer.silver.read(), merged)
    scorer.fact.replace(
        _repartition_by_time(merged), **scorer.all_tried, **settled_marks
    )
    refresh_marts(warehouse)
    return merged


def _to_fact(scored: DataFrame) -> DataFrame:
    return with_audit_timestamps(
        _repartition_by_time(scoring.fact_rows(scored)), "created_at", "updated_at"
    )


def _repartition_by_time(fact_rows: DataFrame) -> DataFrame:
    """Range-partition fact rows by call timestamp to avoid small files.

    Fact rows have no transcripts, so each task would otherwise write a tiny file per month.
    """
    return fact_rows.repartitionByRange("call_timestamp", "call_id")


def _to_quarantine(scored: DataFrame) -> DataFrame:
    return with_audit_timestamps(
        scoring.filter_amount_overflows(scored), "quarantined_at"
    )
