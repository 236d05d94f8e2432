"""Data quality reports: constraint checks, cross-layer reconciliation and ingestion metrics."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callhouse.functions.arithmetic import percent
from callhouse.functions.cleaning import (
    MAX_AGENT_NAME_LENGTH,
    MAX_CALL_ID_LENGTH,
    clean_call_id,
)
from callhouse.functions.clock import to_calendar_date, whole_seconds_between
from callhouse.functions.phrases import MAX_PHRASE_LENGTH
from callhouse.operators import quantiles, silver
from callhouse.operators.bronze import rejection_stage
from callhouse.operators.frames import union_by_name
from callhouse.storage.warehouse import FACT, SILVER

# Columns copied from silver to the fact table.
COPIED_COLUMNS = (
    "agent_name",
    "call_timestamp",
    "transcript_length",
    "call_duration_seconds",
)


@dataclass(frozen=True)
class Constraints:
    """Row-level constraints for a table keyed by `call_id`."""

    required: Sequence[str]
    max_lengths: Mapping[str, int]
    defaulted: Sequence[str]

    def violations(self) -> dict[str, Column]:
        """Map each check name to a predicate that is true for violating rows."""
        return {
            "not_null": _any(F.isnull(name) for name in self.required),
            "max_length": _any(
                F.length(name) > limit for name, limit in self.max_lengths.items()
            ),
            "defaults": _any(F.isnull(name) for name in self.defaulted),
        }


CONSTRAINTS = {
    SILVER: Constraints(
        required=("call_id", "agent_name", "call_timestamp", "transcript_text"),
        max_lengths={
            "call_id": MAX_CALL_ID_LENGTH,
            "agent_name": MAX_AGENT_NAME_LENGTH,
        },
        defaulted=("created_at", "updated_at"),
    ),
    FACT: Constraints(
        required=("call_id", "agent_name", "call_timestamp"),
        max_lengths={
            "call_id": MAX_CALL_ID_LENGTH,
            "agent_name": MAX_AGENT_NAME_LENGTH,
            "conversion_phrase": MAX_PHRASE_LENGTH,
            "upsell_product": MAX_PHRASE_LENGTH,
            "sentiment_score": 20,
        },
        defaulted=(
            "created_at",
            "updated_at",
            "is_conversion",
            "upsell_amount",
            "positive_keywords_count",
            "negative_keywords_count",
        ),
    ),
}


def constraint_audit(calls: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the rows that violate each declared constraint, since Parquet enforces none.

    Each table is scanned and shuffled by `call_id` once, which covers both primary key checks and
    the foreign key check. A null id counts as a `not_null` violation only.
    """
    by_id = _count_violations_by_id(calls, SILVER).join(
        _count_violations_by_id(fact, FACT), "call_id", "full"
    )
    has_id, violation_counts = F.col("call_id").isNotNull(), {}
    for table, constraints in CONSTRAINTS.items():
        counts = F.col(table)
        violation_counts[table, "primary_key"] = F.when(
            has_id & (counts["rows"] > 1), counts["rows"]
        )
        violation_counts |= {
            (table, check): counts[check] for check in constraints.violations()
        }
    violation_counts[FACT, "foreign_key"] = F.when(
        has_id & F.isnull(SILVER), F.col(FACT)["rows"]
    )

    findings = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.zeroifnull(F.sum(row_count)).alias("violations"),
            F.zeroifnull(F.sum(F.col(table)["rows"])).alias("rows_checked"),
        )
        for (table, check), row_count in violation_counts.items()
    )
    return by_id.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def _count_violations_by_id(df: DataFrame, table: str) -> DataFrame:
    """Count rows and per-check violations by `call_id`, in a struct named after the table."""
    failures = (
        F.count_if(fails).alias(c)
        for c, fails in CONSTRAINTS[table].violations().items()
    )
    return df.groupBy("call_id").agg(
        F.struct(F.count("*").alias("rows"), *failures).alias(table)
    )


def reconcile(calls: DataFrame, fact: DataFrame) -> DataFrame:
    """Return calls only in silver, only in the fact table, or with mismatched copied columns."""
    silver_row = F.col("stored")
    fact_row = F.col("scored")
    copied = F.struct(*COPIED_COLUMNS)
    joined = calls.select("call_id", copied.alias("stored")).join(
        fact.select("call_id", copied.alias("scored")), "call_id", "full"
    )
    finding = (
        F.when(fact_row.isNull(), "unscored")
        .when(silver_row.isNull(), "orphan")
        .otherwise("differs")
    )
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~silver_row[name].eqNullSafe(fact_row[name]), name)
            for name in COPIED_COLUMNS
        )
    )
    return joined.filter(~silver_row.eqNullSafe(fact_row)).select(
        "call_id",
        finding.alias("finding"),
        F.when(finding == "differs", differing_columns).alias("differing_columns"),
    )


def rejects_by_reason(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count rejected files and raw records by reason, with their share of each input's total."""
    reason, count = F.col("reason"), F.col("rejected")
    outcomes = union_by_name(
        silver.validate_files(files).select(F.lit("files").alias("delivery"), reason),
        records.select(
            F.lit("records").alias("delivery"), silver.reject_reason().alias("reason")
        ),
    )
    total_received = F.sum(count).over(Window.partitionBy("delivery"))
    return (
        outcomes.groupBy("delivery", reason)
        .agg(F.count("*").alias("rejected"))
        .withColumns(
            {
                "stage": rejection_stage(reason),
                "share_pct": percent(count, total_received),
            }
        )
        .filter(reason.isNotNull())
        .select("delivery", "stage", reason, count, "share_pct")
    )


def ingest_funnel(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Count records per arrival date by the outcome they would have in a silver load.

    Each record is rejected, already stored, inserted or a duplicate. Records are pre-aggregated by
    call and date, so each window partition has one row per date even when the input is skewed
    towards a single call or towards rejected records.
    """
    call_id = F.col("call_id")
    count = F.col("records")
    valid_id = F.when(silver.reject_reason().isNull(), clean_call_id(call_id))
    daily_counts = (
        records.withColumn("received_date", to_calendar_date(F.col("received_at")))
        .groupBy(valid_id.alias("call_id"), "received_date")
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*silver.LISTING_ORDER)).alias("first"),
        )
        .withColumn(
            "wins", F.col("first") == F.min("first").over(Window.partitionBy(call_id))
        )
        .join(calls.select(call_id, F.lit(True).alias("stored")), "call_id", "left")
    )
    is_new = call_id.isNotNull() & F.col("stored").isNull()
    inserted = F.count_if(is_new & F.col("wins"))

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return daily_counts.groupBy("received_date").agg(
        F.sum(count).alias("records"),
        count_records_where(call_id.isNull()).alias("rejected"),
        count_records_where(F.col("stored")).alias("already_stored"),
        inserted.alias("inserted"),
        (count_records_where(is_new) - inserted).alias("repeated"),
    )


def repeated_calls(records: DataFrame) -> DataFrame:
    """Report duplicate calls with delivery and version counts and the file deduplication keeps.

    Versions are identified by a SHA-256 of their cleaned content to avoid shuffling transcripts.
    """
    timestamp_str = F.col("call_timestamp").cast("string")
    # A line feed is a safe delimiter: none of the three values contains one after cleaning.
    content = F.concat_ws("\n", "agent_name", timestamp_str, "transcript_text")
    return (
        silver.clean_calls(records)
        .groupBy(
            "call_id", "source_file", F.unhex(F.sha2(content, 256)).alias("version")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .groupBy("call_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("version").alias("versions"),
            F.min("source_file").alias("winning_file"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .filter(F.col("deliveries") > 1)
    )


def arrival_lag(calls: DataFrame) -> DataFrame:
    """Per call date, count calls stored on a later date and compute exact lag quantiles."""
    called_at = F.col("call_timestamp")
    created_at = F.col("created_at")
    lags = calls.filter(created_at.isNotNull()).select(
        to_calendar_date(called_at).alias("call_date"),
        whole_seconds_between(called_at, created_at).alias("lag"),
        (to_calendar_date(created_at) > to_calendar_date(called_at)).alias("is_late"),
    )
    histogram = quantiles.histogram(
        lags, ["call_date"], "lag", F.count_if("is_late").alias("late")
    )
    return histogram.groupBy("call_date").agg(
        F.sum("frequency").alias("calls"),
        F.sum("late").alias("late_calls"),
        quantiles.nearest_rank("lag", 50).alias("median_lag_seconds"),
        quantiles.nearest_rank("lag", 95).alias("p95_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
