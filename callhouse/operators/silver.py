"""Silver layer: validate raw records and turn the valid ones into typed, cleaned calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.functions import cleaning
from callhouse.functions.clock import parse_call_time
from callhouse.operators.bronze import missing_field_reason, parse_files
from callhouse.operators.frames import with_columns_evaluated_once

# Sort orders that decide which duplicate of a call is kept: batch loads order by file key,
# streaming loads by arrival time.
LISTING_ORDER = ("source_file", "received_at")
ARRIVAL_ORDER = ("received_at", "source_file")

INVALID_VALUE_REASONS = ("empty_call_id", "bad_timestamp", "empty_transcript")


def reject_reason() -> Column:
    """Return the reason for a raw record's first failed check, or null if it is valid.

    This doesn't clean the transcript, so filtering on it is cheap.
    """
    call_id = F.col("call_id")
    timestamp = F.col("raw_timestamp")
    text = F.col("transcript_text")
    failures = (
        cleaning.is_blank(call_id),
        parse_call_time(timestamp).isNull(),
        cleaning.cleans_to_nothing(text),
    )
    return F.coalesce(
        missing_field_reason(call_id, F.col("agent_name"), timestamp, text),
        *(
            F.when(failed, reason)
            for failed, reason in zip(failures, INVALID_VALUE_REASONS, strict=True)
        ),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Parse and validate files, returning raw records with any layer's rejection `reason`."""
    return parse_files(files).withColumn(
        "reason", F.coalesce("reason", reject_reason())
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with all their columns and a `reason`."""
    return records.withColumn("reason", reject_reason()).filter(
        F.col("reason").isNotNull()
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that pass validation."""
    return records.filter(reject_reason().isNull())


def clean_calls(records: DataFrame) -> DataFrame:
    """Convert valid raw records to cleaned calls, preserving duplicates and extra columns."""
    return with_clean_values(with_clean_id(valid_records(records)))


def with_clean_id(records: DataFrame) -> DataFrame:
    """Clean only `call_id`, which is cheap and sufficient for deduplication."""
    return records.withColumn("call_id", cleaning.clean_call_id(F.col("call_id")))


def with_clean_values(records: DataFrame) -> DataFrame:
    """Clean the agent name and transcript, parse the timestamp, and add length and duration."""
    raw_cols = ("agent_name", "raw_timestamp", "transcript_text")
    return with_transcript_metrics(records).select(
        *(name for name in records.columns if name not in raw_cols),
        cleaning.clean_agent_name(F.col("agent_name")).alias("agent_name"),
        parse_call_time(F.col("raw_timestamp")).alias("call_timestamp"),
        F.col("clean_text").alias("transcript_text"),
        "transcript_length",
        F.col("seconds_by_words").alias("call_duration_seconds"),
    )


def with_transcript_metrics(records: DataFrame) -> DataFrame:
    """Add `clean_text`, its length and word count, and both estimates of the call's duration."""
    text = F.col("clean_text")
    length = F.length(text)
    word_count = cleaning.word_count(text)
    cleaned = with_columns_evaluated_once(
        records, clean_text=cleaning.clean_text(F.col("transcript_text"))
    )
    return cleaned.withColumns(
        {
            "transcript_length": length,
            "word_count": word_count,
            "seconds_by_words": cleaning.seconds_by_words(word_count),
            "seconds_by_characters": cleaning.seconds_by_characters(length),
        }
    )


def count_agent_spellings(records: DataFrame) -> DataFrame:
    """Return each raw spelling of an agent name with its normalized form and record count."""
    spellings = records.groupBy(F.col("agent_name").alias("raw_name")).count()
    normalized = cleaning.clean_agent_name(F.col("raw_name"))
    return spellings.select(
        "raw_name", normalized.alias("agent_name"), F.col("count").alias("records")
    )
