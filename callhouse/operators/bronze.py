"""Bronze layer: parse file payloads into raw call records or rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions import documents
from callhouse.operators.frames import with_columns_evaluated_once

PARSE_ERROR_REASONS = ("bad_encoding", "bad_json", "not_object")
MISSING_FIELD_REASONS = tuple(
    f"missing_{field}" for field in schemas.CALL_DOCUMENT.names
)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a raw record with its `payload` and rejection `reason`, if any."""
    payload = F.col("payload")
    fields = F.col("members")
    parsed = with_columns_evaluated_once(
        files, envelope=documents.parse_envelope(payload)
    )
    parsed = with_columns_evaluated_once(
        parsed, members=documents.extract_document(payload, F.col("envelope"))
    )

    parse_error = (
        F.when(~documents.is_utf8(payload), "bad_encoding")
        .when(documents.is_single_json_value(payload), "not_object")
        .otherwise("bad_json")
    )
    reason = F.coalesce(
        F.when(fields.isNull(), parse_error),
        missing_field_reason(*(fields[name] for name in schemas.CALL_DOCUMENT.names)),
        F.when(documents.has_non_string_fields(payload, fields), "wrong_type"),
    )
    return with_columns_evaluated_once(parsed, reason=reason).select(
        F.col("object_key").alias("source_file"),
        F.col("modified_at").alias("received_at"),
        "members.call_id",
        "members.agent_name",
        fields["timestamp"].alias("raw_timestamp"),
        "members.transcript_text",
        "payload",
        "reason",
    )


def missing_field_reason(*fields: Column) -> Column:
    """Return the rejection reason for the first null field, or null if none is missing.

    Expects call id, agent name, timestamp and transcript, in that order.
    """
    checks = zip(fields, MISSING_FIELD_REASONS, strict=True)
    return F.coalesce(*(F.when(field.isNull(), reason) for field, reason in checks))


def rejection_stage(reason: Column) -> Column:
    """Map a rejection reason to its pipeline stage: `parse`, `bronze` or `silver`."""
    return (
        F.when(reason.isin(*PARSE_ERROR_REASONS), "parse")
        .when(reason.isin(*MISSING_FIELD_REASONS), "bronze")
        .when(reason.isNotNull(), "silver")
    )
