"""Explicit schemas for all inputs and stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(5, 2)
CONFIDENCE = DecimalType(3, 2)


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise ValueError(f"{description} lacks the columns: {', '.join(missing)}")


# Raw source data and inputs maintained by other teams

CALL_FILES = struct(
    object_key=STRING, modified_at=TIMESTAMP_NTZ, size_bytes=LONG, payload=BINARY
)
RAW_RECORDS = struct(
    source_file=STRING,
    received_at=TIMESTAMP_NTZ,
    call_id=STRING,
    agent_name=STRING,
    raw_timestamp=STRING,
    transcript_text=STRING,
)
CALL_DOCUMENT = struct(
    call_id=STRING, agent_name=STRING, timestamp=STRING, transcript_text=STRING
)
REVIEWS = struct(
    review_id=LONG,
    call_id=STRING,
    reviewed_at=TIMESTAMP_NTZ,
    converted=BOOLEAN,
    sentiment_label=STRING,
    talk_seconds=INT,
)
RULE_TERMS = struct(term_id=LONG, rule_set=STRING, term_kind=STRING, term=STRING)

# Analyst-facing call and mart schemas

CALL = struct(
    call_id=STRING,
    agent_name=STRING,
    call_timestamp=TIMESTAMP_NTZ,
    transcript_text=STRING,
    transcript_length=INT,
    call_duration_seconds=INT,
)
SCORED_CALL = struct(
    call_id=STRING,
    agent_name=STRING,
    call_timestamp=TIMESTAMP_NTZ,
    is_conversion=BOOLEAN,
    conversion_phrase=STRING,
    upsell_amount=AMOUNT,
    upsell_product=STRING,
    sentiment_score=STRING,
    sentiment_confidence=CONFIDENCE,
    positive_keywords_count=INT,
    negative_keywords_count=INT,
    transcript_length=INT,
    call_duration_seconds=INT,
)
AGENT_MEASURES = struct(
    agent_name=STRING,
    total_calls=LONG,
    total_conversions=LONG,
    conversion_rate=PERCENT,
    total_upsell_amount=TOTAL,
    avg_upsell_per_call=AMOUNT,
    positive_sentiment_pct=PERCENT,
    negative_sentiment_pct=PERCENT,
)
DAILY_MEASURES = struct(
    metric_date=DATE,
    total_calls=LONG,
    total_conversions=LONG,
    conversion_rate=PERCENT,
    total_upsell_amount=TOTAL,
    avg_sentiment_score=CONFIDENCE,
    positive_calls=LONG,
    negative_calls=LONG,
    neutral_calls=LONG,
)

# Warehouse tables. The marts also store the sums behind their rates, so they can be updated
# incrementally without rescanning earlier calls.

BRONZE = struct(RAW_RECORDS, ingestion_timestamp=STRING, ingested_at=TIMESTAMP_NTZ)
AUDIT_TIMESTAMPS = struct(created_at=TIMESTAMP_NTZ, updated_at=TIMESTAMP_NTZ)
SILVER = struct(CALL, AUDIT_TIMESTAMPS, source_file=STRING, call_month=DATE)
FACT = struct(SCORED_CALL, AUDIT_TIMESTAMPS, call_month=DATE)
AGENT_MART = struct(
    AGENT_MEASURES, last_updated=TIMESTAMP_NTZ, positive_calls=LONG, negative_calls=LONG
)
DAILY_MART = struct(
    DAILY_MEASURES,
    created_at=TIMESTAMP_NTZ,
    confidence_sum=TOTAL,
    confidence_calls=LONG,
)

FILE_QUARANTINE = struct(
    source_file=STRING,
    received_at=TIMESTAMP_NTZ,
    stage=STRING,
    reason=STRING,
    resolved_as=STRING,
    payload=BINARY,
    quarantined_at=TIMESTAMP_NTZ,
)
RECORD_QUARANTINE = struct(RAW_RECORDS, reason=STRING, quarantined_at=TIMESTAMP_NTZ)
CALL_QUARANTINE = struct(
    call_id=STRING,
    agent_name=STRING,
    call_timestamp=TIMESTAMP_NTZ,
    upsell_product=STRING,
    reason=STRING,
    quarantined_at=TIMESTAMP_NTZ,
)

PROCESSED_FILES = struct(object_key=STRING, modified_at=TIMESTAMP_NTZ)
PREDICTIONS = struct(
    call_id=STRING,
    probability=DOUBLE,
    predicted_sentiment=STRING,
    predicted_seconds=DOUBLE,
    rule_conversion=BOOLEAN,
    rule_sentiment=STRING,
)

RUN_COUNTERS = struct(
    files_listed=LONG,
    files_unreadable=LONG,
    errors=LONG,
    bronze_records_fetched=LONG,
    silver_errors=LONG,
    silver_records_processed=LONG,
    gold_records_created=LONG,
    calls_unscored=LONG,
)
RUN_LOG = struct(
    struct(run_number=INT, job=STRING, status=STRING),
    RUN_COUNTERS,
    duration_seconds=DOUBLE,
    finished_at=TIMESTAMP_NTZ,
)
