"""DuckDB SQL equivalents of the queries in `records`."""

from callhouse.queries import shared_sql as sql

SOURCE_INVENTORY = f"""
    SELECT count(*) AS total_files,
           {sql.divide_half_even("coalesce(sum(size_bytes), 0)", "1048576", "DECIMAL(18,2)")}
               AS total_size_mb
    FROM call_files WHERE starts_with(object_key, 'bronze/')"""

SOURCE_NEXT_BATCH = f"""
    SELECT object_key, (row_number() OVER (ORDER BY object_key))::INT AS place, size_bytes
    FROM ({sql.LISTED_FILES}) QUALIFY place <= 50"""

BRONZE_INGEST = f"""
    SELECT source_file, call_id, agent_name, raw_timestamp, transcript_text,
           raw_timestamp AS ingestion_timestamp
    FROM ({sql.PARSED_FILES}) WHERE file_reason IS NULL"""

FILE_QUARANTINE = f"""
    SELECT source_file, {sql.REJECTION_STAGE} AS stage, reason
    FROM ({sql.VALIDATED_FILES}) WHERE reason IS NOT NULL"""

TRANSCRIPT_CLEAN = f"""
    SELECT source_file, received_at, {sql.normalize_text("transcript_text")} AS clean_text,
           length(clean_text)::INT AS transcript_length,
           len({sql.pieces("clean_text")})::INT AS word_count
    FROM bronze_calls"""

CALL_DURATION_ESTIMATES = f"""
    SELECT source_file, received_at, {sql.seconds_by_words("clean_text")} AS seconds_by_words,
           trunc(trunc(transcript_length::DOUBLE / 5 / 150 * 60) * 1.2::DOUBLE)::INT
               AS seconds_by_characters
    FROM ({TRANSCRIPT_CLEAN})"""

AGENT_NAME_NORMALIZE = f"""
    SELECT raw_name, {sql.normalize_agent_name("raw_name")} AS agent_name, records
    FROM (SELECT agent_name AS raw_name, count(*) AS records FROM bronze_calls GROUP BY 1)"""

CALL_TIMESTAMP_PARSE = f"""
    SELECT source_file, raw_timestamp, {sql.parse_timestamp("raw_timestamp")} AS call_timestamp
    FROM bronze_calls"""

SILVER_CLEAN_RECORDS = f"""
    SELECT {sql.CALL_COLUMNS} FROM ({sql.VALIDATED_RECORDS}) WHERE reason IS NULL"""

SILVER_REJECTS = f"""
    SELECT source_file, received_at, raw_id AS call_id, reason
    FROM ({sql.VALIDATED_RECORDS}) WHERE reason IS NOT NULL"""

SILVER_LOAD = sql.silver_after_load(sql.VALIDATED_RECORDS)

CALL_JSON_EXPORT = """
    SELECT call_id, agent_name,
           replace(strftime(call_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
               AS raw_timestamp,
           transcript_text
    FROM silver_call_records"""

_EXPORTED = (
    f"(SELECT *, NULL AS source_file, NULL AS received_at FROM ({CALL_JSON_EXPORT}))"
)

EXPORT_REPLAY_LOAD = f"""
    SELECT {sql.CALL_COLUMNS}
    FROM ({sql.deduplicate_deliveries(sql.validate_records(_EXPORTED), "raw_id")})"""
