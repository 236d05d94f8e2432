"""DuckDB SQL reference queries for the functions in `audits`."""

from callhouse.queries import shared_sql as sql

_SILVER = "silver_call_records"
_FACT = "gold_call_analytics"
_KEY_IS_NULL = "call_id IS NULL OR agent_name IS NULL OR call_timestamp IS NULL"
_KEY_TOO_LONG = "length(call_id) > 50 OR length(agent_name) > 100"
_AUDIT_TIMESTAMP_IS_NULL = "created_at IS NULL OR updated_at IS NULL"
_VIOLATIONS = {
    (_SILVER, "primary_key"): "call_id IS NOT NULL AND copies > 1",
    (_SILVER, "not_null"): f"{_KEY_IS_NULL} OR transcript_text IS NULL",
    (_SILVER, "max_length"): _KEY_TOO_LONG,
    (_SILVER, "defaults"): _AUDIT_TIMESTAMP_IS_NULL,
    (_FACT, "primary_key"): "call_id IS NOT NULL AND copies > 1",
    (_FACT, "not_null"): _KEY_IS_NULL,
    (_FACT, "max_length"): f"""{_KEY_TOO_LONG} OR length(conversion_phrase) > 255
        OR length(upsell_product) > 255 OR length(sentiment_score) > 20""",
    (
        _FACT,
        "defaults",
    ): f"""{_AUDIT_TIMESTAMP_IS_NULL} OR is_conversion IS NULL OR upsell_amount IS NULL
        OR positive_keywords_count IS NULL OR negative_keywords_count IS NULL""",
    (_FACT, "foreign_key"): f"call_id NOT IN (SELECT call_id FROM {_SILVER})",
}

WAREHOUSE_CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name,
               {sql.count_where(predicate)} AS violations, count(*) AS rows_checked
        FROM (SELECT *, count(*) OVER (PARTITION BY call_id) AS copies FROM {table})"""
    for (table, check), predicate in _VIOLATIONS.items()
)

_DIFFERING_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM g.{name}, '{name}', NULL)"
    for name in (
        "agent_name",
        "call_timestamp",
        "transcript_length",
        "call_duration_seconds",
    )
)

SILVER_GOLD_RECONCILE = f"""
    SELECT call_id, 'unscored' AS finding, NULL AS differing_columns
    FROM {_SILVER} ANTI JOIN {_FACT} USING (call_id)
    UNION ALL SELECT call_id, 'orphan', NULL FROM {_FACT} ANTI JOIN {_SILVER} USING (call_id)
    UNION ALL SELECT call_id, 'differs', concat_ws(',', {_DIFFERING_COLUMNS}) AS names
    FROM {_SILVER} AS s JOIN {_FACT} AS g USING (call_id) WHERE names <> ''"""

REJECTS_BY_REASON = f"""
    SELECT delivery, {sql.REJECTION_STAGE} AS stage, reason, count(*) AS rejected,
           {sql.divide_half_up("100 * count(*)", "sum(count(*)) OVER (PARTITION BY delivery)")}
               AS share_pct
    FROM (SELECT 'files' AS delivery, reason FROM ({sql.VALIDATED_FILES})
          UNION ALL SELECT 'records', reason FROM ({sql.VALIDATED_RECORDS}))
    GROUP BY delivery, reason QUALIFY reason IS NOT NULL"""

INGEST_FUNNEL_DAILY = f"""
    SELECT received_at::DATE AS received_date, count(*) AS records,
           {sql.count_where("fate = 'rejected'")} AS rejected,
           {sql.count_where("fate = 'stored'")} AS already_stored,
           {sql.count_where("fate = 'inserted'")} AS inserted,
           {sql.count_where("fate = 'repeated'")} AS repeated
    FROM (SELECT *, CASE
              WHEN reason IS NOT NULL THEN 'rejected'
              WHEN call_id IN (SELECT call_id FROM {_SILVER}) THEN 'stored'
              WHEN row_number() OVER (PARTITION BY call_id, reason
                                      ORDER BY source_file, received_at) = 1 THEN 'inserted'
              ELSE 'repeated' END AS fate
          FROM ({sql.VALIDATED_RECORDS}))
    GROUP BY 1"""

REPEATED_CALL_AUDIT = f"""
    SELECT call_id, count(*) AS deliveries, count(DISTINCT source_file) AS files,
           count(DISTINCT (agent_name, call_timestamp, transcript_text)) AS versions,
           min(source_file) AS winning_file, min(received_at) AS first_received,
           max(received_at) AS last_received
    FROM ({sql.VALIDATED_RECORDS}) WHERE reason IS NULL GROUP BY call_id HAVING count(*) > 1"""

ARRIVAL_LAG_DAILY = f"""
    SELECT call_date, calls, late_calls, lags[(calls + 1) // 2] AS median_lag_seconds,
           lags[(95 * calls + 99) // 100] AS p95_lag_seconds, lags[calls] AS max_lag_seconds
    FROM (SELECT call_timestamp::DATE AS call_date, count(*) AS calls,
                 {sql.count_where("created_at::DATE > call_timestamp::DATE")} AS late_calls,
                 list_sort(list(micros // 1000000 - (micros % 1000000 < 0)::INT)) AS lags
          FROM (SELECT *, epoch_us(created_at) - epoch_us(call_timestamp) AS micros FROM {_SILVER})
          WHERE created_at IS NOT NULL GROUP BY 1)"""
