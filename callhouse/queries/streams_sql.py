"""DuckDB SQL equivalents of the queries in `streams`, once all input has been processed."""

from callhouse.queries import shared_sql as sql
from callhouse.queries.loads_sql import GOLD_FACT_BUILD

_ARRIVAL = "received_at, source_file"

ETL_SCHEDULED_STREAM = sql.agent_mart(
    f"({sql.build_fact(sql.deduplicate_deliveries(sql.VALIDATED_FILES, _ARRIVAL))})"
)

STREAM_SILVER_LOAD = f"""
    SELECT {sql.CALL_COLUMNS}, source_file
    FROM ({sql.deduplicate_deliveries(sql.VALIDATED_RECORDS, _ARRIVAL)})
    ANTI JOIN silver_call_records USING (call_id)"""

STREAM_DAILY_METRICS = sql.daily_mart(f"({GOLD_FACT_BUILD})")

STREAM_WALLBOARD_WINDOWS = f"""
    SELECT window_start, {sql.SALES_AGGREGATES}, {sql.count_where(sql.IS_NEGATIVE)} AS negative_calls
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, call_timestamp)
                        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM gold_call_analytics)
    GROUP BY window_start"""

STREAM_REJECT_MONITOR = f"""
    SELECT *, {sql.divide_half_up("100 * records", "sum(records) OVER (PARTITION BY hour_start)")}
               AS share_pct
    FROM (SELECT date_trunc('hour', received_at) AS hour_start,
                 coalesce(reason, 'accepted') AS outcome, count(*) AS records
          FROM ({sql.VALIDATED_RECORDS}) GROUP BY 1, 2)"""

STREAM_AGENT_SESSIONS = f"""
    SELECT agent_name, min(call_timestamp) AS session_start, max(call_timestamp) AS last_call_at,
           count(*) AS total_calls, {sql.count_where("is_conversion")} AS total_conversions
    FROM (SELECT *, {sql.count_where("call_timestamp > previous + INTERVAL 30 MINUTE")}
                        OVER (PARTITION BY agent_name ORDER BY call_timestamp) AS pauses
          FROM (SELECT *, lag(call_timestamp)
                              OVER (PARTITION BY agent_name ORDER BY call_timestamp) AS previous
                FROM gold_call_analytics))
    GROUP BY agent_name, pauses"""

STREAM_NEGATIVE_STREAKS = f"""
    SELECT arg_min(call_id, turn) AS first_call_id, agent_name, min(call_timestamp) AS started_at,
           max(call_timestamp) AS ended_at, count(*) AS calls
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY agent_name ORDER BY turn) AS island
          FROM (SELECT *, row_number() OVER (PARTITION BY agent_name
                                             ORDER BY call_timestamp, call_id) AS turn
                FROM gold_call_analytics)
          WHERE {sql.IS_NEGATIVE})
    GROUP BY agent_name, island HAVING count(*) >= 3"""

STREAM_SCORING_DELAYS = """
    SELECT call_id, agent_name, created_at AS stored_at FROM silver_call_records AS s
    WHERE created_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM gold_call_analytics AS g
        WHERE g.call_id = s.call_id
          AND g.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 60 SECOND)"""
