"""DuckDB SQL equivalents of the queries in `loads`."""

from callhouse.queries import reports_sql
from callhouse.queries import shared_sql as sql

_BACKLOG = (
    "SELECT * FROM silver_call_records ANTI JOIN gold_call_analytics USING (call_id)"
)
_LOADED_SILVER = sql.silver_after_load(sql.VALIDATED_FILES)
_LOADED_BACKLOG = (
    f"SELECT * FROM ({_LOADED_SILVER}) ANTI JOIN gold_call_analytics USING (call_id)"
)

ETL_FULL_RUN = f"""
    SELECT {sql.FACT_COLUMNS} FROM gold_call_analytics
    UNION ALL SELECT * FROM ({sql.build_fact(_LOADED_BACKLOG)})"""

ETL_RUN_COUNTERS = f"""
    WITH first_run AS (
        SELECT count(*) AS listed, count(reason) AS rejected,
               {sql.count_where("reason IN ('bad_encoding', 'bad_json', 'not_object')")} AS unread,
               {sql.count_where("starts_with(reason, 'missing')")} AS errors,
               (SELECT count(*) FROM ({_LOADED_SILVER}))
                   - (SELECT count(*) FROM silver_call_records) AS inserted,
               (SELECT count(*) FROM ({_LOADED_BACKLOG})) AS tried,
               (SELECT count(*) FROM ({sql.build_fact(_LOADED_BACKLOG)})) AS scored
        FROM ({sql.VALIDATED_FILES}))
    SELECT run_number, listed AS files_listed, unread AS files_unreadable, errors,
           listed - unread - errors AS bronze_records_fetched,
           rejected - unread - errors AS silver_errors,
           if(run_number = 1, inserted, 0) AS silver_records_processed,
           if(run_number = 1, scored, 0) AS gold_records_created, tried - scored AS calls_unscored
    FROM (SELECT *, unnest([1, 2]) AS run_number FROM first_run)"""

ETL_RESTART_RECOVERY = sql.daily_mart(f"({ETL_FULL_RUN})")


def _prefix_run_sql(prefixes: tuple[str, ...]) -> str:
    """Build the last run's metrics query. Calls come from the first run with a valid file for them."""

    def first_run_sql(key_column: str) -> str:
        predicates = ", ".join(
            f"starts_with({key_column}, {sql.quoted(prefix)})" for prefix in prefixes
        )
        return f"list_position([{predicates}], true)"

    listing_sql = f"FROM call_files WHERE {first_run_sql('object_key')} > 0 AND object_key LIKE '%.json'"
    prefix = sql.quoted(prefixes[-1])
    order_by = f"{first_run_sql('source_file')}, source_file"
    return f"""(
        WITH files AS MATERIALIZED ({sql.validate_records(f"({sql.parse_files(listing_sql)})", "file_reason")}),
        kept AS MATERIALIZED ({sql.deduplicate_deliveries("FROM files", order_by)})
        SELECT {len(prefixes)} AS run_number, {prefix} AS source_prefix, *
        FROM (SELECT count(*) AS total_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
              FROM call_files WHERE starts_with(object_key, {prefix})),
             (SELECT count(*) AS files_listed, count(reason) AS files_rejected
              FROM files WHERE starts_with(source_file, {prefix})),
             (SELECT count(*) AS silver_rows FROM kept),
             (SELECT count(*) AS fact_rows, {sql.count_where("is_conversion")} AS total_conversions,
                     coalesce(sum(upsell_amount), 0)::DECIMAL(20,2) AS total_upsell_amount
              FROM ({sql.build_fact(f"SELECT {sql.CALL_COLUMNS} FROM kept")})))"""


NEW_WAREHOUSE_PREFIX_LOAD = " UNION ALL ".join(
    _prefix_run_sql(("incoming/", "bronze", "")[:run_number])
    for run_number in (1, 2, 3)
)

CALL_RETENTION_ARCHIVE = """
    SELECT call_id, time AS call_timestamp,
           if(in_silver, place, NULL) AS silver_place, if(in_fact, place, NULL) AS fact_place
    FROM (SELECT call_id, coalesce(stored.call_timestamp, scored.call_timestamp) AS time,
                 if(time < '2025-02-04', 'archive', 'live') AS place,
                 stored.call_id IS NOT NULL AS in_silver, scored.call_id IS NOT NULL AS in_fact
          FROM silver_call_records AS stored FULL JOIN gold_call_analytics AS scored
              USING (call_id))"""

GOLD_FACT_BUILD = sql.build_fact("SELECT * FROM silver_call_records")

GOLD_INCREMENTAL_UPDATE = sql.build_fact(_BACKLOG)

GOLD_BACKLOG_CATCH_UP = f"""
    SELECT (row_number() OVER runs)::INT AS run_number, month_start, calls_taken, rows_added,
           ((SELECT count(*) FROM gold_call_analytics) + sum(rows_added) OVER runs)::BIGINT
               AS fact_rows_after,
           (sum(calls_taken) OVER () - sum(calls_taken) OVER runs)::BIGINT AS backlog_after
    FROM (SELECT date_trunc('month', waiting.call_timestamp)::DATE AS month_start,
                 count(*) AS calls_taken, count(added.call_id) AS rows_added
          FROM ({_BACKLOG}) AS waiting LEFT JOIN ({GOLD_INCREMENTAL_UPDATE}) AS added
              ON waiting.call_id = added.call_id
          GROUP BY 1)
    WINDOW runs AS (ORDER BY month_start DESC)"""

FACT_RESCORE_BACKFILL = f"""
    WITH rescored AS MATERIALIZED ({GOLD_FACT_BUILD}),
    stored_rows AS (SELECT {sql.FACT_COLUMNS} FROM gold_call_analytics),
    differing AS (FROM rescored EXCEPT FROM stored_rows)
    SELECT *, 'kept' AS merge_action FROM stored_rows ANTI JOIN rescored USING (call_id)
    UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN stored_rows USING (call_id)
    UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN stored_rows USING (call_id)
    UNION ALL SELECT *, 'unchanged' FROM rescored ANTI JOIN differing USING (call_id)"""

UNPROCESSED_CALLS_NEWEST = f"""
    SELECT *, (row_number() OVER (ORDER BY call_timestamp DESC, call_id))::INT AS place
    FROM ({_BACKLOG}) QUALIFY place <= 100"""

AGENT_PERFORMANCE_REFRESH = sql.agent_mart()

DAILY_METRICS_REFRESH = sql.daily_mart()

LATE_CALLS_DAILY_REPAIR = f"""
    SELECT * FROM ({DAILY_METRICS_REFRESH})
    JOIN (SELECT call_timestamp::DATE AS metric_date,
                 {sql.count_where("created_at < '2025-04-07'")} AS calls_before
          FROM gold_call_analytics GROUP BY 1) USING (metric_date)
    WHERE total_calls > calls_before"""

DASHBOARD_EXPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({getattr(reports_sql, name.upper())})"
    for name in (
        "kpi_cards",
        "revenue_leaderboard",
        "performance_matrix",
        "agent_sentiment_breakdown",
        "lower_performers",
        "coaching_transcripts",
        "daily_trend",
        "daily_sentiment_trend",
        "product_revenue",
        "duration_boxplot",
        "duration_vs_upsell",
    )
)
