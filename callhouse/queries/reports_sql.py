"""DuckDB SQL equivalents of the queries in `reports`, excluding the approximate ones."""

from callhouse.queries import shared_sql as sql
from callhouse.queries.records_sql import SOURCE_INVENTORY

_BEST_FIRST = "conversion_rate DESC, total_upsell_amount DESC NULLS FIRST, agent_name"
_OUTCOME = (
    "CASE is_conversion WHEN true THEN 'Conversion' WHEN false THEN 'No Conversion' END"
)


def _mean(column: str) -> str:
    mean = sql.divide_half_even(f"sum({column})", f"count({column})", "DECIMAL(12,2)")
    return f"coalesce({mean}, 0)::DECIMAL(12,2) AS avg_{column}"


SILVER_STATS = f"""
    SELECT count(*) AS total_records, count(DISTINCT agent_name) AS unique_agents,
           min(call_timestamp) AS earliest_call, max(call_timestamp) AS latest_call,
           {_mean("transcript_length")}, {_mean("call_duration_seconds")}
    FROM silver_call_records"""

_RATE = sql.divide_half_even("100 * total_conversions", "total_calls", "DECIMAL(5,2)")

KPI_CARDS = f"""
    SELECT *, total_conversions / nullif(total_calls, 0) AS conversion_share,
           '$' || format('{{:,.2f}}', total_upsell_revenue) AS revenue_text,
           coalesce({_RATE} || '%', 'N/A') AS rate_text,
           format('{{:,}}', total_calls) AS calls_text
    FROM (SELECT count(*) AS total_calls, {sql.count_where("is_conversion")} AS total_conversions,
                 coalesce(sum(upsell_amount), 0)::DECIMAL(20,2) AS total_upsell_revenue
          FROM gold_call_analytics)"""

CONVERSION_METRICS = f"""
    SELECT count(*) AS total_calls,
           sum(CASE WHEN is_conversion THEN 1 ELSE 0 END)::BIGINT AS conversions,
           {sql.percent_where("is_conversion")} AS conversion_rate,
           sum(CASE WHEN upsell_amount > 0 THEN 1 ELSE 0 END)::BIGINT AS upsells,
           sum(upsell_amount)::DECIMAL(20,2) AS total_upsell_revenue,
           {sql.divide_half_up("sum(upsell_amount)", "count(upsell_amount)", "DECIMAL(10,2)")}
               AS avg_upsell_amount
    FROM gold_call_analytics"""

SENTIMENT_DISTRIBUTION = f"""
    SELECT sentiment_score, count(*) AS call_count,
           {sql.divide_half_up("100 * count(*)", "sum(count(*)) OVER ()")} AS percentage,
           (row_number() OVER (ORDER BY count(*) DESC, sentiment_score NULLS LAST))::INT AS place
    FROM gold_call_analytics GROUP BY sentiment_score"""

SENTIMENT_CONVERSION_LIFT = f"""
    SELECT sentiment_score, {sql.SALES_AGGREGATES},
           avg((is_conversion IS TRUE)::INT)
               / nullif((SELECT avg((is_conversion IS TRUE)::INT) FROM gold_call_analytics), 0)
               AS lift
    FROM gold_call_analytics GROUP BY sentiment_score"""

PRODUCT_REVENUE = """
    SELECT *, (row_number() OVER (ORDER BY revenue, upsell_product))::INT AS place
    FROM (SELECT coalesce(upsell_product, 'No Upsell') AS upsell_product,
                 coalesce(sum(upsell_amount), 0)::DECIMAL(20,2) AS revenue
          FROM gold_call_analytics GROUP BY 1)"""

TOP_PERFORMERS = f"""
    SELECT agent_name, total_calls, total_conversions, conversion_rate, total_upsell_amount,
           positive_sentiment_pct, (row_number() OVER (ORDER BY {_BEST_FIRST}))::INT AS place
    FROM ({sql.agent_mart()}) WHERE total_calls >= 5 QUALIFY place <= 10"""

WAREHOUSE_STATUS = f"""
    WITH shares AS ({SENTIMENT_DISTRIBUTION})
    SELECT total_files, total_size_mb, total_records, unique_agents, earliest_call, latest_call,
           total_calls, conversion_rate, total_upsell_revenue,
           (SELECT percentage FROM shares WHERE {sql.IS_POSITIVE}) AS positive_pct,
           (SELECT percentage FROM shares WHERE {sql.IS_NEUTRAL}) AS neutral_pct,
           (SELECT percentage FROM shares WHERE {sql.IS_NEGATIVE}) AS negative_pct,
           (SELECT coalesce(string_agg(agent_name, ' | ' ORDER BY place), '')
            FROM ({TOP_PERFORMERS}) WHERE place <= 5) AS top_agents
    FROM ({SOURCE_INVENTORY})
    POSITIONAL JOIN ({SILVER_STATS})
    POSITIONAL JOIN ({CONVERSION_METRICS})"""

LOWER_PERFORMERS = f"""
    SELECT agent_name, total_upsell_amount,
           (row_number() OVER (ORDER BY total_upsell_amount NULLS LAST, agent_name))::INT AS place
    FROM ({sql.agent_mart()}) QUALIFY place <= 3"""

REVENUE_LEADERBOARD = f"""
    SELECT agent_name, total_upsell_amount,
           row_number() OVER (ORDER BY total_upsell_amount DESC NULLS LAST, agent_name) AS place
    FROM ({sql.agent_mart()})"""

PERFORMANCE_MATRIX = f"""
    SELECT agent_name, conversion_rate, total_upsell_amount, total_calls, positive_sentiment_pct
    FROM ({sql.agent_mart()})"""

AGENT_SENTIMENT_BREAKDOWN = f"""
    SELECT agent_name, positive_sentiment_pct, negative_sentiment_pct,
           row_number() OVER (ORDER BY positive_sentiment_pct, agent_name) AS place
    FROM ({sql.agent_mart()})"""

AGENT_MONTH_ROLLUP = f"""
    SELECT CASE WHEN agent_name IS NULL AND month_start IS NULL THEN 'all'
                WHEN agent_name IS NULL THEN 'month'
                WHEN month_start IS NULL THEN 'agent' ELSE 'agent_month' END AS grain,
           agent_name, month_start, {sql.SALES_AGGREGATES}
    FROM (SELECT *, date_trunc('month', call_timestamp)::DATE AS month_start
          FROM gold_call_analytics)
    GROUP BY CUBE (agent_name, month_start) HAVING count(*) > 0"""

AGENT_ROLLING_WEEK = f"""
    SELECT agent_name, metric_date, {sql.SALES_AGGREGATES}
    FROM (SELECT DISTINCT agent_name, call_timestamp::DATE AS metric_date FROM gold_call_analytics)
    JOIN gold_call_analytics USING (agent_name)
    WHERE call_timestamp::DATE BETWEEN metric_date - 6 AND metric_date
    GROUP BY agent_name, metric_date"""

AGENT_WEEKLY_RANK_MOVES = f"""
    WITH ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY {_BEST_FIRST}))::INT AS place
        FROM (SELECT date_trunc('week', call_timestamp)::DATE AS week_start, agent_name, {sql.SALES_AGGREGATES}
              FROM gold_call_analytics GROUP BY 1, 2 HAVING count(*) >= 5))
    SELECT this.*, earlier.place - this.place AS places_gained
    FROM ranked AS this LEFT JOIN ranked AS earlier
        ON earlier.agent_name = this.agent_name AND earlier.week_start = this.week_start - 7"""

AGENT_TOP_PRODUCTS = f"""
    SELECT *, {sql.divide_half_up("100 * revenue", "sum(revenue) OVER (PARTITION BY agent_name)")}
               AS revenue_pct,
           (row_number() OVER (PARTITION BY agent_name ORDER BY revenue DESC, upsell_product))::INT
               AS place
    FROM (SELECT agent_name, upsell_product, count(*) AS upsells,
                 sum(upsell_amount)::DECIMAL(20,2) AS revenue
          FROM gold_call_analytics WHERE upsell_product IS NOT NULL AND upsell_amount > 0
          GROUP BY 1, 2)
    QUALIFY place <= 3"""

# DuckDB's edit distance counts bytes, so match names by deleting one code point at a time instead.
AGENT_ALIAS_GROUPS = """
    WITH RECURSIVE names AS (
        SELECT agent_name AS name, count(*) AS calls FROM silver_call_records
        WHERE agent_name NOT IN ('', 'Unknown Agent') GROUP BY 1),
    shortened AS (
        SELECT name, i, left(name, i - 1) || substr(name, i + 1) AS rest
        FROM (SELECT name, unnest(range(1, length(name) + 1)) AS i FROM names)),
    links(a, b) AS (
        SELECT x.name, y.name FROM shortened AS x JOIN shortened AS y USING (i, rest)
        UNION SELECT x.name, y.name FROM shortened AS x JOIN names AS y ON x.rest = y.name
        UNION SELECT y.name, x.name FROM shortened AS x JOIN names AS y ON x.rest = y.name),
    reached(agent_name, name) AS (
        SELECT name, name FROM names
        UNION SELECT agent_name, b FROM reached JOIN links ON name = a)
    SELECT agent_name, first(name ORDER BY calls DESC, name) AS canonical_name,
           max(calls) FILTER (WHERE name = agent_name) AS calls,
           sum(calls)::BIGINT AS group_calls, count(*) AS group_names
    FROM reached JOIN names USING (name) GROUP BY agent_name"""

_RENAMED_FACT = f"""(
    SELECT * REPLACE (coalesce(canonical_name, agent_name) AS agent_name), agent_name AS spelling
    FROM gold_call_analytics LEFT JOIN ({AGENT_ALIAS_GROUPS}) USING (agent_name))"""

AGENT_PERFORMANCE_MERGED = f"""
    SELECT * FROM ({sql.agent_mart(_RENAMED_FACT)})
    JOIN (SELECT agent_name, count(DISTINCT spelling) AS spellings FROM {_RENAMED_FACT} GROUP BY 1)
        USING (agent_name)"""

AGENT_TRANSCRIPTS = """
    SELECT call_id, call_timestamp, transcript_text,
           row_number() OVER (ORDER BY call_timestamp, call_id) AS place
    FROM silver_call_records WHERE agent_name = 'Overflow Desk'"""

COACHING_TRANSCRIPTS = f"""
    SELECT call_id, agent_name, call_timestamp, transcript_text,
           row_number() OVER (ORDER BY call_timestamp, call_id) AS place
    FROM silver_call_records
    WHERE agent_name = (SELECT agent_name FROM ({LOWER_PERFORMERS}) WHERE place = 1)"""

DAILY_TREND = f"""
    SELECT metric_date, conversion_rate::DOUBLE AS conversion_rate,
           total_upsell_amount::DOUBLE AS total_upsell_amount,
           (row_number() OVER (ORDER BY metric_date))::INT AS place
    FROM ({sql.daily_mart()})"""

DAILY_SENTIMENT_TREND = f"""
    SELECT metric_date, positive_calls, neutral_calls, negative_calls,
           (row_number() OVER (ORDER BY metric_date))::INT AS place
    FROM ({sql.daily_mart()})"""

WEEKDAY_HOUR_PROFILE = f"""
    SELECT (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day,
           count(call_id) AS total_calls, {sql.count_where("is_conversion")} AS total_conversions,
           {sql.divide_half_up("100 * total_conversions", "total_calls")} AS conversion_rate,
           coalesce(sum(call_duration_seconds), 0)::BIGINT AS total_seconds
    FROM range(168) AS week(slot) LEFT JOIN gold_call_analytics
        ON slot = (isodow(call_timestamp) - 1) * 24 + hour(call_timestamp)
    GROUP BY slot"""

DAILY_VOLUME_ANOMALIES = """
    WITH volumes AS (
        SELECT metric_date, count(call_id) AS total_calls
        FROM (SELECT unnest(generate_series(min(call_timestamp)::DATE, max(call_timestamp)::DATE,
                                            INTERVAL 1 DAY))::DATE AS metric_date
              FROM gold_call_analytics)
        LEFT JOIN gold_call_analytics ON metric_date = call_timestamp::DATE GROUP BY 1)
    SELECT *, CASE WHEN total_calls > 2 * usual_calls THEN 'high'
                   WHEN 2 * total_calls < usual_calls THEN 'low'
                   WHEN usual_calls IS NOT NULL THEN 'normal' END AS verdict
    FROM (SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(earlier.total_calls) END
                     FROM volumes AS earlier
                     WHERE this.metric_date - earlier.metric_date IN (7, 14, 21, 28)) AS usual_calls
          FROM volumes AS this)"""

PEAK_CONCURRENT_CALLS = """
    WITH calls AS (
        SELECT call_timestamp AS starts, call_timestamp + to_seconds(call_duration_seconds) AS ends
        FROM gold_call_analytics WHERE call_duration_seconds > 0),
    instants AS (
        SELECT starts AS instant FROM calls
        UNION SELECT unnest(generate_series(starts::DATE, ends::DATE, INTERVAL 1 DAY)) FROM calls)
    SELECT instant::DATE AS metric_date, count(*) AS peak_calls, instant AS peak_at
    FROM instants JOIN calls ON starts <= instant AND instant < ends GROUP BY instant
    QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY peak_calls DESC, instant) = 1"""

_FENCED_CALLS = f"""
    SELECT *, CASE WHEN seconds < q1 - 1.5 * (q3 - q1) THEN 'short'
                   WHEN seconds > q3 + 1.5 * (q3 - q1) THEN 'long' END AS side
    FROM (SELECT *, {_OUTCOME} AS conversion_label, call_duration_seconds::DOUBLE AS seconds,
                 quantile_cont(call_duration_seconds, 0.25) OVER outcome AS q1,
                 quantile_cont(call_duration_seconds, 0.75) OVER outcome AS q3
          FROM gold_call_analytics
          WHERE call_duration_seconds IS NOT NULL AND is_conversion IS NOT NULL
          WINDOW outcome AS (PARTITION BY is_conversion))"""

DURATION_BOXPLOT = f"""
    SELECT conversion_label, count(*) AS calls, q1, median(seconds) AS median, q3,
           least(min(seconds) FILTER (WHERE side IS DISTINCT FROM 'short'), q1) AS whisker_low,
           greatest(max(seconds) FILTER (WHERE side IS DISTINCT FROM 'long'), q3) AS whisker_high,
           count(side) AS outliers
    FROM ({_FENCED_CALLS}) GROUP BY conversion_label, q1, q3"""

DURATION_OUTLIER_CALLS = f"""
    SELECT call_id, agent_name, conversion_label, call_duration_seconds, side
    FROM ({_FENCED_CALLS}) WHERE side IS NOT NULL"""

DURATION_VS_UPSELL = f"""
    SELECT call_id, call_duration_seconds::DOUBLE AS call_duration_seconds,
           upsell_amount::DOUBLE AS upsell_amount, {_OUTCOME} AS conversion_label
    FROM gold_call_analytics WHERE call_duration_seconds IS NOT NULL"""
