"""Reports on sales, agent performance, daily trends and call durations."""

from pyspark.sql import DataFrame, SparkSession

from callhouse.operators.marts import AGENT_MART_SPEC, DAILY_MART_SPEC, aggregate_sales
from callhouse.reports import agents, aliases, days, durations, overview, transcripts
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.warehouse import FACT, SILVER


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the current state of all three layers."""
    dataset = Dataset(spark, data_dir)
    return overview.status(
        dataset.read(CALL_FILES), dataset.read(SILVER), dataset.read(FACT)
    )


def silver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver call and agent counts, time range, mean transcript length and mean duration."""
    return overview.silver_stats(_calls(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as numeric values and formatted strings."""
    return overview.kpi_cards(aggregate_sales(_read_fact(spark, data_dir)))


def conversion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall conversion and upsell metrics."""
    return overview.conversion_metrics(_read_fact(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of calls for each sentiment label."""
    return overview.sentiment_distribution(_read_fact(spark, data_dir))


def sentiment_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rate, conversion lift and revenue by call sentiment."""
    return overview.sentiment_lift(_read_fact(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upsell revenue by product."""
    return overview.product_revenue(_read_fact(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` agents by conversion rate among those with at least five calls."""
    return agents.top_performers(AGENT_MART_SPEC.of(_read_fact(spark, data_dir)), count)


def lower_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three agents with the lowest upsell revenue."""
    return agents.lower_performers(
        AGENT_MART_SPEC.of(_read_fact(spark, data_dir)), count=3
    )


def revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all agents by upsell revenue."""
    return agents.revenue_leaderboard(AGENT_MART_SPEC.of(_read_fact(spark, data_dir)))


def performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's conversion rate, revenue, call volume and positive call percentage."""
    return agents.performance_matrix(AGENT_MART_SPEC.of(_read_fact(spark, data_dir)))


def agent_sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's positive and negative call percentages, ranked by positive percentage."""
    return agents.sentiment_breakdown(AGENT_MART_SPEC.of(_read_fact(spark, data_dir)))


def agent_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, conversions and revenue by agent and month, with subtotals and a grand total."""
    return agents.month_rollup(_read_fact(spark, data_dir))


def agent_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's calls, conversions and revenue over a trailing seven-day window."""
    return agents.rolling_sales(_read_fact(spark, data_dir), days=7)


def agent_weekly_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly agent rankings with week-over-week rank changes."""
    return agents.weekly_rank_moves(_read_fact(spark, data_dir))


def agent_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's top three upsell products by revenue."""
    return agents.top_products(_read_fact(spark, data_dir), count=3)


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active agents per day, per month and overall."""
    return agents.active_agents(_calls(spark, data_dir))


def agent_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled agent names, using the most frequent spelling as the canonical name."""
    return aliases.alias_groups(_calls(spark, data_dir))


def agent_performance_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent mart with misspelled names mapped to their canonical names."""
    return aliases.build_canonical_agent_mart(
        _read_fact(spark, data_dir), agent_alias_groups(spark, data_dir)
    )


def agent_transcripts(
    spark: SparkSession, data_dir: str, agent_name: str = "Overflow Desk"
) -> DataFrame:
    """Return one agent's transcripts, oldest first. Defaults to the shared login."""
    calls_df = Dataset(spark, data_dir).read_as_stored(SILVER)
    return transcripts.agent_transcripts(calls_df, agent_name).drop("agent_name")


def coaching_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcripts of the agent with the lowest upsell revenue, oldest first."""
    agent_mart_df = AGENT_MART_SPEC.of(_read_fact(spark, data_dir))
    return transcripts.coaching_transcripts(_calls(spark, data_dir), agent_mart_df)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion rate and upsell revenue."""
    return days.sales_trend(DAILY_MART_SPEC.of(_read_fact(spark, data_dir)))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of positive, neutral and negative calls."""
    return days.sentiment_trend(DAILY_MART_SPEC.of(_read_fact(spark, data_dir)))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call volume and conversion rate by day of week and hour."""
    return days.weekday_hour_profile(_read_fact(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose call volume is far above or below the baseline for that weekday."""
    return days.volume_anomalies(_read_fact(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls per day."""
    return days.peak_concurrency(_read_fact(spark, data_dir))


def duration_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics of call duration for converted and unconverted calls."""
    return durations.boxplot(_read_fact(spark, data_dir))


def duration_outlier_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier calls whose duration falls outside the box plot whiskers."""
    return durations.outlier_calls(_read_fact(spark, data_dir))


def duration_vs_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, upsell amount and outcome of each call with a non-null duration."""
    return durations.duration_vs_upsell(Dataset(spark, data_dir).read_as_stored(FACT))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of call duration by outcome."""
    return durations.approx_quantiles(_read_fact(spark, data_dir))


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(SILVER)


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(FACT)
