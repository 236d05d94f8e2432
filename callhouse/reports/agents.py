"""Agent performance reports.

The agent count grows with call volume, so no ranking moves all agents into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callhouse.functions.arithmetic import percent
from callhouse.functions.clock import (
    to_calendar_date,
    truncate_to_month,
    truncate_to_week,
)
from callhouse.operators.marts import (
    SALES_MEASURES,
    ADDITIVE_SALES_MEASURES,
    rollup_aggregates,
    metric_date,
    aggregate_sales,
    with_sales_measures,
)
from callhouse.operators.ordering import rank_top_n, rank_distributed

# Below this many calls, an agent's conversion rate is too noisy to rank.
MIN_CALLS = 5

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def top_performers(
    agent_mart: DataFrame, count: int = 10, min_calls: int = MIN_CALLS
) -> DataFrame:
    """Return the top `count` agents by conversion rate, breaking ties by upsell revenue."""
    eligible = agent_mart.filter(F.col("total_calls") >= min_calls)
    metrics = eligible.select("agent_name", *SALES_MEASURES, "positive_sentiment_pct")
    return rank_top_n(metrics, _agent_ranking_order(), count)


def lower_performers(agent_mart: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` agents with the lowest upsell revenue."""
    order = [F.asc_nulls_last("total_upsell_amount"), F.asc("agent_name")]
    return rank_top_n(
        agent_mart.select("agent_name", "total_upsell_amount"), order, count
    )


def revenue_leaderboard(agent_mart: DataFrame) -> DataFrame:
    """Rank all agents by upsell revenue, highest first."""
    order = [F.desc_nulls_last("total_upsell_amount"), F.asc("agent_name")]
    return rank_distributed(
        agent_mart.select("agent_name", "total_upsell_amount"), order
    )


def sentiment_breakdown(agent_mart: DataFrame) -> DataFrame:
    """Return each agent's positive and negative call percentages, ranked least positive first."""
    shares = agent_mart.select(
        "agent_name", "positive_sentiment_pct", "negative_sentiment_pct"
    )
    return rank_distributed(
        shares, [F.asc("positive_sentiment_pct"), F.asc("agent_name")]
    )


def performance_matrix(agent_mart: DataFrame) -> DataFrame:
    """Select the per-agent metrics for the conversion rate vs. revenue chart."""
    return agent_mart.select(
        "agent_name",
        "conversion_rate",
        "total_upsell_amount",
        "total_calls",
        "positive_sentiment_pct",
    )


def month_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate sales by agent and month, with subtotals.

    Calls are pre-aggregated, so the cube expands only the monthly rows.
    """
    monthly = aggregate_sales(
        fact,
        "agent_name",
        truncate_to_month(F.col("call_timestamp")).alias("month_start"),
    )
    grains = F.lit(["agent_month", "agent", "month", "all"])
    cubed = monthly.cube("agent_name", "month_start").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        *rollup_aggregates(*ADDITIVE_SALES_MEASURES)
    )
    return with_sales_measures(cubed).select(
        "grain", "agent_name", "month_start", *SALES_MEASURES
    )


def rolling_sales(fact: DataFrame, days: int = 7) -> DataFrame:
    """Compute sales over the trailing `days` calendar days for each agent and day worked.

    The window runs over daily aggregates, so high-volume agents don't cause partition skew.
    """
    trailing_window = (
        Window.partitionBy("agent_name")
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    rolling_totals = aggregate_sales(fact, "agent_name", metric_date()).withColumns(
        {name: F.sum(name).over(trailing_window) for name in ADDITIVE_SALES_MEASURES}
    )
    return with_sales_measures(rolling_totals).select(
        "agent_name", "metric_date", *SALES_MEASURES
    )


def weekly_rank_moves(fact: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """Rank agents weekly in `top_performers` order, with the week-over-week rank change."""
    week = F.col("week_start")
    rank = F.col("place").cast("int")
    weekly = (
        aggregate_sales(
            fact,
            truncate_to_week(F.col("call_timestamp")).alias("week_start"),
            "agent_name",
        )
        .filter(F.col("total_calls") >= min_calls)
        .select(week, "agent_name", *SALES_MEASURES)
    )
    agent_window = Window.partitionBy("agent_name").orderBy(week)
    ranked_previous_week = F.lag(week).over(agent_window) == F.date_sub(week, 7)
    rank_gain = F.when(ranked_previous_week, F.lag(rank).over(agent_window) - rank)
    ranked = rank_distributed(weekly, _agent_ranking_order(), within=["week_start"])
    return ranked.withColumns({"place": rank, "places_gained": rank_gain})


def top_products(fact: DataFrame, count: int = 3) -> DataFrame:
    """Return each agent's top `count` products by upsell revenue, with their revenue share."""
    upsells = fact.filter(
        F.col("upsell_product").isNotNull() & (F.col("upsell_amount") > 0)
    )
    by_product = upsells.groupBy("agent_name", "upsell_product").agg(
        F.count("*").alias("upsells"), F.sum("upsell_amount").alias("revenue")
    )
    # Partitions stay small: one row per product, and the upsell patterns match only a few dozen.
    agent_window = Window.partitionBy("agent_name")
    return by_product.withColumns(
        {
            "revenue_pct": percent(
                F.col("revenue"), F.sum("revenue").over(agent_window)
            ),
            "place": F.row_number().over(
                agent_window.orderBy(F.desc("revenue"), "upsell_product")
            ),
        }
    ).filter(F.col("place") <= count)


def active_agents(calls: DataFrame) -> DataFrame:
    """Estimate the number of distinct agents per day, per month and overall.

    HLL sketches are built once at daily grain, then merged for the monthly and overall counts.
    """
    day = F.col("day")
    # Hash the name first, because the HLL sketch ignores empty strings.
    daily = calls.groupBy(to_calendar_date(F.col("call_timestamp")).alias("day")).agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg(F.xxhash64("agent_name"), HLL_LG_CONFIG_K).alias("agents"),
    )
    grain = F.when(day.isNotNull(), "day").when(F.col("month").isNotNull(), "month")
    return (
        daily.withColumn("month", truncate_to_month(day))
        .rollup("month", "day")
        .agg(
            F.sum("calls").alias("total_calls"),
            F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("active_agents"),
        )
        .select(
            grain.otherwise("all").alias("grain"),
            F.coalesce("day", "month").alias("period_start"),
            "total_calls",
            "active_agents",
        )
    )


def _agent_ranking_order() -> list[Column]:
    return [
        F.desc("conversion_rate"),
        F.desc_nulls_first("total_upsell_amount"),
        F.asc("agent_name"),
    ]
