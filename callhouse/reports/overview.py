"""Summary metrics for the whole call centre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.arithmetic import percent, safe_divide
from callhouse.functions.sentiment import LABELS
from callhouse.operators.frames import cross_join_all
from callhouse.operators.marts import (
    AGENT_MART_SPEC,
    SALES_MEASURES,
    ADDITIVE_SALES_MEASURES,
    rollup_aggregates,
    aggregate_sales,
    percent_of_calls,
    additive_aggregates,
    with_sales_measures,
)
from callhouse.operators.ordering import rank_distributed, rank_single_partition
from callhouse.reports.agents import top_performers
from callhouse.sources.call_files import PREFIX, inventory
from callhouse.storage.scratch import checkpointed

NO_UPSELL = "No Upsell"


def kpi_cards(mart: DataFrame) -> DataFrame:
    """Aggregate a mart into call, conversion and revenue KPIs, as numbers and display text."""
    totals = mart.agg(
        _sum_or_zero("total_calls").alias("total_calls"),
        _sum_or_zero("total_conversions").alias("total_conversions"),
        _sum_or_zero("total_upsell_amount")
        .cast(schemas.TOTAL)
        .alias("total_upsell_revenue"),
    )
    calls = F.col("total_calls")
    conversions = F.col("total_conversions")
    rate = F.bround(safe_divide(conversions * 100, calls), 2).cast("string")
    return totals.withColumns(
        {
            "conversion_share": F.try_divide(conversions, calls),
            "revenue_text": F.concat(
                F.lit("$"), F.format_number("total_upsell_revenue", 2)
            ),
            "rate_text": F.coalesce(F.concat(rate, F.lit("%")), F.lit("N/A")),
            "calls_text": F.format_number(calls, 0),
        }
    )


def conversion_metrics(fact: DataFrame) -> DataFrame:
    """Compute conversion and upsell metrics. All but `total_calls` are null for empty input."""
    conversions = F.sum(F.when(F.col("is_conversion"), 1).otherwise(0))
    return fact.agg(
        F.count("*").alias("total_calls"),
        conversions.alias("conversions"),
        percent(conversions, F.count("*")).alias("conversion_rate"),
        F.sum(F.when(F.col("upsell_amount") > 0, 1).otherwise(0)).alias("upsells"),
        F.sum("upsell_amount").alias("total_upsell_revenue"),
        F.round(_exact_mean("upsell_amount"), 2)
        .cast(schemas.AMOUNT)
        .alias("avg_upsell_amount"),
    )


def sentiment_distribution(fact: DataFrame) -> DataFrame:
    """Return the count and share of each sentiment label, including null, most frequent first."""
    count = F.col("call_count")
    shares = (
        fact.groupBy("sentiment_score")
        .agg(F.count("*").alias("call_count"))
        .withColumn("percentage", percent(count, _sum_over_labels(count)))
    )
    return rank_single_partition(
        shares, [count.desc(), F.asc_nulls_last("sentiment_score")]
    )


def sentiment_lift(fact: DataFrame) -> DataFrame:
    """Aggregate sales by sentiment; `lift` is the label's conversion rate / the overall rate."""
    calls = F.col("total_calls")
    conversions = F.col("total_conversions")
    overall_rate = _sum_over_labels(conversions) / _sum_over_labels(calls)
    lift = F.try_divide(conversions / calls, overall_rate)
    return aggregate_sales(fact, "sentiment_score").select(
        "sentiment_score", *SALES_MEASURES, lift.alias("lift")
    )


def product_revenue(fact: DataFrame) -> DataFrame:
    """Return upsell revenue per product, ranked in ascending order."""
    product = F.coalesce("upsell_product", F.lit(NO_UPSELL)).alias("upsell_product")
    revenue = _sum_or_zero("upsell_amount").cast(schemas.TOTAL).alias("revenue")
    ranked = rank_distributed(
        fact.groupBy(product).agg(revenue), [F.asc("revenue"), F.asc("upsell_product")]
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def silver_stats(calls: DataFrame) -> DataFrame:
    """Return silver's call and agent counts, time range, mean transcript length and duration."""

    def rounded_mean(column: str) -> Column:
        rounded = F.coalesce(F.bround(_exact_mean(column), 2), F.lit(0))
        return rounded.cast("decimal(12,2)").alias(f"avg_{column}")

    return calls.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("agent_name").alias("unique_agents"),
        F.min("call_timestamp").alias("earliest_call"),
        F.max("call_timestamp").alias("latest_call"),
        rounded_mean("transcript_length"),
        rounded_mean("call_duration_seconds"),
    )


def status(
    files: DataFrame, calls: DataFrame, fact: DataFrame, prefix: str = PREFIX
) -> DataFrame:
    """Summarise all three layers in one row: files, calls, sales, sentiment and top five agents."""
    sentiment_cols = [f"{label}_calls" for label in LABELS]
    # Scan the fact table once: the totals and the ranking both derive from per-agent aggregates.
    by_agent = checkpointed(
        fact.groupBy("agent_name").agg(
            *additive_aggregates(*ADDITIVE_SALES_MEASURES, *sentiment_cols)
        )
    )
    totals = with_sales_measures(
        by_agent.agg(*rollup_aggregates(*ADDITIVE_SALES_MEASURES, *sentiment_cols))
    ).select(
        F.coalesce("total_calls", F.lit(0)).alias("total_calls"),
        "conversion_rate",
        F.col("total_upsell_amount").alias("total_upsell_revenue"),
        *(
            F.when(F.col(column) > 0, percent_of_calls(column)).alias(f"{label}_pct")
            for label, column in zip(LABELS, sentiment_cols)
        ),
    )
    ranked_names = F.sort_array(F.collect_list(F.struct("place", "agent_name")))[
        "agent_name"
    ]
    top_five = top_performers(AGENT_MART_SPEC.with_measures(by_agent), count=5)
    return cross_join_all(
        inventory(files, prefix),
        silver_stats(calls).drop("avg_transcript_length", "avg_call_duration_seconds"),
        totals,
        top_five.agg(F.array_join(ranked_names, " | ").alias("top_agents")),
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _exact_mean(column: str) -> Column:
    return safe_divide(F.sum(column), F.count(column))


def _sum_over_labels(count: Column) -> Column:
    """Sum over an unpartitioned window. Expects one row per sentiment label."""
    return F.sum(count).over(Window.partitionBy())
