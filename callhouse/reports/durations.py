"""Call duration reports by conversion outcome."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.operators import quantiles

DURATION = "call_duration_seconds"

# IQR multiplier for the outlier fences below Q1 and above Q3.
FENCE_DISTANCE = 1.5

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def duration_vs_upsell(fact: DataFrame) -> DataFrame:
    """Return duration vs. upsell scatter plot points. A missing amount column defaults to 0."""
    amount = F.col("upsell_amount") if "upsell_amount" in fact.columns else F.lit(0)
    return fact.dropna(subset=DURATION).select(
        "call_id",
        F.col(DURATION).cast("double"),
        amount.cast("double").alias("upsell_amount"),
        _conversion_label(),
    )


def boxplot(fact: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for converted and unconverted calls."""
    duration = F.col(DURATION)
    frequency = F.col("frequency")
    histogram = quantiles.histogram(
        _calls_with_duration(fact), ["conversion_label"], DURATION
    )
    quartiles = {
        name: quantiles.interpolated_quantile(DURATION, quantile, ["conversion_label"])
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    }
    inlier_duration = F.when(_outlier_side().isNull(), duration)
    return (
        histogram.withColumns(quartiles)
        .groupBy("conversion_label", F.col("population").alias("calls"), *quartiles)
        .agg(
            F.least(F.min(inlier_duration), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_duration), "q3").alias("whisker_high"),
            F.sum(F.when(inlier_duration.isNull(), frequency).otherwise(0)).alias(
                "outliers"
            ),
        )
    )


def outlier_calls(fact: DataFrame) -> DataFrame:
    """Return calls outside the `boxplot` fences, labelled `short` or `long`."""
    quartiles = F.broadcast(boxplot(fact).select("conversion_label", "q1", "q3"))
    return (
        _calls_with_duration(fact)
        .join(quartiles, "conversion_label")
        .select(
            "call_id",
            "agent_name",
            "conversion_label",
            DURATION,
            _outlier_side().alias("side"),
        )
        .dropna(subset="side")
    )


def approx_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate duration percentiles per outcome using mergeable quantile sketches."""
    estimates = F.percentile_approx(
        DURATION, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        _calls_with_duration(fact)
        .groupBy("conversion_label")
        .agg(F.count("*").alias("calls"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("quantile_pct", "duration_seconds"))
        .select("conversion_label", "quantile_pct", "calls", "duration_seconds")
    )


def _conversion_label() -> Column:
    converted = F.col("is_conversion")
    label = F.when(converted, "Conversion").when(~converted, "No Conversion")
    return label.alias("conversion_label")


def _calls_with_duration(fact: DataFrame) -> DataFrame:
    has_required_values = (
        F.col(DURATION).isNotNull() & F.col("is_conversion").isNotNull()
    )
    return fact.filter(has_required_values).select("*", _conversion_label())


def _outlier_side() -> Column:
    """Label durations outside the IQR fences as `short` or `long`; null otherwise."""
    duration = F.col(DURATION)
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = FENCE_DISTANCE * (q3 - q1)
    return F.when(duration < q1 - margin, "short").when(duration > q3 + margin, "long")
