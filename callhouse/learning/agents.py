"""Agent models: adjusted conversion rates and performance segmentation."""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.learning.clusters import fit_kmeans
from callhouse.operators.marts import metric_date, additive_aggregates
from callhouse.operators.ordering import rank_single_partition
from callhouse.reports.agents import MIN_CALLS
from callhouse.storage.scratch import checkpointed

SEGMENT_FEATURES = (
    "conversion_rate",
    "avg_upsell_per_call",
    "positive_sentiment_pct",
    "negative_sentiment_pct",
)


def compute_adjusted_conversion(fact_df: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Compute each agent's conversion rate, adjusted for day effects and small sample sizes.

    Fits a ridge regression of conversion with one effect per agent and one per day. Given the day
    effects, an agent's effect depends only on that agent's own days, so only the day effects (one
    value per date) are solved for, using conjugate gradients. Each iteration scans one row per
    agent; neither the agent rows nor a day-by-day matrix is ever collected to the driver.
    """
    count_cols = ("total_calls", "total_conversions")
    fact_df = fact_df.select("*", metric_date())
    # One row per date, so this is small enough to collect and broadcast.
    daily_df = checkpointed(
        rank_single_partition(
            fact_df.groupBy("metric_date").agg(*additive_aggregates(*count_cols)),
            [F.asc("metric_date")],
        )
    )
    daily_totals = sorted(daily_df.collect(), key=lambda day: day.place)
    daily_calls = np.array([day.total_calls for day in daily_totals], dtype=float)
    daily_conversions = np.array(
        [day.total_conversions for day in daily_totals], dtype=float
    )
    global_rate = daily_conversions.sum() / max(daily_calls.sum(), 1)

    agents_df = checkpointed(
        fact_df.join(
            F.broadcast(daily_df.select("metric_date", "place")), "metric_date"
        )
        .groupBy("agent_name", "place")
        .agg(*additive_aggregates(*count_cols))
        .groupBy("agent_name")
        .agg(
            F.sum("total_calls").alias("calls"),
            F.sum("total_conversions").alias("sales"),
            F.collect_list(F.struct("place", "total_calls")).alias("days"),
        )
    )

    def apply_shrinkage(total: Column) -> Column:
        return total / (F.col("calls") + penalty)

    def sum_day_effects_per_agent(day_effects: np.ndarray) -> Column:
        effects = F.from_json(F.lit(json.dumps(day_effects.tolist())), "array<double>")
        return F.aggregate(
            "days",
            F.lit(0.0),
            lambda acc, day: acc + day.total_calls * effects[day.place - 1],
        )

    def sum_agent_effects_per_day(agent_effect: Column) -> np.ndarray:
        agent_days_df = agents_df.withColumn("effect", agent_effect).select(
            "effect", F.inline("days")
        )
        daily_sums = (
            agent_days_df.groupBy("place")
            .agg(F.expr("sum(total_calls * effect)"))
            .collect()
        )
        return np.array([total for _, total in sorted(daily_sums)])

    excess_conversions = F.col("sales") - float(global_rate) * F.col("calls")
    diagonal = daily_calls + penalty
    day_effects = _solve_conjugate_gradient(
        lambda x: diagonal * x
        - sum_agent_effects_per_day(apply_shrinkage(sum_day_effects_per_agent(x))),
        target=daily_conversions
        - global_rate * daily_calls
        - sum_agent_effects_per_day(apply_shrinkage(excess_conversions)),
        diagonal=diagonal,
    )
    return agents_df.select(
        "agent_name",
        F.col("calls").alias("total_calls"),
        (F.col("sales") / F.col("calls")).alias("raw_rate"),
        (
            float(global_rate)
            + apply_shrinkage(
                excess_conversions - sum_day_effects_per_agent(day_effects)
            )
        ).alias("adjusted_rate"),
    )


def segment_agents(
    agent_mart_df: DataFrame, count: int = 4, min_calls: int = MIN_CALLS
) -> DataFrame:
    """Segment agents by running k-means on their standardised `SEGMENT_FEATURES`.

    Segments are numbered in ascending order of mean conversion rate. `distance` is the agent's
    Euclidean distance from the segment centroid, so larger values indicate less typical agents.
    """
    feature_cols = [
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
        for c in SEGMENT_FEATURES
    ]
    # Initial centroids are sampled by row position, so positions must not depend on input order.
    agents_df = checkpointed(
        agent_mart_df.filter(F.col("total_calls") >= min_calls)
        .select("agent_name", "total_calls", *feature_cols)
        .repartition("agent_name")
        .sortWithinPartitions("agent_name")
    )
    scaled_cols = _standardise_features(agents_df, SEGMENT_FEATURES)
    features_df = agents_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    clustered_df = fit_kmeans(features_df, count, iterations=60, starts=3).assign(
        features_df
    )
    centroids = (
        clustered_df.groupBy("cluster")
        .agg(F.array(*map(F.avg, scaled_cols)).alias("mean"))
        .collect()
    )

    segment = F.lit(None).cast("int")
    distance = F.lit(None).cast("double")
    for segment_id, (cluster_id, centroid) in enumerate(
        sorted(centroids, key=lambda row: row.mean), start=1
    ):
        in_cluster = F.col("cluster") == cluster_id
        segment = F.when(in_cluster, segment_id).otherwise(segment)
        distance = F.when(
            in_cluster, _euclidean_distance(scaled_cols, centroid)
        ).otherwise(distance)
    return clustered_df.select(
        "agent_name",
        "total_calls",
        segment.alias("segment"),
        distance.alias("distance"),
    )


def _standardise_features(df: DataFrame, feature_names: Sequence[str]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in feature_names
    ]
    return [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            feature_names, df.agg(*stats).first(), strict=True
        )
    ]


def _euclidean_distance(point: list[Column], centroid: list[float]) -> Column:
    return F.sqrt(sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True)))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float = 1e-11,
) -> np.ndarray:
    """Solve matvec(x) = target for a positive definite system, preconditioned by `diagonal`."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * tolerance**2:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
