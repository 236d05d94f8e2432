"""Evaluate the rules against human review labels and sample calls for further review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callhouse.functions.arithmetic import percent
from callhouse.operators.scoring import with_conversion, with_sentiment
from callhouse.rules import STANDARD_RULES, Rules


def get_latest_labels(reviews: DataFrame, **labels: Column) -> DataFrame:
    """Return the latest non-null value of each label per call, dropping calls with no labels."""
    recency = F.struct("reviewed_at", "review_id")
    latest_labels = (
        F.max_by(label, F.when(label.isNotNull(), recency)).alias(name)
        for name, label in labels.items()
    )
    return (
        reviews.groupBy("call_id")
        .agg(*latest_labels)
        .dropna(how="all", subset=list(labels))
    )


def rule_accuracy(
    calls: DataFrame, reviews: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute confusion matrices for conversion and sentiment, scoring only reviewed calls."""
    labels_df = get_latest_labels(
        reviews, sale=F.col("converted"), mood=F.col("sentiment_label")
    )
    reviewed_df = calls.select("call_id", "transcript_text").join(labels_df, "call_id")
    predictions_df = with_sentiment(
        with_conversion(reviewed_df, rules), rules
    ).selectExpr(
        """stack(2, 'conversion', string(sale), string(is_conversion),
                    'sentiment', mood, sentiment_score) AS (measure, actual, predicted)"""
    )
    call_count = F.col("calls")
    actual_class_total = F.sum(call_count).over(Window.partitionBy("measure", "actual"))
    return (
        predictions_df.dropna(subset="actual")
        .groupBy("measure", "actual", "predicted")
        .agg(F.count("*").alias("calls"))
        .withColumn("share_of_actual", percent(call_count, actual_class_total))
    )


def review_sample(
    fact: DataFrame, reviews: DataFrame, per_stratum: int = 3
) -> DataFrame:
    """Sample unreviewed calls, stratified by agent and sentiment, with sampling weights.

    Calls with the lowest SHA-256 of their ID are selected, so an auditor can reproduce the sample.
    Stratum sizes are computed separately from the ranking: a window with only a rank limit lets
    each task keep just its top calls per stratum before the shuffle.
    """
    stratum = F.struct("agent_name", "sentiment_score").alias("stratum")
    unreviewed_df = fact.join(
        reviews.select("call_id").distinct(), "call_id", "left_anti"
    ).select("call_id", stratum)
    hash_window = Window.partitionBy("stratum").orderBy(F.sha2("call_id", 256))
    sampled_df = unreviewed_df.withColumn(
        "draw", F.row_number().over(hash_window)
    ).filter(F.col("draw") <= per_stratum)
    stratum_sizes_df = unreviewed_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_calls")
    )
    size = F.col("stratum_calls")
    return sampled_df.join(stratum_sizes_df, "stratum").select(
        "call_id",
        "stratum.*",
        size,
        (size / F.least(size, F.lit(per_stratum))).alias("weight"),
    )
