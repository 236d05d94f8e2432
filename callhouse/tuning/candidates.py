"""Find trigrams that are candidates for new rules."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.functions.words import phrase_of, tokenize, trigrams
from callhouse.operators.ordering import rank_top_n
from callhouse.operators.scoring import with_conversion, with_customer_speech
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.tuning.reviews import get_latest_labels

# A frequent-items sketch with m counters overcounts by at most 3.5 / m of the total phrase count.
# This many counters per reportable phrase keep the error under 18% of the reporting threshold.
COUNTERS_PER_PHRASE = 20
# Sketches from adjacent partitions are first merged in groups of this size, so that no single task
# has to merge them all.
SKETCHES_PER_MERGE = 512


def missed_conversion_phrases(
    calls: DataFrame, reviews: DataFrame, rules: Rules = STANDARD_RULES, count: int = 50
) -> DataFrame:
    """Return the phrases that best identify conversions among reviewed calls that no rule flags."""
    labels = get_latest_labels(reviews, sale=F.col("converted"))
    reviewed_calls = calls.select("call_id", "transcript_text").join(labels, "call_id")
    distinct_phrases = F.array_distinct(
        F.transform(trigrams(F.col("words")), phrase_of)
    )
    is_sale = F.col("sale")
    missed_count = F.col("missed_calls")
    other_count = F.col("other_calls")
    phrase_counts = (
        with_conversion(reviewed_calls, rules)
        .filter(~F.col("is_conversion"))
        .withColumn("words", tokenize(F.col("scored_text")))
        .select(is_sale, F.explode(distinct_phrases).alias("phrase"))
        .groupBy("phrase")
        .agg(
            F.count_if(is_sale).alias("missed_calls"),
            F.count_if(~is_sale).alias("other_calls"),
        )
        .filter(missed_count > 0)
    )
    return rank_top_n(
        phrase_counts, [(missed_count - other_count).desc(), F.asc("phrase")], count
    )


def frequent_customer_phrases(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return phrases making up at least `min_share` of customer trigrams, with approximate counts.

    Each task builds a fixed-size sketch, so the long tail of rare phrases is never shuffled.
    Counts are never underestimated: no frequent phrase is missed, but a few just below the
    threshold may be included.
    """
    max_frequent_phrases = ceil(1 / min_share)
    num_counters = F.lit(max_frequent_phrases * COUNTERS_PER_PHRASE)
    customer_trigrams = (
        with_customer_speech(calls)
        .select(F.explode("customer_turns").alias("turn"))
        .select(tokenize(F.col("turn")).alias("words"))
        .select(F.explode(trigrams(F.col("words"))).alias("trigram"))
        .withColumn("neighbours", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", phrase_of(F.col("trigram")), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_phrases = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * max_frequent_phrases)
    )
    return (
        customer_trigrams.groupBy("neighbours")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant: a global aggregation fails in any task that has no sketch to merge.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("total", F.inline(top_phrases))
        .filter(F.col("count") >= F.col("total") * Decimal(str(min_share)))
        .select(F.col("item").alias("phrase"), F.col("count").alias("occurrences"))
    )
