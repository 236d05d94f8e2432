"""Preview the impact of a rule change before running an expensive full rescore."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.functions import phrases
from callhouse.operators.frames import with_columns_evaluated_once, cross_join_all
from callhouse.operators.scoring import (
    score_calls,
    with_scored_text,
    with_sentiment_label,
)
from callhouse.rules import STANDARD_RULES, Rules


def changed_outcomes(calls: DataFrame, old_rules: Rules, new_rules: Rules) -> DataFrame:
    """Return the calls whose conversion flag or sentiment label differs between two rule sets."""
    scored_df = calls.select("call_id", "transcript_text")
    for version, rules in (("old", old_rules), ("new", new_rules)):
        is_conversion = phrases.has_match(
            F.col("scored_text"), rules.conversion_patterns
        )
        scored_df = with_columns_evaluated_once(
            with_scored_text(scored_df, rules),
            **{f"{version}_conversion": is_conversion},
        )
        scored_df = with_sentiment_label(scored_df, f"{version}_sentiment", rules).drop(
            "scored_text"
        )
    changed_df = scored_df.filter(
        "old_conversion != new_conversion OR old_sentiment != new_sentiment"
    )
    return changed_df.select(
        "call_id", "old_conversion", "new_conversion", "old_sentiment", "new_sentiment"
    )


def apostrophe_impact(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return calls affected by normalizing curly apostrophes and letting contractions negate.

    Both options only affect apostrophes, so transcripts without any are skipped.
    """
    text = F.col("transcript_text")
    candidates_df = calls.filter(
        text.contains("'") | text.contains("‘") | text.contains("’")
    )
    new_rules = replace(rules, straighten_apostrophes=True, keep_contractions=True)
    return changed_outcomes(candidates_df, rules, new_rules)


def preview_on_sample(
    calls: DataFrame, rules: Rules = STANDARD_RULES, chance: float = 0.1
) -> DataFrame:
    """Estimate the shares of conversion, upsell, positive and negative calls from a sample.

    `chance` is the sampling fraction. Sampling is based on a hash of the call ID, so every run and
    every rule set uses the same sample.
    """
    normalized_hash = F.xxhash64("call_id") / 2.0**64 + 0.5
    measures = {
        "conversion": F.col("is_conversion"),
        "upsell": F.col("upsell_amount") > 0,
        "positive": F.col("sentiment_score") == "positive",
        "negative": F.col("sentiment_score") == "negative",
    }
    shares_df = score_calls(calls.filter(normalized_hash < chance), rules).agg(
        F.count("*").alias("sampled_calls"),
        *(
            F.avg(F.when(condition, 1).otherwise(0)).alias(name)
            for name, condition in measures.items()
        ),
    )
    count_columns = ["total_calls", "sampled_calls"]
    return (
        cross_join_all(calls.agg(F.count("*").alias("total_calls")), shares_df)
        .unpivot(count_columns, list(measures), "measure", "estimated_share")
        .select("measure", *count_columns, "estimated_share")
    )
