"""Gold layer: score transcripts for conversion, upsell and sentiment.

Each rule family scans a transcript once. No step shuffles, so all support streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions import batches, phrases, sentiment, turns
from callhouse.operators.frames import with_columns_evaluated_once
from callhouse.rules import STANDARD_RULES, Rules

# Conversion confidence for a match at the start of a call, and the maximum bonus for a later one.
BASE_CONFIDENCE = 0.7
LATE_AGREEMENT_BONUS = 0.3


def with_scored_text(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add `scored_text`, the normalized transcript that the rules are matched against.

    The steps below share this column. An existing one is preserved, so a caller can set it to
    score only part of a call.
    """
    if "scored_text" in calls.columns:
        return calls
    return with_columns_evaluated_once(
        calls, scored_text=phrases.normalize_transcript(F.col("transcript_text"), rules)
    )


def with_conversion(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add `is_conversion`, `conversion_phrase` and `confidence`."""
    text = F.col("scored_text")
    match = F.col("_agreement")
    matched = with_columns_evaluated_once(
        with_scored_text(calls, rules),
        _agreement=phrases.first_match(text, rules.conversion_patterns),
    )
    has_match = match != ""
    relative_offset = phrases.first_match_offset(text, match) / F.length(
        "transcript_text"
    )
    confidence = F.least(
        BASE_CONFIDENCE + relative_offset * LATE_AGREEMENT_BONUS, F.lit(1.0)
    )
    return matched.withColumns(
        {
            "is_conversion": has_match,
            "conversion_phrase": F.when(
                has_match, F.substring(match, 1, phrases.MAX_PHRASE_LENGTH)
            ),
            "confidence": F.when(has_match, confidence).otherwise(0.0),
        }
    ).drop(match)


def with_upsell(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add `upsell_amount`, `upsell_product` and `amount_overflow` from the first upsell phrase.

    A phrase with no number nearby doesn't count as an upsell. A number that overflows the amount
    type, usually a phone or account number, sets `amount_overflow` and leaves the amount null.
    """
    text = F.col("scored_text")
    match = F.col("_offer")
    number = F.col("_number")
    matched = with_columns_evaluated_once(
        with_scored_text(calls, rules),
        _offer=phrases.first_match(text, rules.upsell_patterns),
    )
    span = phrases.context_span(
        phrases.first_match_offset(text, match), match, rules.amount_window
    )
    nearby_number = phrases.extract_first_number(F.substring("transcript_text", *span))
    extracted = with_columns_evaluated_once(
        matched, _number=F.when(match != "", nearby_number).otherwise("")
    )
    has_number = number != ""
    amount = phrases.to_amount(number)
    return extracted.withColumns(
        {
            "upsell_amount": F.when(has_number, amount).otherwise(
                F.lit(0).cast(schemas.AMOUNT)
            ),
            "upsell_product": F.when(has_number, phrases.product_name(match)),
            "amount_overflow": has_number & amount.isNull(),
        }
    ).drop(match, number)


def with_sentiment(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add `sentiment_score`, `sentiment_confidence` and both keyword counts."""
    lexicon = sentiment.Lexicon(rules)
    passages = F.col("_passages")
    positive_count, negative_count = lexicon.counts(passages)
    calls_with_counts = with_columns_evaluated_once(
        with_scored_text(calls, rules).withColumn(
            "_passages", lexicon.passages(F.col("scored_text"))
        ),
        positive_keywords_count=positive_count,
        negative_keywords_count=negative_count,
    )
    counts = F.col("positive_keywords_count"), F.col("negative_keywords_count")
    return calls_with_counts.withColumns(
        {
            "sentiment_score": sentiment.label(*counts),
            "sentiment_confidence": sentiment.confidence(*counts),
        }
    ).drop(passages)


def with_sentiment_label(
    calls: DataFrame, output_col: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add only the label from `with_sentiment`, as `output_col`."""
    return with_sentiment(calls, rules).select(
        *calls.columns, F.col("sentiment_score").alias(output_col)
    )


def with_rule_predictions(calls: DataFrame) -> DataFrame:
    """Add only `is_conversion` and `sentiment_score`, using the standard rules.

    Neither depends on a match's position in the call, so one pass over Arrow batches of the full
    transcripts first drops text that no rule can match. This doesn't affect the predictions.
    """
    text = F.col("scored_text")
    excerpts = with_scored_text(calls).select(
        *calls.columns,
        batches.extract_phrase_excerpt(text, STANDARD_RULES.conversion_patterns).alias(
            "_phrase"
        ),
        batches.keyword_excerpt(text, STANDARD_RULES).alias("_keywords"),
    )
    conversion_scored = with_conversion(
        excerpts.withColumn("scored_text", F.col("_phrase"))
    )
    predictions = with_sentiment(
        conversion_scored.withColumn("scored_text", F.col("_keywords"))
    )
    return predictions.select(*calls.columns, "is_conversion", "sentiment_score")


def with_customer_speech(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Restrict `scored_text` to the customer's turns, which are also added as `customer_turns`.

    Padding tokens between turns prevent a negation's scope from extending into the next turn.
    """
    customer_turns = turns.extract_speaker_turns(F.col("scored_text"), "customer")
    return with_columns_evaluated_once(
        with_scored_text(calls, rules), customer_turns=customer_turns
    ).withColumn(
        "scored_text", turns.concat_turns(F.col("customer_turns"), rules.negation_reach)
    )


def score_calls(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Score calls, returning the fact columns and an `amount_overflow` flag for rows to reject."""
    scored = with_sentiment(with_upsell(with_conversion(calls, rules), rules), rules)
    return scored.select(*schemas.SCORED_CALL.names, "amount_overflow")


def fact_rows(scored: DataFrame) -> DataFrame:
    """Return the scored calls that are valid for the fact table."""
    return scored.filter(~F.col("amount_overflow")).drop("amount_overflow")


def filter_amount_overflows(scored: DataFrame) -> DataFrame:
    """Return the scored calls rejected for amount overflow, with their `reason`."""
    return scored.filter("amount_overflow").withColumn(
        "reason", F.lit("amount_overflow")
    )
