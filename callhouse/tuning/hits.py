"""Report where the current rules match in call transcripts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.functions import phrases
from callhouse.functions.sentiment import Lexicon
from callhouse.operators.frames import with_columns_evaluated_once
from callhouse.operators.scoring import with_scored_text
from callhouse.rules import STANDARD_RULES, Rules


def phrase_rule_hits(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count the calls each phrase rule matches and the calls where it is its family's first match.

    All rules are evaluated in one scan. No rule can match before its family's first match, so
    individual rules are only tested against the text from that position onward.
    """
    families = {
        "conversion": rules.conversion_patterns,
        "upsell": rules.upsell_patterns,
    }
    text = F.col("scored_text")
    matches_df = with_scored_text(calls, rules)
    for family, patterns in families.items():
        match = F.col(family)
        matches_df = with_columns_evaluated_once(
            with_columns_evaluated_once(
                matches_df, **{family: phrases.first_match(text, patterns)}
            ),
            **{
                f"{family}_rule": F.when(
                    match != "", _matching_pattern_index(match, patterns)
                ),
                f"{family}_rest": F.when(
                    match != "", F.substr(text, F.position(match, text))
                ),
            },
        )

    def build_hit_counts(family: str, rule_number: int, pattern: str) -> Column:
        is_match = phrases.has_match(F.col(f"{family}_rest"), [pattern])
        return F.struct(
            F.lit(family).alias("family"),
            F.lit(rule_number).alias("rule_number"),
            F.count_if(is_match).alias("matching_calls"),
            F.count_if(F.col(f"{family}_rule") == rule_number).alias("deciding_calls"),
        )

    rule_counts = [
        build_hit_counts(family, rule_number, pattern)
        for family, patterns in families.items()
        for rule_number, pattern in enumerate(patterns, start=1)
    ]
    return matches_df.agg(F.array(*rule_counts).alias("rules")).select(
        F.inline("rules")
    )


def upsell_mentions(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return every upsell mention and its nearby amount; the fact table keeps a call's first only."""
    transcript = F.col("transcript_text")
    segments = F.col("pieces")
    match = F.col("match")
    text = phrases.normalize_transcript(transcript, rules)
    split_text = phrases.split_after_matches(text, rules.upsell_patterns)
    # Indexing into a string scans from its start, whereas an array allows random access.
    characters = F.split(transcript, "")
    matched_df = with_columns_evaluated_once(calls, pieces=split_text).filter(
        F.size(segments) > 0
    )
    mentions_df = (
        with_columns_evaluated_once(
            matched_df,
            ends=phrases.segment_end_offsets(segments),
            characters=characters,
        )
        .select("call_id", "characters", F.posexplode(F.arrays_zip(segments, "ends")))
        .withColumn(
            "match", phrases.first_match(F.col("col.pieces"), rules.upsell_patterns)
        )
    )
    offset = F.col("col.ends") - F.length(match)
    context = F.slice(
        "characters", *phrases.context_span(offset, match, rules.amount_window)
    )
    return with_columns_evaluated_once(
        mentions_df, number=phrases.extract_first_number(F.array_join(context, ""))
    ).select(
        "call_id",
        (F.col("pos") + 1).alias("mention_number"),
        offset.alias("start_offset"),
        phrases.product_name(match).alias("upsell_product"),
        phrases.to_amount(F.col("number")).alias("amount"),
    )


def keyword_effects(
    calls: DataFrame, fact: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count occurrences, calls and converted calls per sentiment keyword, split by negation.

    Transcripts are reduced to their keywords before the join with the fact table.
    """
    lexicon = Lexicon(rules)
    passages = F.col("passages")
    text = phrases.normalize_transcript(F.col("transcript_text"), rules)
    conversions_df = fact.filter("is_conversion").select("call_id", "is_conversion")
    keywords_by_negation = [
        F.struct(
            F.lit(negated).alias("negated"),
            lexicon.keywords(passages, negated).alias("uses"),
        )
        for negated in (False, True)
    ]
    uses, keyword = F.col("uses"), F.col("keyword")
    is_positive = lexicon.is_positive(keyword) != F.col("negated")
    return (
        with_columns_evaluated_once(calls, passages=lexicon.passages(text))
        .filter(passages != "")
        .join(conversions_df, "call_id", "left")
        .select("is_conversion", F.inline(F.array(*keywords_by_negation)))
        .withColumn("keyword", F.explode(F.array_distinct(uses)))
        .withColumn("counts_as", F.when(is_positive, "positive").otherwise("negative"))
        .groupBy(keyword, "negated", "counts_as")
        .agg(
            F.sum(F.size(uses) - F.size(F.array_remove(uses, keyword))).alias(
                "occurrences"
            ),
            F.count("*").alias("calls"),
            F.count("is_conversion").alias("converted_calls"),
        )
    )


def _matching_pattern_index(match: Column, patterns: Sequence[str]) -> Column:
    """Return the 1-based index of the first pattern that matches at the start of `match`."""
    return F.coalesce(
        *(
            F.when(phrases.starts_with_match(match, [pattern]), rule_number)
            for rule_number, pattern in enumerate(patterns, start=1)
        ),
        F.lit(None),
    )
