"""Queries that score the stored transcripts, and reports for tuning the scoring rules."""

from pyspark.sql import DataFrame, SparkSession

from callhouse.operators import scoring
from callhouse.reports import transcripts
from callhouse.sources.dataset import REVIEWS, RULE_TERMS, Dataset
from callhouse.storage.warehouse import FACT, SILVER
from callhouse.tuning import candidates, hits, reviews, trials, word_lists


def conversion_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's conversion flag, matched phrase and confidence."""
    scored = scoring.with_conversion(_calls(spark, data_dir))
    return scored.select("call_id", "is_conversion", "conversion_phrase", "confidence")


def upsell_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each call's upsell product and amount."""
    scored = scoring.with_upsell(_calls(spark, data_dir))
    return scored.select(
        "call_id", "upsell_amount", "upsell_product", "amount_overflow"
    )


def sentiment_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each call's sentiment from keyword counts, accounting for negation."""
    return scoring.with_sentiment(_calls(spark, data_dir)).select(
        "call_id",
        "sentiment_score",
        "sentiment_confidence",
        "positive_keywords_count",
        "negative_keywords_count",
    )


def speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transcripts into ordered agent and customer turns."""
    return transcripts.speaker_turns(_calls(spark, data_dir))


def customer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment on customer turns only, so agent politeness can't bias the result."""
    return transcripts.customer_sentiment(_calls(spark, data_dir))


def agent_talk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's share of the words spoken in their calls."""
    return transcripts.talk_share(_calls(spark, data_dir))


def phrase_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls each phrase rule matches and decides, to find unused or dominant rules."""
    return hits.phrase_rule_hits(_calls(spark, data_dir))


def upsell_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upsell mention in each call, not just the first."""
    return hits.upsell_mentions(_calls(spark, data_dir))


def sentiment_keyword_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, calls and conversions per sentiment keyword, split by negation."""
    return hits.keyword_effects(
        _calls(spark, data_dir), Dataset(spark, data_dir).read(FACT)
    )


def rule_option_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls whose outcome changes with apostrophe normalization and contraction negation."""
    return trials.apostrophe_impact(_calls(spark, data_dir))


def sampled_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversion, upsell and sentiment rates on a deterministic 10% sample of calls."""
    return trials.preview_on_sample(Dataset(spark, data_dir).read(SILVER), chance=0.1)


def custom_rule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all calls against each analyst-defined rule set."""
    terms = Dataset(spark, data_dir).read(RULE_TERMS)
    return word_lists.score_with_word_lists(_calls(spark, data_dir), terms)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the conversion and sentiment rules against manual review labels."""
    return reviews.rule_accuracy(
        _calls(spark, data_dir), Dataset(spark, data_dir).read(REVIEWS)
    )


def missed_conversion_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 phrases indicating reviewer-confirmed conversions that the rules missed."""
    call_reviews = Dataset(spark, data_dir).read(REVIEWS)
    return candidates.missed_conversion_phrases(
        _calls(spark, data_dir), call_reviews, count=50
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams with a frequency of at least 0.1% in customer turns."""
    return candidates.frequent_customer_phrases(
        _calls(spark, data_dir), min_share=0.001
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to three unreviewed calls per agent and sentiment."""
    dataset = Dataset(spark, data_dir)
    return reviews.review_sample(
        dataset.read(FACT), dataset.read(REVIEWS), per_stratum=3
    )


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(SILVER, spread=True)
