"""Score all calls against each word list in the analyst-maintained terms table.

The lists are treated as configuration and compiled into column expressions, so calls are scored
against all of them in a single scan without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callhouse.functions import sentiment
from callhouse.operators.frames import with_columns_evaluated_once
from callhouse.operators.scoring import with_scored_text
from callhouse.rules import Rules

KINDS = ("conversion", "positive", "negative", "negation")

# A terms table that exceeds either limit is rejected.
MAX_TERMS = 50_000
MAX_LISTS = 500

_SCORES = "array<struct<rule_set: string, is_conversion: boolean, positives: int, negatives: int>>"


def score_with_word_lists(calls: DataFrame, rule_terms: DataFrame) -> DataFrame:
    """Return one row per call and list. Conversion terms match substrings; others, whole tokens."""
    term = F.lower(F.trim("term"))
    # Keep invalid terms as nulls so that a list with no valid terms is still scored.
    valid_term = F.when(F.col("term_kind").isin(*KINDS) & (term != ""), term)
    distinct_terms_df = rule_terms.select(
        "rule_set", "term_kind", valid_term.alias("term")
    ).distinct()
    terms = distinct_terms_df.take(MAX_TERMS + 1)
    if len(terms) > MAX_TERMS or len({row.rule_set for row in terms}) > MAX_LISTS:
        raise ValueError(
            f"Try at most {MAX_LISTS} lists with {MAX_TERMS} terms at a time"
        )

    texts_df = with_scored_text(calls).select(
        "call_id", F.col("scored_text").alias("text")
    )
    positive_count = F.col("positives").cast("int")
    negative_count = F.col("negatives").cast("int")
    return _score_texts(texts_df, terms).select(
        "call_id",
        "rule_set",
        "is_conversion",
        positive_count.alias("positive_keywords_count"),
        negative_count.alias("negative_keywords_count"),
        sentiment.label(positive_count, negative_count).alias("sentiment_score"),
    )


def _score_texts(texts_df: DataFrame, terms: Sequence[Row]) -> DataFrame:
    text, scores = F.col("text"), []
    for rule_set in sorted({row.rule_set for row in terms}):
        rule_set_terms = [row for row in terms if row.rule_set == rule_set]
        conversion_terms = F.lit(
            list(_get_terms_by_kind(rule_set_terms, "conversion"))
        ).cast("array<string>")
        is_conversion = F.exists(conversion_terms, lambda phrase: text.contains(phrase))
        scores.append(
            F.struct(
                F.lit(rule_set),
                is_conversion,
                *_build_lexicon(rule_set_terms).counts(F.col("passages")),
            )
        )

    # Extract the sentiment passages for all lists in a single pass over the transcript.
    passages_df = with_columns_evaluated_once(
        texts_df, passages=_build_lexicon(terms).passages(text)
    )
    return passages_df.select("call_id", F.inline(F.array(*scores).cast(_SCORES)))


def _get_terms_by_kind(terms: Sequence[Row], kind: str) -> tuple[str, ...]:
    return tuple(
        sorted({row.term for row in terms if row.term_kind == kind and row.term})
    )


def _build_lexicon(terms: Sequence[Row]) -> sentiment.Lexicon:
    rules = Rules(
        positive_words=_get_terms_by_kind(terms, "positive"),
        negative_words=_get_terms_by_kind(terms, "negative"),
        negation_words=_get_terms_by_kind(terms, "negation"),
    )
    return sentiment.Lexicon(rules)
