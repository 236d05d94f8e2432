"""Quality filtering: two fixed base rules, then a decision list learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.llm.decision_lists import Rule, first_match, learn_rules
from callhouse.llm.text_statistics import COUNT_FIELDS, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Rule features as (numerator, denominator) pairs. The ratios are independent of text length, so
# rules learned on typical documents generalize to very long ones.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn ordered rejection rules from `labels`, where a `quality` of 0 marks a bad document.

    Features are computed for at most `sample_size` labelled documents, sampled by a hash of
    `doc_id`; only their ids and labels are broadcast. Training uses documents that pass the base
    rules, since the rest are rejected anyway. Null ids and labels are ignored, duplicate rows count
    once, and conflicting labels resolve to good. Returns no rules unless both classes are present.
    """
    doc_labels = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.max(F.col("quality").cast("int")) == 0).alias("bad"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Prefilter by hash bucket so that only about twice the sample size is sorted.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    hash_order = [bucket, F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        doc_labels.where(bucket < 2 * sample_size)
        .orderBy(*hash_order)
        .limit(sample_size)
    )
    doc_stats = _add_text_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = (
        doc_stats.where(~_fails_base_rules())
        .select(
            "doc_id",
            "bad",
            *(ratio.alias(name) for name, ratio in _ratio_columns().items()),
        )
        .distinct()
        .orderBy(*hash_order, *RATIO_FEATURES)
        .limit(sample_size)
        .toArrow()
        .to_pandas()
    )
    return learn_rules(
        sample[list(RATIO_FEATURES)], sample["bad"].to_numpy(bool), min_precision
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `text_statistics` counts, `base_failed`, `rejected_by` and `kept` without a shuffle.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or if
    over 30% of its words are in repeated n-grams. `rejected_by` is the first matching rule, or null.
    A document is kept if it passes the base rules and matches none of `rules`. Rows are evaluated
    independently, so duplicates get identical results.
    """
    rejection_columns = {
        "base_failed": _fails_base_rules(),
        "rejected_by": first_match(rules, _ratio_columns()),
    }
    return (
        _add_text_statistics(docs)
        .withColumns(rejection_columns)
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )


def _add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts via the `inline` generator so downstream filters don't re-evaluate the UDF."""
    return docs.drop(*COUNT_FIELDS).select(
        "*", F.inline(F.array(text_statistics("text")))
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _ratio_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
