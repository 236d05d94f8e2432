"""Lexicon-based sentiment scoring with negation handling."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.patterns import SEPARATOR, TOKEN_CHAR, build_word_regex
from callhouse.rules import Rules

LABELS = ("positive", "neutral", "negative")

# A call is neutral unless its keyword counts differ by more than 1 / LABEL_MARGIN of their total.
LABEL_MARGIN = 5
# Keyword count needed for full confidence, and the default for calls with no keywords.
FULL_CONFIDENCE_KEYWORDS = 20
DEFAULT_CONFIDENCE = 0.5

# Placeholder for an apostrophe inside a token. A capital letter can't occur in lowercased text.
_JOINER = "A"
# Java lookbehind counts UTF-16 code units, and one token character may take two.
_INNER_APOSTROPHE = f"'(?={TOKEN_CHAR})(?<={TOKEN_CHAR}{{1,2}}')"


def label(positive: Column, negative: Column) -> Column:
    """Derive the sentiment label from positive and negative keyword counts, using integer arithmetic."""
    scaled_diff = LABEL_MARGIN * (positive - negative)
    total = positive + negative
    return (
        F.when(scaled_diff > total, "positive")
        .when(-scaled_diff > total, "negative")
        .otherwise("neutral")
    )


def confidence(positive: Column, negative: Column) -> Column:
    """Return the label's confidence score, which increases with the total keyword count."""
    total = positive + negative
    score = F.least(total / FULL_CONFIDENCE_KEYWORDS, F.lit(1.0))
    return (
        F.when(total > 0, score).otherwise(DEFAULT_CONFIDENCE).cast(schemas.CONFIDENCE)
    )


class Lexicon:
    """Sentiment column expressions built from a rule set's word lists.

    `passages` scans the transcript once, keeping only keywords, negations and the tokens in each
    negation's scope. All later steps operate on this reduced text.
    """

    def __init__(self, rules: Rules):
        self._keep_contractions = rules.keep_contractions
        self._positive = self._whole_tokens(rules.positive_words)
        self._negative = self._whole_tokens(rules.negative_words) - self._positive
        self._keywords = self._positive | self._negative
        self._negations = self._whole_tokens(rules.negation_words)

        self._negation = build_word_regex(self._negations)
        token = f"(?:{SEPARATOR}++{TOKEN_CHAR}++)"
        scope_size = rules.negation_reach
        chained_negations = (
            f"(?:{token}{{0,{scope_size - 1}}}{SEPARATOR}++{self._negation})*+"
        )
        self._in_reach = f"{chained_negations}{token}{{0,{scope_size}}}"

    def passages(self, lower_text: Column) -> Column:
        """Extract the sentiment-relevant passages of lowercased text into a single string."""
        if self._keep_contractions:
            lower_text = F.regexp_replace(lower_text, _INNER_APOSTROPHE, _JOINER)
        # This cheap token boundary check also matches "égreat"; later steps are exact.
        passage_regex = f"[^a-z](?:{self._negation}{self._in_reach}|{build_word_regex(self._keywords)})"
        matches = F.regexp_extract_all(
            F.concat(F.lit(" "), lower_text), F.lit(passage_regex), 0
        )
        return F.array_join(matches, " ")

    def has_keyword(self, lower_text: Column) -> Column:
        """Check whether lowercased text contains any sentiment keyword."""
        return self.passages(lower_text).rlike(
            SEPARATOR + build_word_regex(self._keywords)
        )

    def is_positive(self, keyword: Column) -> Column:
        """Check whether a keyword returned by `keywords` is in the positive word list."""
        return keyword.isin(sorted(self._positive))

    def keywords(self, passages: Column, negated: bool) -> Column:
        """Return all negated or all non-negated keyword occurrences, depending on `negated`."""
        text = self._negated_part(passages) if negated else self._plain_part(passages)
        return _extract_keywords(text, self._keywords)

    def counts(self, passages: Column) -> tuple[Column, Column]:
        """Return the positive and negative keyword counts. Negation flips a keyword's polarity."""
        non_negated = self._plain_part(passages)
        negated = self._negated_part(passages)

        def count_polarity(words: set[str], opposite_words: set[str]) -> Column:
            return F.array_size(
                F.concat(
                    _extract_keywords(non_negated, words),
                    _extract_keywords(negated, opposite_words),
                )
            )

        return count_polarity(self._positive, self._negative), count_polarity(
            self._negative, self._positive
        )

    def _plain_part(self, passages: Column) -> Column:
        return F.regexp_replace(
            passages, f"({SEPARATOR}{self._negation}){self._in_reach}", "$1"
        )

    def _negated_part(self, passages: Column) -> Column:
        scope_regex = F.lit(f"{SEPARATOR}{self._negation}({self._in_reach})")
        return F.array_join(F.regexp_extract_all(passages, scope_regex, 1), "")

    def _whole_tokens(self, words: Iterable[str]) -> set[str]:
        words = map(str.lower, words)
        if self._keep_contractions:
            words = (word.replace("'", _JOINER) for word in words)
        return {word for word in words if re.fullmatch(r"\w+", word)}


def _extract_keywords(text: Column, words: set[str]) -> Column:
    return F.regexp_extract_all(
        text, F.lit(f"{SEPARATOR}({build_word_regex(words)})"), 1
    )
