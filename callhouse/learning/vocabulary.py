"""Suggest additions to the sentiment lexicon based on co-occurrence with existing keywords.

Implements semantic orientation by association (Turney and Littman, 2003), with the lexicon keywords
as seeds and the call as context. No labelled data is required.
"""

from dataclasses import replace
from math import log

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.functions import turns
from callhouse.functions.sentiment import Lexicon
from callhouse.functions.words import tokenize
from callhouse.operators.frames import with_columns_evaluated_once, union_by_name
from callhouse.operators.marts import additive_aggregates
from callhouse.operators.ordering import rank_top_n
from callhouse.operators.scoring import with_scored_text, with_sentiment
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.storage.scratch import checkpointed

# Standard errors subtracted from the absolute log odds ratio, so rare words need stronger evidence.
CONFIDENCE_Z_SCORE = 2.0

# Sentinel token added to every counted call to compute totals. Real tokens are never empty.
_ANY_WORD = ""


def suggest_sentiment_words(
    calls_df: DataFrame,
    rules: Rules = STANDARD_RULES,
    words_per_list: int = 15,
    min_odds_ratio: float = 5,
) -> DataFrame:
    """Return the strongest new candidate words for the positive and negative keyword lists.

    Calls are labelled by their keywords, ignoring the agent's scripted politeness. Candidates come
    from all turns that contain no keyword: there a word must convey sentiment on its own, whereas
    next to a keyword it may just be part of a set phrase.

    Many words correlate weakly with sentiment, such as those used when agreeing to buy, and any such
    correlation becomes significant with enough calls. A word's odds ratio for its polarity must
    therefore be at least `min_odds_ratio`, with a lower confidence bound of at least half that.
    `strength` is the logarithm of this lower bound.
    """
    rules = replace(rules, straighten_apostrophes=True, keep_contractions=True)
    counts_df = checkpointed(_count_calls_per_word(calls_df, rules))
    word = F.col("word")
    positive = F.col("positive_calls")
    negative = F.col("negative_calls")
    _, total_positive, total_negative = counts_df.filter(word == _ANY_WORD).first() or (
        _ANY_WORD,
        0,
        0,
    )

    contingency_table = (
        positive,
        total_positive - positive,
        negative,
        total_negative - negative,
    )
    a, b, c, d = (count + 0.5 for count in contingency_table)
    log_odds = F.log(a * d / (b * c))
    std_error = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    stop_words = [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *rules.negation_words,
    ]
    strength = F.abs(log_odds) - CONFIDENCE_Z_SCORE * std_error
    is_strong = (F.abs(log_odds) >= log(min_odds_ratio)) & (
        strength >= log(min_odds_ratio / 2)
    )
    candidates_df = counts_df.filter(
        is_strong & word.rlike(r"\A\p{L}+\z") & ~word.isin(stop_words)
    )
    candidates_df = candidates_df.select(
        word,
        F.when(log_odds > 0, "positive").otherwise("negative").alias("suggested_list"),
        positive,
        negative,
        strength.alias("strength"),
    )
    return union_by_name(
        *(
            rank_top_n(
                candidates_df.filter(F.col("suggested_list") == polarity),
                [F.desc("strength"), F.asc("word")],
                words_per_list,
            )
            for polarity in ("positive", "negative")
        )
    )


def _count_calls_per_word(calls_df: DataFrame, rules: Rules) -> DataFrame:
    lexicon = Lexicon(rules)
    sentiment = F.col("sentiment_score")
    text = F.col("scored_text")
    non_agent_turns = F.array_prepend(
        turns.extract_speaker_turns(text, "customer"),
        turns.extract_untagged_prefix(text),
    )
    turns_df = with_columns_evaluated_once(
        with_scored_text(calls_df, rules), all_turns=turns.split_tagged_turns(text)
    )
    non_agent_text_df = turns_df.withColumn(
        "scored_text", turns.concat_turns(non_agent_turns, rules.negation_reach)
    )
    non_neutral_df = with_sentiment(non_agent_text_df, rules).filter(
        sentiment != "neutral"
    )
    turns_without_keywords = F.filter(
        "all_turns", lambda turn: ~lexicon.has_keyword(turn)
    )
    words = F.array_append(F.array_distinct(tokenize(F.col("rest"))), _ANY_WORD)
    return (
        non_neutral_df.withColumn("rest", turns.concat_turns(turns_without_keywords))
        .select(sentiment, F.explode(words).alias("word"))
        .groupBy("word")
        .agg(*additive_aggregates("positive_calls", "negative_calls"))
    )
