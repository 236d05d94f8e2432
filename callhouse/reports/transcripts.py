"""Transcript reports: coaching drill-downs and per-speaker breakdowns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.functions import turns
from callhouse.functions.arithmetic import percent
from callhouse.functions.cleaning import word_count
from callhouse.operators import scoring
from callhouse.operators.ordering import rank_distributed
from callhouse.reports.agents import lower_performers
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.schemas import require_columns

TRANSCRIPT_COLUMNS = ("call_id", "agent_name", "call_timestamp", "transcript_text")


def agent_transcripts(calls: DataFrame, agent_name: str | None) -> DataFrame:
    """Return an agent's calls, ranked oldest first. A shared login may have any number of calls."""
    require_columns(calls, TRANSCRIPT_COLUMNS, "The table of calls")
    agent_calls = calls.filter(F.col("agent_name") == F.lit(agent_name)).select(
        *TRANSCRIPT_COLUMNS
    )
    return rank_distributed(agent_calls, [F.asc("call_timestamp"), F.asc("call_id")])


def coaching_transcripts(calls: DataFrame, agent_mart: DataFrame) -> DataFrame:
    """Return all calls for the agent with the lowest upsell revenue.

    The agent name is collected first so the filter is pushed down to the transcript scan.
    """
    lowest_performer = lower_performers(agent_mart, count=1).first()
    return agent_transcripts(
        calls, lowest_performer.agent_name if lowest_performer else None
    )


def speaker_turns(calls: DataFrame) -> DataFrame:
    """Explode each transcript into one row per speaker turn, numbered in order."""
    indexed_turns = F.posexplode(
        turns.split_tagged_turns(F.col("transcript_text"))
    ).alias("index", "turn")
    return calls.select("call_id", indexed_turns).select(
        "call_id",
        (F.col("index") + 1).alias("turn_number"),
        turns.speaker(F.col("turn")).alias("speaker"),
        turns.turn_text(F.col("turn")).alias("turn_text"),
    )


def customer_sentiment(calls: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Score sentiment on customer speech only, alongside the whole-call sentiment label."""
    prepared = scoring.with_scored_text(calls, rules)
    labelled = scoring.with_sentiment_label(prepared, "whole_call_sentiment", rules)
    return scoring.with_sentiment(
        scoring.with_customer_speech(labelled, rules), rules
    ).select(
        "call_id",
        "sentiment_score",
        "sentiment_confidence",
        "positive_keywords_count",
        "negative_keywords_count",
        "whole_call_sentiment",
    )


def talk_share(calls: DataFrame) -> DataFrame:
    """Compute agent and customer word counts per agent, and the agent's share of the total."""
    word_counts = [
        F.sum(
            word_count(turns.extract_speaker_text(F.col("scored_text"), speaker))
        ).alias(f"{speaker}_words")
        for speaker in turns.SPEAKERS
    ]
    agent_words = F.col("agent_words")
    customer_words = F.col("customer_words")
    return (
        scoring.with_scored_text(calls)
        .groupBy("agent_name")
        .agg(F.count("*").alias("total_calls"), *word_counts)
        .withColumn(
            "agent_share_pct", percent(agent_words, agent_words + customer_words)
        )
    )
