"""Discover call topics by clustering transcripts."""

import numpy as np
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callhouse.functions.arithmetic import percent
from callhouse.functions.turns import SPEAKERS, extract_speaker_text
from callhouse.functions.words import tokenize
from callhouse.learning.clusters import Clusters, fit_kmeans
from callhouse.operators.keys import skew_join
from callhouse.operators.marts import additive_aggregates
from callhouse.operators.ordering import rank_single_partition
from callhouse.operators.scoring import with_scored_text
from callhouse.storage.scratch import checkpointed

NO_TOPIC = "(no subject words)"

# A subject word must be used by both speakers in the same call, with at least this lift over
# chance and in at least this many calls.
MIN_COOCCURRENCE_LIFT = 2.0
MIN_COOCCURRENCES = 3
# Subject words are hashed into a fixed number of features, regardless of vocabulary size.
NUM_HASH_FEATURES = 2**15

# Clusters whose centroids have at least this cosine similarity are merged into one topic.
TOPIC_MERGE_THRESHOLD = 0.3
TOPIC_LABEL_WORDS = 6


def build_topic_report(
    calls_df: DataFrame, fact_df: DataFrame, max_topics: int = 24
) -> DataFrame:
    """Report call volume, conversion and sentiment per topic. Rates cover scored calls only."""
    scores_df = fact_df.select(
        "call_id", "is_conversion", "sentiment_score", F.lit(1).alias("scored")
    )
    scored_calls = F.col("scored_calls")
    report_df = (
        assign_topics(calls_df, max_topics)
        .join(scores_df, "call_id", "left")
        .groupBy("topic")
        .agg(
            F.count("scored").alias("scored_calls"),
            *additive_aggregates(
                "total_calls", "total_conversions", "positive_calls", "negative_calls"
            ),
        )
        .select(
            "topic",
            "total_calls",
            scored_calls,
            percent(F.col("total_conversions"), scored_calls).alias("conversion_rate"),
            percent(F.col("positive_calls"), scored_calls).alias(
                "positive_sentiment_pct"
            ),
            percent(F.col("negative_calls"), scored_calls).alias(
                "negative_sentiment_pct"
            ),
        )
    )
    return rank_single_partition(report_df, [F.desc("total_calls"), F.asc("topic")])


def assign_topics(calls_df: DataFrame, max_topics: int = 24) -> DataFrame:
    """Assign each call a `topic`, labelled with that topic's most common subject words.

    k-means over-clusters the calls by their subject words and similar clusters are then merged, so
    the number of topics doesn't need to be known in advance.
    """
    vocabulary_df = checkpointed(extract_subject_words(calls_df))
    if not (vocabulary_size := vocabulary_df.count()):
        return calls_df.select("call_id", F.lit(NO_TOPIC).alias("topic"))

    word = F.explode(tokenize(F.col("scored_text"))).alias("word")
    tokens_df = with_scored_text(calls_df).select("call_id", word)
    words_by_call = skew_join(
        tokens_df, vocabulary_df, "word", vocabulary_size
    ).groupBy("call_id")
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    term_counts_df = hashing_tf.transform(
        words_by_call.agg(F.collect_list("word").alias("words"))
    )
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        term_counts_df
    )
    features_df = checkpointed(
        features_df.drop("counts").sortWithinPartitions("call_id")
    )

    clusters = fit_kmeans(features_df, max_topics, iterations=8)
    group_id = F.get(F.lit(_merge_similar_clusters(clusters)), "cluster").alias("group")
    clustered_df = clusters.assign(features_df).select("call_id", "words", group_id)
    # Safe to broadcast: there are at most `max_topics` labels.
    labelled_df = clustered_df.join(
        F.broadcast(_build_topic_labels(clustered_df)), "group"
    ).select("call_id", "topic")
    return (
        calls_df.select("call_id")
        .join(labelled_df, "call_id", "left")
        .fillna({"topic": NO_TOPIC})
    )


def extract_subject_words(calls_df: DataFrame) -> DataFrame:
    """Return each `word` that both speakers use in the same call more often than by chance.

    This filters out greetings and scripts, which only one speaker uses, and small talk, which can
    occur in any call.
    """
    agent = F.col("agent")
    customer = F.col("customer")
    speaker_words_df = (
        with_scored_text(calls_df)
        .select(
            *(
                extract_speaker_text(F.col("scored_text"), speaker).alias(speaker)
                for speaker in SPEAKERS
            )
        )
        .select(
            *(
                F.array_distinct(tokenize(F.col(speaker))).alias(speaker)
                for speaker in SPEAKERS
            )
        )
    )
    word_sets = {
        "agent": agent,
        "customer": customer,
        "both": F.array_intersect(agent, customer),
    }
    counts_df = (
        speaker_words_df.select(
            F.posexplode(F.array(*word_sets.values())).alias("user", "words")
        )
        .select("user", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("user") == i).alias(name)
                for i, name in enumerate(word_sets)
            )
        )
    )
    cooccurrences = F.col("both")
    candidates_df = counts_df.filter(
        (cooccurrences >= MIN_COOCCURRENCES)
        & (
            cooccurrences * float(calls_df.count())
            >= MIN_COOCCURRENCE_LIFT * agent * customer
        )
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return candidates_df.filter(~F.col("word").isin(stop_words)).select("word")


def _build_topic_labels(clustered_df: DataFrame) -> DataFrame:
    """Build a `topic` label for each `group` from the subject words used in the most calls."""
    group_words_df = clustered_df.select(
        "group", F.explode(F.array_distinct("words")).alias("word")
    )
    frequency_window = Window.partitionBy("group").orderBy(F.desc("count"), "word")
    top_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        group_words_df.groupBy("group", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= TOPIC_LABEL_WORDS)
        .groupBy("group")
        .agg(F.array_join(top_words, ", ").alias("topic"))
    )


def _merge_similar_clusters(clusters: Clusters) -> list[int]:
    """Merge clusters by cosine similarity, closest first, and return each cluster's group ID."""
    weighted_centroids = np.array(clusters.centres) * np.array(clusters.sizes)[:, None]
    groups = [[cluster_id] for cluster_id in range(len(weighted_centroids))]
    while True:
        group_sums = np.array(
            [weighted_centroids[group].sum(axis=0) for group in groups]
        )
        unit_vectors = group_sums / np.maximum(
            np.linalg.norm(group_sums, axis=1, keepdims=True), 1e-12
        )
        similarities = np.triu(unit_vectors @ unit_vectors.T, k=1)
        i, j = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[i, j] < TOPIC_MERGE_THRESHOLD:
            break
        groups[i] += groups.pop(j)

    cluster_to_group = {
        cluster_id: group_id
        for group_id, group in enumerate(groups)
        for cluster_id in group
    }
    return [
        cluster_to_group[cluster_id] for cluster_id in range(len(weighted_centroids))
    ]
