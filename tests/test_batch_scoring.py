"""Batch scoring matches the reference column expressions while doing less work per call."""

import random
import re

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from callhouse.functions import batches, turns
from callhouse.functions.cleaning import word_count
from callhouse.functions.words import tokenize
from callhouse.learning import transcripts
from callhouse.operators import keys, scoring, silver
from callhouse.plans import predictions
from callhouse.queries.models import HOLD_OUT_FROM
from callhouse.rules import Rules
from callhouse.sources.dataset import REVIEWS
from callhouse.storage.warehouse import BRONZE, PREDICTIONS_TABLE, SILVER
from tests.support import (
    assert_same_rows,
    at,
    call,
    apply_column_function,
    make_dataframe,
    get_query_plan,
    record,
    to_tuples,
)

# Synthetic transcript fragments, concatenated at random. The unusual characters are intentional.
TEXT_FRAGMENTS = """
    Agent:|Customer:|AGENT:|customer:|agent|:|yes|book|sounds|good|do it|go|ahead|I'm|I’m|in|not|no
    |never|don't|don’t|great|GREAT|awful|bad|é|İ|ſ|满意|𝒜|😀|٣|\u0301|\U00031350|_|42|x|abcdefghijk
"""
SEPARATORS = [" "] * 8 + ["", "  ", ", ", "\n", "\r", "\t", "\xa0", " ", " ", "—", "\0"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    fragments = [fragment.strip() for fragment in TEXT_FRAGMENTS.split("|")]
    random_texts = (
        "".join(
            rng.choice(SEPARATORS) + rng.choice(fragments)
            for _ in range(rng.randrange(30))
        )
        for _ in range(2_000)
    )
    long_text = "Agent: well " * 50_000 + "Customer: great, go ahead"
    return [
        None,
        "",
        " ",
        "a ",
        "Agent:",
        "Agent: Agent: ",
        "not",
        "great",
        long_text,
        *random_texts,
    ]


@pytest.fixture
def calls(spark, texts):
    return make_dataframe(
        spark, SILVER, [call(f"C{n}", text) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("name", ["conversion", "sentiment"])
def test_features_match_hashing_tf_on_speaker_prefixed_tokens(calls, name):
    rules = Rules(straighten_apostrophes=True, keep_contractions=True)
    text = F.col("scored_text")
    speaker_texts = {
        speaker: turns.extract_speaker_text(text, speaker, rules.negation_reach)
        for speaker in turns.SPEAKERS
    }
    speaker_texts["unknown"] = turns.extract_untagged_prefix(text)
    speakers_df = scoring.with_scored_text(calls, rules).withColumns(speaker_texts)
    non_agent_df = speakers_df.withColumn(
        "scored_text", F.concat_ws(" ", "unknown", "customer")
    )

    def tokenize_with_prefix(speaker):
        return F.transform(
            tokenize(F.col(speaker)), lambda word: F.concat(F.lit(f"{speaker}:"), word)
        )

    terms = F.concat(*map(tokenize_with_prefix, speaker_texts))
    if name == "sentiment":
        terms = F.array_append(
            terms, F.concat(F.lit("keywords say "), "sentiment_score")
        )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=transcripts.NUM_HASH_FEATURES,
        binary=True,
    )
    sentiment_df = scoring.with_sentiment(non_agent_df, rules)
    expected = hashing_tf.transform(sentiment_df.withColumn("terms", terms)).select(
        "call_id", "features"
    )
    actual = predictions.MODELS[name].with_features(calls).select("call_id", "features")
    assert dict(actual.collect()) == dict(expected.collect())


@pytest.mark.parametrize("name", ["conversion", "sentiment"])
def test_feature_plan_has_no_per_token_concat_or_shuffle(calls, capsys, name):
    plan = get_query_plan(
        predictions.MODELS[name].with_features(calls).select("features"), capsys
    )
    assert "concat(agent:" not in plan and "Exchange" not in plan


def test_rule_predictions_from_excerpts_match_full_transcripts(calls):
    columns = ("call_id", "is_conversion", "sentiment_score")
    expected = (
        scoring.with_sentiment(scoring.with_conversion(calls))
        .select(*columns)
        .toArrow()
    )
    assert len({row[1:] for row in to_tuples(expected)}) == 6
    assert_same_rows(scoring.with_rule_predictions(calls).select(*columns), expected)


def test_keyword_excerpt_keeps_words_that_end_negation_scope(spark):
    def extract_excerpt(text):
        return batches.keyword_excerpt(text, Rules())

    assert apply_column_function(
        spark, extract_excerpt, ["it is not at all so great"]
    ) == ["not at all great"]
    assert apply_column_function(spark, extract_excerpt, ["", "?"]) == ["", ""]


def test_word_and_turn_counts_match_split_lengths(spark, texts):
    expected_word_counts = [
        None if text is None else len(re.findall("[^ ]+", text)) for text in texts
    ]
    assert apply_column_function(spark, word_count, texts) == expected_word_counts
    expected_turn_counts = apply_column_function(
        spark, lambda text: F.array_size(turns.split_tagged_turns(text)), texts
    )
    assert apply_column_function(spark, turns.turn_count, texts) == expected_turn_counts


def test_single_partition_input_is_scored_on_all_cores(spark, warehouse, tmp_path):
    calls = make_dataframe(
        spark, SILVER, [call(f"C{n}") for n in range(4_000)]
    ).coalesce(1)
    model_dir = str(tmp_path / "models")
    predictions.train_models(
        calls, make_dataframe(spark, REVIEWS, []), HOLD_OUT_FROM, model_dir
    )
    assert (
        predictions.store_predictions(
            calls, model_dir, warehouse.table(PREDICTIONS_TABLE)
        )
        == 4_000
    )
    rows_per_file = dict(
        to_tuples(
            warehouse.read(PREDICTIONS_TABLE).groupBy(F.input_file_name()).count()
        )
    )
    assert (
        max(rows_per_file.values())
        < 1.2 * 4_000 / spark.sparkContext.defaultParallelism
    )


def test_large_load_shuffles_transcripts_once(
    spark, like_a_cluster, capsys, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    rows = [
        record("A"),
        record("B"),
        record("B", received_at=at(hours=-1), transcript_text="1st"),
    ]
    batch_df = make_dataframe(spark, BRONZE, rows)
    existing_df = make_dataframe(spark, SILVER, [])
    deduplicated_df = keys.deduplicate_new_rows(
        batch_df, existing_df, "call_id", silver.LISTING_ORDER, len(rows)
    )
    result_df = deduplicated_df.drop(*silver.LISTING_ORDER)
    assert sorted(row.transcript_text for row in result_df.collect()) == [
        "1st",
        "Agent: Hello.",
    ]
    plan = get_query_plan(result_df, capsys)
    exchanges = re.findall(r"\) (Exchange|ReusedExchange).*\n.*transcript_text", plan)
    assert exchanges[:2] == ["Exchange", "ReusedExchange"]
    assert_same_rows(deduplicated_df, make_dataframe(spark, BRONZE, rows[::2]))
