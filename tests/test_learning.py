"""Test the ML jobs against held-out calls or a closed-form solution."""

import random
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.learning import agents, topics, transcripts, vocabulary, volume
from callhouse.operators.marts import AGENT_MART_SPEC
from callhouse.queries import models, records_sql
from callhouse.queries.models import HOLD_OUT_FROM
from callhouse.sources.dataset import REVIEWS, Dataset
from callhouse.storage.warehouse import FACT, SILVER
from tests.support import (
    assert_same_rows,
    at,
    call,
    make_fact_row,
    make_dataframe,
    run_sql,
    to_tuples,
)


def split(result):
    rows = result.toPandas()
    return rows[rows.split == "train"], rows[rows.split == "test"]


def test_conversion_model_meets_holdout_auc_threshold(spark, sample_dir):
    _, test = split(models.conversion_classifier(spark, sample_dir))
    is_sale = test.label.astype(bool)
    margins = np.subtract.outer(
        test.probability[is_sale].values, test.probability[~is_sale].values
    )
    assert np.heaviside(margins, 0.5).mean() >= 0.85


def test_sentiment_model_meets_holdout_accuracy_threshold(spark, sample_dir):
    _, test = split(models.sentiment_classifier(spark, sample_dir))
    assert (test.label == test.predicted).mean() >= 0.6


def test_talk_time_model_beats_median_baseline(spark, sample_dir):
    train, test = split(models.talk_time_model(spark, sample_dir))
    baseline_error = (test.talk_seconds - train.talk_seconds.median()).abs().median()
    assert (
        test.talk_seconds - test.predicted_seconds
    ).abs().median() <= 0.7 * baseline_error


@pytest.mark.parametrize(
    "model",
    [
        transcripts.ConversionClassifier(),
        transcripts.SentimentClassifier(),
        transcripts.TalkTimeModel(),
    ],
    ids=lambda model: type(model).__name__,
)
def test_saved_model_depends_only_on_training_transcripts(
    spark, sample_dir, tmp_path, model
):
    data = Dataset(spark, sample_dir)
    calls = data.read(SILVER)
    reviews = data.read(REVIEWS)
    scored = model.train_and_score(calls, reviews, HOLD_OUT_FROM, str(tmp_path / "all"))

    held_out = calls.where(F.col("call_timestamp").cast("date") >= HOLD_OUT_FROM)
    model_path = str(tmp_path / "blind")
    model.train(
        calls, reviews.join(held_out, "call_id", "left_anti"), HOLD_OUT_FROM, model_path
    )
    rescored = model.score(calls.select("call_id", "transcript_text"), model_path)
    columns = ("call_id", model.score_column)
    assert_same_rows(rescored.select(*columns), scored.select(*columns))


@pytest.mark.parametrize(
    "model", [transcripts.ConversionClassifier(), transcripts.SentimentClassifier()]
)
def test_classifiers_learn_from_agent_turns_and_untagged_openings(
    spark, tmp_path, model
):
    # Synthetic calls with identical customer turns.
    openings = ["Agent: it is paid", "Agent: it is void", "signed", "refused"]
    calls = [call(f"{n:02}", f"{openings[n % 4]} Customer: bye") for n in range(40)]
    labels = [(True, "positive"), (False, "negative")]
    reviews = [
        dict(zip(schemas.REVIEWS.names, (n, f"{n:02}", at(), *labels[n % 2])))
        for n in range(40)
    ]
    scored = model.train_and_score(
        make_dataframe(spark, SILVER, calls),
        make_dataframe(spark, REVIEWS, reviews),
        HOLD_OUT_FROM,
        f"{tmp_path}/m",
    )
    for *_, label, score in to_tuples(scored):
        assert label == (score if isinstance(score, str) else score > 0.5)


def test_saved_models_agree_with_rules_on_new_calls(spark, sample_dir):
    scored = (
        models.saved_model_scoring(spark, sample_dir).toPandas().set_index("call_id")
    )
    statement = f"FROM ({records_sql.SILVER_LOAD}) ANTI JOIN silver_call_records USING (call_id)"
    new_calls = run_sql(sample_dir, statement).to_pandas().set_index("call_id")
    assert sorted(scored.index) == sorted(new_calls.index) and scored.notna().all(
        axis=None
    )

    is_sale = scored.rule_conversion
    word_counts = new_calls.transcript_text.str.split().str.len()
    margins = np.subtract.outer(
        scored.probability[is_sale].values, scored.probability[~is_sale].values
    )
    assert np.heaviside(margins, 0.5).mean() >= 0.7
    matches_rule = scored.predicted_sentiment == scored.rule_sentiment
    assert matches_rule.groupby(scored.rule_sentiment).mean().mean() >= 0.45
    assert scored.predicted_seconds.rank().corr(word_counts.rank()) >= 0.7


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (models.conversion_classifier, {"S02": True, "S03": False, "S04": True}),
        (models.sentiment_classifier, {"S02": "negative", "S03": "positive"}),
        (models.talk_time_model, {"S02": 50, "S04": 90}),
    ],
)
def test_labels_come_from_latest_valid_review(spark, awkward_dir, query, labels):
    rows = to_tuples(query(spark, awkward_dir))
    assert len(rows) == Dataset(spark, awkward_dir).read(SILVER).count()
    for call_id, split_name, label, score in rows:
        assert split_name == ("train" if call_id in labels else "unlabelled")
        assert label == labels.get(call_id)
        assert score in ("positive", "neutral", "negative") or 0 <= score < float("inf")


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_adjusted_rates_match_closed_form_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact = Dataset(spark, data_dir).read(FACT).toArrow().to_pandas()
    y = fact.is_conversion.eq(True).astype(float)
    agent_dummies = pd.get_dummies(fact.agent_name)
    design = np.hstack(
        [agent_dummies, pd.get_dummies(fact.call_timestamp.dt.date)]
    ).astype(float)
    penalised_gram = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(penalised_gram, design.T @ (y - y.mean()))

    actual = (
        models.agent_adjusted_conversion(spark, data_dir)
        .toPandas()
        .set_index("agent_name")
    )
    expected = dict(zip(agent_dummies.columns, y.mean() + effects))
    assert actual.adjusted_rate.to_dict() == pytest.approx(expected, abs=1e-9)
    assert actual.raw_rate.to_dict() == pytest.approx(
        y.groupby(fact.agent_name).mean().to_dict()
    )


def test_adjusted_rates_handle_extreme_date_range(spark):
    rows = [
        make_fact_row(
            "A", agent_name="A", call_timestamp=datetime(1, 1, 2), is_conversion=True
        ),
        make_fact_row(
            "B", agent_name="B", call_timestamp=datetime(9999, 1, 1), is_conversion=None
        ),
    ]
    rates = agents.compute_adjusted_conversion(make_dataframe(spark, FACT, rows))
    actual = dict(to_tuples(rates.select("agent_name", "adjusted_rate")))
    assert actual == pytest.approx({"A": 0.5 + 0.5 / 7, "B": 0.5 - 0.5 / 7})


def test_segments_are_compact_and_independent_of_row_order(spark, sample_dir):
    mart = AGENT_MART_SPEC.of(Dataset(spark, sample_dir).read(FACT))
    segments = agents.segment_agents(mart)
    assert_same_rows(agents.segment_agents(mart.repartition(7)), segments)

    actual = segments.drop("total_calls").join(mart, "agent_name").toPandas()
    features = actual[list(agents.SEGMENT_FEATURES)].astype(float).fillna(0)
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(actual.segment).mean()
    distances = np.linalg.norm(scaled.values[:, None] - centroids.values, axis=2)
    assert len(actual) == mart.where("total_calls >= 5").count()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert actual.distance.values == pytest.approx(
        distances[actual.index, actual.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.95
    assert (actual.distance**2).mean() <= 2.8


@pytest.mark.parametrize("count", [1, 3])
def test_identical_agents_share_a_segment(spark, count):
    rows = [
        make_fact_row(f"C{n}", agent_name=f"A{n % count}", upsell_amount=None)
        for n in range(5 * count)
    ]
    actual = agents.segment_agents(
        AGENT_MART_SPEC.of(make_dataframe(spark, FACT, rows))
    ).select("segment", "distance")
    assert to_tuples(actual) == [(1, 0.0)] * count


def test_forecast_beats_mean_baseline_on_holdout_weeks(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.1"))
    dates = (
        data.read(FACT)
        .select(F.col("call_timestamp").cast("date"))
        .toPandas()
        .call_timestamp
    )
    daily_mean = (dates < HOLD_OUT_FROM).sum() / (HOLD_OUT_FROM - dates.min()).days
    forecast = models.daily_volume_forecast(spark, data.folder).toPandas()
    assert forecast.actual_calls.sum() == dates.isin(forecast.metric_date).sum()
    mae = (forecast.actual_calls - forecast.forecast_calls).abs().mean()
    assert mae <= 0.8 * (forecast.actual_calls - daily_mean).abs().mean()


def test_forecast_ignores_outliers_future_data_and_dates_before_first_call(spark):
    monday = datetime.combine(HOLD_OUT_FROM, time(9))
    calls_by_week = {-3: 2, -2: 50, -1: 2, 0: 30}
    rows = [
        make_fact_row(f"{week}/{n}", call_timestamp=monday + timedelta(weeks=week))
        for week, count in calls_by_week.items()
        for n in range(count)
    ]
    forecast = sorted(
        to_tuples(
            volume.forecast_volume(
                make_dataframe(spark, FACT, rows), HOLD_OUT_FROM, days=8
            )
        )
    )
    assert [row[1:] for row in forecast] == [(30, 2.0), *[(0, 0.0)] * 6, (0, 2.0)]


def test_forecast_uses_full_history(spark):
    monday = datetime.combine(HOLD_OUT_FROM, time(9))
    rows = [
        make_fact_row(f"{w}", call_timestamp=monday - timedelta(weeks=w))
        for w in range(13, 66)
    ]
    forecast = volume.forecast_volume(
        make_dataframe(spark, FACT, rows), HOLD_OUT_FROM, days=1
    )
    assert to_tuples(forecast) == [(HOLD_OUT_FROM, 0, 1.0)]


def test_detects_rare_topic_among_many_more_frequent_terms(spark):
    # Synthetic calls: both speakers use the same 2,500 terms in a few, two in fewer, none in most.
    frequent_terms = " ".join(f"item{n}" for n in range(2_500))
    subjects = [frequent_terms] * 6 + ["kettle toaster"] * 4 + [""] * 20
    rows = [
        call(f"{n:02}", f"Customer: {s} Agent: {s}") for n, s in enumerate(subjects)
    ]
    actual = [
        topic
        for _, topic in sorted(
            to_tuples(topics.assign_topics(make_dataframe(spark, SILVER, rows)))
        )
    ]
    assert actual[6:] == ["kettle, toaster"] * 4 + [topics.NO_TOPIC] * 20


def test_recovers_synthetic_topics(spark):
    # Synthetic calls on three topics, all with the same filler text.
    subjects = [
        "invoice refund balance receipt".split(),
        "router modem cable signal".split(),
        "parcel courier depot label".split(),
    ]
    rng = random.Random(6)
    rows = [call("SILENT", "Agent: Hello.")]
    for n in range(600):
        first, second, third = rng.sample(subjects[n % 3], 3)
        text = (
            f"Agent: Hello. Customer: Hello, my {first} and {second}. "
            f"Agent: The {first}, the {third}."
        )
        rows.append(call(f"{n % 3}/{n}", text))

    assigned = topics.assign_topics(make_dataframe(spark, SILVER, rows))
    actual = {
        (call_id[0], frozenset(topic.split(", ")))
        for call_id, topic in to_tuples(assigned)
    }
    expected = {(str(n), frozenset(words)) for n, words in enumerate(subjects)}
    assert actual == expected | {("S", frozenset([topics.NO_TOPIC]))}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_topic_report_counts_every_call(spark, request, folder):
    data = Dataset(spark, request.getfixturevalue(folder))
    report = models.call_topics(spark, data.folder).toPandas()
    assert report.total_calls.sum() == data.read(SILVER).count()
    assert (
        report.scored_calls.sum()
        == data.read(SILVER).join(data.read(FACT), "call_id").count()
    )


def test_suggests_sentiment_words_but_not_words_adjacent_to_keywords(spark):
    # Synthetic calls in which "affair" only appears next to a keyword.
    texts = [
        "Agent: Great day. Customer: Awful affair. Customer: I am livid about the kettle.",
        "Agent: Great day. Customer: Not bad work. Customer: I am chuffed about the kettle. 满意",
    ]
    calls = make_dataframe(
        spark, SILVER, [call(f"C{n}", texts[n % 2]) for n in range(60)]
    )
    actual = vocabulary.suggest_sentiment_words(calls).select("word", "suggested_list")
    assert dict(to_tuples(actual)) == {
        "livid": "negative",
        "chuffed": "positive",
        "满意": "positive",
    }


def test_most_suggestions_on_sample_data_are_sentiment_words(spark, data_root):
    sentiment_words = {
        "positive": "chuffed relieved smoothly splendidly thrilled",
        "negative": "exasperated fiasco fuming livid shambles",
    }
    suggestions = models.sentiment_word_suggestions(
        spark, str(data_root / "sf0.1")
    ).collect()
    is_correct = [
        row.word in sentiment_words[row.suggested_list].split() for row in suggestions
    ]
    assert sum(is_correct) >= 8 and np.mean(is_correct) >= 0.8
