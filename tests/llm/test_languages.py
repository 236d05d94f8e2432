"""Test the GRU's numerical correctness and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from callhouse.llm import gru, queries
from callhouse.llm.languages import identify_language, train_language_model
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    records,
    table,
    values,
    with_conflicting_columns,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "bcd", "ad"], "down": ["cba", "dcb", "da"]}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (n, generate_text(30, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (None, None, "up"), (1, "abc", None), (2, "12", "none")],
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_language_model(lessons, steps=40)


def make_small_network() -> gru.Network:
    network = gru.init_network(3, 2, np.random.default_rng(1))
    return gru.Network(*(weights.astype(float) for weights in network))


def test_backpropagation_agrees_with_finite_differences():
    network = make_small_network()
    labels = np.array([1, 0])
    windows = np.array([[1, 2, 0, 2, 1], [2, 2, 0, gru.PAD, gru.PAD]]).T

    def compute_loss() -> float:
        true_class_probs = gru.predict_probabilities(network, windows)[
            :, labels, [0, 1]
        ]
        return -np.log(true_class_probs[windows != gru.PAD]).mean()

    gradients = gru.compute_gradients(network, windows, labels)
    for weights, gradient in zip(
        network._replace(inputs=network.inputs[:, :, :4]), gradients
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_predictions_ignore_padding_but_depend_on_later_bytes():
    def predict_first_two(*symbols: int) -> np.ndarray:
        return gru.predict_probabilities(make_small_network(), np.array([symbols]).T)[
            :2
        ]

    assert predict_first_two(5, 6, gru.PAD, gru.PAD) == pytest.approx(
        predict_first_two(5, 6)
    )
    assert predict_first_two(5, 6, 7) != pytest.approx(predict_first_two(5, 6))


def test_pools_over_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    up_text = generate_text(10_000, 1, SYLLABLES["up"])
    down_text = generate_text(30_000, 2, SYLLABLES["down"])
    texts = [
        up_text[:200],
        up_text[:200].upper(),
        f"{up_text} {down_text}",
        None,
        "",
        "12 🙂 ?",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "lang lang_pred score")
    predictions_df = identify_language(docs, model)
    assert values(predictions_df, "lang_pred") == [
        "up",
        "up",
        "down",
        "und",
        "und",
        "und",
    ]
    assert values(predictions_df, "score") == pytest.approx(
        [1, 1, 0.75, 0, 0, 0], abs=0.05
    )
    assert identify_language(docs.limit(0), model).collect() == []


def test_training_ignores_ids_and_row_order(lessons, model):
    retrained = train_language_model(
        lessons.withColumn("doc_id", F.lit(7)).repartition(3), steps=40
    )
    assert retrained.languages == model.languages == ("down", "up")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_predicts_undetermined_without_labeled_training_data(spark):
    docs = documents(spark, ["some words"] * 2)
    assert (
        values(identify_language(docs, train_language_model(docs)), "lang_pred")
        == ["und"] * 2
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = records(
        queries.predicted_languages(spark, sample_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert len(rows) == labels_df.count()
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.98
    )
