"""Tests for text statistics against a Python reference, and rule learning on synthetic junk."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from callhouse.llm import queries, queries_sql
from callhouse.llm.decision_lists import first_match, learn_rules
from callhouse.llm.quality import apply_quality_rules, learn_quality_rules
from callhouse.llm.tables import read_table
from callhouse.llm.text_statistics import COUNT_FIELDS
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    values,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan


def reference_counts(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "n_repeat_words": len(repeated_positions),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:])),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdecimal, text)),
    }


def test_counts_match_python_reference(spark, capsys):
    rng = random.Random(2)
    parts = [*["a ", "b "] * 20, "\r\n", *"\n\n\x0b\x1c\xa0É#7🙂\0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(2_000)
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts), "n_words kept letter_share"),
        [],
    )
    actual = [{name: row[name] for name in COUNT_FIELDS} for row in records(result_df)]
    assert actual == [reference_counts(text or "") for text in texts]
    plan = get_query_plan(result_df, capsys)
    assert "Exchange" not in plan and plan.count("per_batch(") == 1


def test_base_rules_use_strict_inequalities(spark):
    def make_repetitive_text(num_unique_words: int) -> str:
        return " ".join(["a"] * 9 + [f"w{n}" for n in range(num_unique_words)])

    texts = [
        generate_text(19, 1),
        generate_text(20, 1),
        make_repetitive_text(20),
        make_repetitive_text(21),
        None,
    ]
    result_df = apply_quality_rules(documents(spark, texts), [])
    assert values(result_df, "base_failed") == [True, False, True, False, True]
    assert values(result_df, "kept") == [False, True, False, True, False]


def test_recovers_known_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(3)
    features = pd.DataFrame(rng.random((8_000, 4)), columns=[*"abcd"])
    labels = ((features.a > 0.7) & (features.b <= 0.5) | (features.c <= 0.1)).to_numpy()
    rules = learn_rules(features[:6_000], labels[:6_000] ^ (rng.random(6_000) < 0.02))
    assert len(rules) <= 4
    assert {frozenset(c.feature for c in rule.conditions) for rule in rules[:2]} == {
        frozenset("ab"),
        frozenset("c"),
    }

    held_out_df = spark.createDataFrame(features[6_000:].reset_index())
    result_df = held_out_df.withColumn(
        "rule", first_match(rules, {c: F.col(c) for c in features})
    )
    assert (pd.notna(values(result_df, "rule")) == labels[6_000:]).mean() >= 0.99


def test_learns_no_rules_from_noise_constant_features_or_single_class_labels():
    rng = np.random.default_rng(4)
    features = pd.DataFrame({"noise": rng.random(900), "tied": 1.0})
    assert learn_rules(features, rng.random(900) < 0.1) == []
    assert learn_rules(features[["tied"]], np.arange(900) % 2 == 0) == []
    assert learn_rules(features, np.ones(900, bool)) == []


def test_rule_learning_handles_nulls_and_duplicate_rows(spark):
    texts = [
        generate_text(40, n).replace(" ", "### " if n % 4 == 0 else " ")
        for n in range(80)
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]), "bad quality")
    label_rows = [(n, int(n % 4 > 0)) for n in range(40)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows, (None, 0), (41, None), (80, 1), (999, 0)],
    )
    rules = learn_quality_rules(docs.union(docs), labels)
    assert values(apply_quality_rules(docs, rules), "kept") == [
        n % 4 > 0 for n in range(81)
    ]
    assert learn_quality_rules(docs.limit(0), labels) == []
    assert apply_quality_rules(docs.limit(0), rules).collect() == []


def test_predictions_match_held_out_labels(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    result_df = apply_quality_rules(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    rows = records(result_df.where("NOT base_failed").select("quality", "kept"))
    assert all(row["kept"] for row in rows if row["quality"] == 1)
    assert np.mean([row["kept"] for row in rows if row["quality"] == 0]) <= 0.01


def test_sample_statistics_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.BASE_STATISTICS_SQL).to_arrow_table()
    actual = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
