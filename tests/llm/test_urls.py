"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from callhouse.llm import queries, queries_sql
from callhouse.llm.queries import URL_RULES
from callhouse.llm.urls import CALIBRATION_FOLDS, UrlRule, apply_rules, filter_urls
from callhouse.operators import keys
from tests.llm.support import (
    PAGES_SCHEMA,
    records,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

RULES = [UrlRule("allow", "good.test", "/"), UrlRule("block", "bad.test", "/")]
SYLLABLES_BY_VERDICT = {
    "allow": ["lib", "ra", "ry", "doc"],
    "block": ["win", "-$", "xx", "bet"],
}


def pages(spark, urls):
    return table(spark, PAGES_SCHEMA, enumerate(urls))


def generate_urls(host: str, verdict: str, count: int, seed: int) -> list[str]:
    paths = (
        "/".join(words(4, seed + n, SYLLABLES_BY_VERDICT[verdict]))
        for n in range(count)
    )
    return [f"https://{host}/{path}" for path in paths]


def reference_model(urls: set[str], order: int, min_count: int):
    def extract_ngrams(url: str) -> list[str]:
        padded = "^" * order + url + "\n"
        return [padded[i : i + order + 1] for i in range(len(url) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_ngrams(url)):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 128
        counts = counts_by_context[ngram[:-1]]
        backoff_prob = estimate_probability(ngram[1:])
        if counts.total() < min_count:
            return backoff_prob
        return (counts[ngram[-1]] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(estimate_probability(ngram)) for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/EN/#://org/fr/": ("net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://cabinet/": ("cabinet", "/", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "://É.ORG/fr/\né": ("É.org", "/fr/\né", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(pages(spark, cases), URL_RULES).drop("html")
    assert {row["url"]: tuple(row.values())[2:] for row in records(actual)} == cases


@pytest.mark.parametrize("broadcast_keys", [keys.BROADCAST_KEYS, 0])
def test_model_trained_on_rule_matches_classifies_unmatched_urls(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(keys, "HOT_KEYS", 5)
    matched_urls = generate_urls("good.test", "allow", 90, 0) + generate_urls(
        "bad.test", "block", 90, 100
    )
    unmatched_urls = generate_urls("new.test", "allow", 9, 200) + generate_urls(
        "new.test", "block", 9, 300
    )
    df = pages(spark, [*unmatched_urls, "🙂", *matched_urls, *matched_urls[:5] * 20])
    fold = F.pmod(F.xxhash64(F.unhex(F.md5("url"))), F.lit(CALIBRATION_FOLDS))
    actual = records(filter_urls(df.withColumn("fold", fold), RULES))
    assert [row["verdict"] for row in actual[:18]] == ["allow"] * 9 + ["block"] * 9

    allow_model, block_model = (
        reference_model(
            {row["url"] for row in actual if row["fold"] and row["rule"] == rule}, 4, 3
        )
        for rule in ("good.test/", "bad.test/")
    )
    expected = [block_model(row["url"]) - allow_model(row["url"]) for row in actual]
    assert [row["log_ratio"] for row in actual] == pytest.approx(expected, abs=1e-7)
    assert len(actual) == 299


def test_edge_case_rows_are_allowed_without_blocked_training_examples(spark):
    long_url = "https://new.test/" + "long/" * 50_000
    edge_cases = [
        (1, None),
        (1, None),
        (2, ""),
        (3, long_url),
        (None, "https://good.test/"),
    ]
    df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, edge_cases),
        "key row gram verdict log_ratio probability",
    )
    actual = records(filter_urls(df, RULES))
    assert [(row["page_id"], row["url"]) for row in actual] == edge_cases
    assert {
        (row["verdict"], row["block_probability"], row["key"]) for row in actual
    } == {("allow", None, "clash")}
    assert filter_urls(df.limit(0), RULES).collect() == []


def test_sample_rule_matches_agree_with_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = connection.sql(queries_sql.MATCHING_URL_RULES_SQL).to_arrow_table()
    actual = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
