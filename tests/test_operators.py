"""Test the distributed operators against simple single-node reference implementations."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callhouse.functions.arithmetic import percent
from callhouse.operators import keys, ordering
from callhouse.operators.components import connected_components
from callhouse.reports import aliases, durations, overview, quality, transcripts
from callhouse.storage.warehouse import FACT, SILVER
from tests.support import (
    assert_same_rows,
    call,
    make_fact_row,
    make_dataframe,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return data where one group holds two thirds of the rows and so spans several partitions."""
    return spark.range(3_000).selectExpr(
        "id",
        "if(id % 3 > 0, 5, id % 11) AS team",
        "nullif(pmod(hash(id), 50), 0) AS score",
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_distributed_rank_matches_row_number(skewed, within):
    order = [F.desc_nulls_first("score"), F.asc("id")]
    expected = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    assert_same_rows(
        ordering.rank_distributed(skewed, order, within), skewed.select("*", expected)
    )


def test_running_totals_match_window_sum(skewed):
    value = F.coalesce("score", F.lit(-7))
    expected = F.sum(value).over(Window.partitionBy("team").orderBy("id"))
    totals = ordering.with_running_total(skewed, value, "total", ["id"], ["team"])
    assert_same_rows(totals, skewed.select("*", expected))


@pytest.mark.parametrize("batch_rows", [None, 10, keys.BROADCAST_KEYS + 1])
def test_key_lookups_match_above_and_below_broadcast_threshold(spark, batch_rows):
    stored = spark.range(5).union(spark.range(5))
    batch = spark.range(3, 8)
    assert_same_rows(
        keys.anti_join_stored(batch, stored, ["id"], batch_rows), spark.range(5, 8)
    )
    assert_same_rows(
        keys.semi_join_batch(stored, batch, ["id"], batch_rows), stored.filter("id > 2")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key_count", [8, None])
def test_skew_join_matches_regular_join(spark, skewed, monkeypatch, how, key_count):
    monkeypatch.setattr(keys, "HOT_KEYS", 4)
    teams = spark.range(4, 12).selectExpr("id AS team", "id * 10 AS budget")
    joined = keys.skew_join(skewed, teams, "team", key_count, how)
    assert_same_rows(joined, skewed.join(teams, "team", how))
    assert (
        joined.filter("team = 5").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(100, 300), 200)
    star_edges = [(50, leaf) for leaf in range(10, 90)]
    edges = [*zip(chain, chain[1:]), *star_edges, (1, 1), (2, 3), (3, 2)]
    expected = (
        {3: 2} | dict.fromkeys(range(11, 90), 10) | dict.fromkeys(range(101, 300), 100)
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), node_count=300
    )
    assert sorted(to_tuples(actual)) == sorted(expected.items())


def test_connected_components_without_node_count(spark):
    edges = spark.createDataFrame([(4, 2), (4, 3), (3, 1), (7, 8)], "a int, b int")
    assert sorted(to_tuples(connected_components(edges))) == [
        (2, 1),
        (3, 1),
        (4, 1),
        (8, 7),
    ]


def test_alias_groups_match_brute_force_search(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    rng = random.Random(4)
    names = {"".join(rng.choices("abé🙂", k=rng.randint(3, 6))) for _ in range(150)}
    expected = {}
    for name in names:
        group = [name]
        for member in group:
            group += [
                other
                for other in names - set(group)
                if is_within_one_edit(member, other)
            ]
        expected[name] = min(group)

    calls = make_dataframe(
        spark, SILVER, [call(name, agent_name=name) for name in names]
    )
    actual = aliases.alias_groups(calls).select("agent_name", "canonical_name")
    assert dict(to_tuples(actual)) == expected


def test_percentages_round_exact_ties_away_from_zero(spark):
    cases = [(201, 20_000), (1, 800), (-1, 800), (10**10 - 1, 8 * 10**12), (1, 0)]
    actual = spark.range(1).select(
        *(percent(F.lit(a).cast("long"), F.lit(b)) for a, b in cases)
    )
    assert to_tuples(actual) == [
        (*map(Decimal, ["1.01", "0.13", "-0.13", "0.12"]), None)
    ]


def test_kpi_conversion_rate_rounds_half_to_even(spark):
    mart = spark.sql(
        "SELECT 8000 total_calls, 10 total_conversions, 1234.5 total_upsell_amount"
    )
    cards = overview.kpi_cards(mart).select("revenue_text", "rate_text", "calls_text")
    assert to_tuples(cards) == [("$1,234.50", "0.12%", "8,000")]


def test_audit_detects_constraint_violations(spark):
    calls = [call("A"), call("A"), call("A", None), call(None), call(None)]
    fact = [
        make_fact_row("A", sentiment_score="x" * 21),
        make_fact_row("B"),
        make_fact_row("B", agent_name=None),
    ]
    audit = quality.constraint_audit(
        make_dataframe(spark, SILVER, calls), make_dataframe(spark, FACT, fact)
    )
    assert {row[:3] for row in to_tuples(audit) if row[2]} == {
        (SILVER, "primary_key", 3),
        (SILVER, "not_null", 3),
        (FACT, "primary_key", 2),
        (FACT, "not_null", 1),
        (FACT, "max_length", 1),
        (FACT, "foreign_key", 2),
    }


def test_agent_transcripts_matches_name_literally_and_reports_missing_columns(spark):
    calls = make_dataframe(
        spark, SILVER, [call("A", agent_name="O'%"), call("B", agent_name="O'Velm")]
    )
    assert to_tuples(transcripts.agent_transcripts(calls, "O'%").select("call_id")) == [
        ("A",)
    ]
    with pytest.raises(ValueError, match="call_timestamp, transcript_text"):
        transcripts.agent_transcripts(calls.select("call_id", "agent_name"), "O'%")


def test_duration_vs_upsell_defaults_missing_amount_column_to_zero(spark):
    fact = make_dataframe(spark, FACT, [make_fact_row("A")]).drop("upsell_amount")
    assert to_tuples(durations.duration_vs_upsell(fact)) == [
        ("A", 60.0, 0.0, "No Conversion")
    ]
