"""Tests for the mixing schedule against a slot-by-slot earliest-deadline-first reference."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from callhouse.llm import mixing
from callhouse.llm.mixing import (
    mix_documents,
    build_mixing_schedule,
    temperature_weights,
    to_integer_shares,
)
from tests.llm.support import DOCUMENTS_SCHEMA, records, table, with_conflicting_columns


def corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        ((n, None, None, source) for n, source in enumerate(sources)),
    )


def reference_schedule(weights: dict[str, Fraction], num_slots: int) -> list[str]:
    served, order = Counter(), []
    for slot in range(num_slots):
        released = [
            s for s in sorted(weights) if math.floor(served[s] / weights[s]) <= slot
        ]
        order.append(
            min(released, key=lambda s: math.ceil((served[s] + 1) / weights[s]))
        )
        served[order[-1]] += 1
        assert all(
            abs(served[s] - weight * (slot + 1)) < 1 for s, weight in weights.items()
        )
    return order


@pytest.mark.parametrize("block_size", [1, 3])
def test_every_prefix_is_within_one_block_of_target_weights(
    spark, like_a_cluster, block_size
):
    # Sorting by deadline alone would put the dominant source several blocks ahead.
    shares = {"hot": 13, "a": 1, "b": 1, "c": 1, "d": 1, "e": 2, "f": 4}
    sizes = dict.fromkeys(shares, 90) | {"hot": 600}
    schedule = build_mixing_schedule(
        corpus(spark, **sizes), shares, block_size, shortfall=0
    )
    rows = records(schedule, "position")
    assert sorted(row["doc_id"] for row in rows) == list(range(sum(sizes.values())))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    mixed_rows = [row for row in rows if row["in_mix"]]
    assert [row["position"] for row in mixed_rows] == list(range(len(mixed_rows)))
    weights = {source: Fraction(share, 23) for source, share in shares.items()}
    *expected, exhausted_source = reference_schedule(
        weights, len(mixed_rows) // block_size + 1
    )
    assert [row["source"] for row in mixed_rows[::block_size]] == expected
    assert expected.count(exhausted_source) * block_size == sizes[exhausted_source]


def test_temperature_downsamples_dominant_source_and_tiny_source_does_not_truncate_mix(
    spark,
):
    docs = corpus(spark, hot=3_600, plain=900, tiny=1)
    schedule = build_mixing_schedule(docs, temperature_weights(docs, exponent=0.5))
    source_counts = Counter(row["source"] for row in records(schedule) if row["in_mix"])
    assert source_counts == pytest.approx(
        {"hot": 1_800, "plain": 900, "tiny": 1}, abs=2
    )


def test_long_tail_of_tiny_sources_does_not_truncate_mix(spark):
    tail = {f"tiny{n}": 1 for n in range(150)}
    docs = corpus(spark, books=9_000, web=9_000, **tail)
    schedule = build_mixing_schedule(docs, {"books": 50_000, "web": 50_000} | tail)
    source_counts = Counter(row["source"] for row in records(schedule) if row["in_mix"])
    assert source_counts["books"] == source_counts["web"] == 9_000


@pytest.mark.parametrize(
    "segment, shares",
    [
        (512, [123_457, 376_543, 499_877, 123]),
        (8, [1_301, 97, 89, 211, 53, 401, 53]),
        (4, [*range(60, 90), 700]),
    ],
)
def test_segmented_long_period_matches_reference_schedule(
    spark, monkeypatch, segment, shares
):
    monkeypatch.setattr(mixing, "SEGMENT", segment)
    weights = {
        f"s{n:02}": Fraction(share, sum(shares)) for n, share in enumerate(shares)
    }
    num_slots = 100_000 // len(shares)
    docs = corpus(
        spark, **{s: math.ceil(weight * num_slots) for s, weight in weights.items()}
    )
    schedule = build_mixing_schedule(
        docs, {s: float(weight) for s, weight in weights.items()}
    )
    actual = [
        (row["slot"], row["source"]) for row in records(schedule, "slot")[:num_slots]
    ]
    assert actual == list(enumerate(reference_schedule(weights, num_slots)))


def test_edge_case_rows_are_returned_in_slot_order(spark):
    rows = [(1, "", None, None), (None, None, None, None), (2, "x" * 10**6, None, "a")]
    rows += [(3, "twice", None, "a")] * 2 + [
        (4, "", None, "unweighted"),
        (5, "", None, "zero"),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "key row position slot lane name"
    )
    schedule = build_mixing_schedule(
        docs, {None: 0.25, "a": 0.25, "absent": 0.5, "zero": 0}
    )
    slots = {row["doc_id"]: (row["slot"], row["in_mix"]) for row in records(schedule)}
    assert slots[4] == slots[5] == (None, False)

    mixed_df = mix_documents(docs.repartition(3), schedule)
    order = [slots[row.doc_id][0] for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns
    assert order == sorted([0, 1, 2, 3, slots[3][0]])
    assert {slots[1][0], slots[None][0]} == {0, 2}


def test_empty_corpus_produces_empty_mix(spark):
    docs = corpus(spark)
    assert (
        mix_documents(
            docs, build_mixing_schedule(docs, temperature_weights(docs))
        ).collect()
        == []
    )


def test_weights_reduce_to_small_integer_shares():
    assert (
        to_integer_shares([0.5, 0.3, 0.2])
        == to_integer_shares([5e9, 3e9, 2e9])
        == [5, 3, 2]
    )
    assert to_integer_shares([1 / 3, 1 / 7, 11 / 21]) == [7, 3, 11]
    assert to_integer_shares([1, 1e-9]) == [mixing.PERIOD, 1]


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        build_mixing_schedule(corpus(spark), {"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        temperature_weights(corpus(spark, a=1, b=1))
