"""Test locally consistent parsing on synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callhouse.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    parse,
    extract_phrases,
)
from callhouse.llm.texts import to_flat_bytes, mix64, composite_keys
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, values


def parse_levels(*texts: str):
    return list(parse(*to_flat_bytes(pa.array(texts))))


def reference_boundaries(symbols: list[int]) -> list[int]:
    """Compute the phrase boundaries for one parse level, one symbol at a time."""
    run_starts = [
        i for i, symbol in enumerate(symbols) if i == 0 or symbol != symbols[i - 1]
    ]
    run_symbols = np.array(symbols, np.uint64)[run_starts]
    run_lengths = np.diff([*run_starts, len(symbols)])
    colours = np.where(
        run_lengths > 1, mix64(composite_keys(run_symbols, run_lengths)), run_symbols
    ).tolist()
    for _ in range(4):
        differences = [1] + [a ^ b for a, b in zip(colours, colours[1:])]
        bits = [(d & -d).bit_length() - 1 for d in differences]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    assert max(colours) < 6 and all(a != b for a, b in zip(colours, colours[1:]))
    interior_indices = range(2, len(run_starts) - 1)
    return [0] + [
        run_starts[i]
        for i in interior_indices
        if colours[i - 1] < colours[i] > colours[i + 1]
    ]


@pytest.mark.parametrize("alphabet", ["ab", "abc ", "abcdefghijklmnopqrstuvwxyzé🙂"])
def test_level_boundaries_match_reference_deterministic_coin_tossing(alphabet):
    levels = parse_levels("".join(random.Random(1).choices(alphabet, k=20_000)))
    assert len(levels[-1].names) == 1 and len(levels) < 16
    for lower, upper in zip(levels, levels[1:]):
        assert list(upper.starts) == list(
            lower.starts[reference_boundaries(lower.names.tolist())]
        )


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_text(600, 2)
    prefixes = ["", "q", "xy", generate_text(77, 3)]
    texts = [
        prefix + passage + generate_text(i * 9, i) for i, prefix in enumerate(prefixes)
    ]
    spans_per_doc = values(
        documents(spark, texts).withColumn("found", extract_phrases("text")), "found"
    )

    def get_interior_spans(spans: list[dict], offset: int) -> set:
        shifted = {
            (s["level"], s["start"] - offset, s["length"], s["name"]) for s in spans
        }
        return {
            span
            for span in shifted
            if span[0] <= 3 and 400 < span[1] < len(passage) - 400
        }

    assert len(get_interior_spans(spans_per_doc[0], 0)) > 200
    assert all(
        get_interior_spans(spans, len(prefix))
        == get_interior_spans(spans_per_doc[0], 0)
        for spans, prefix in zip(spans_per_doc, prefixes)
    )
    hash_phrase_pairs = {
        (span["name"], text[span["start"] :][: span["length"]])
        for text, spans in zip(texts, spans_per_doc)
        for span in spans
    }
    assert len(dict(hash_phrase_pairs)) == len(hash_phrase_pairs)


def test_fingerprint_depends_on_full_text_and_not_on_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[6][:-1] + "!", "z" * 70_001, "ab", "ba"]
    docs = documents(spark, texts)
    single_partition, multi_partition = (
        values(df.select("doc_id", fingerprint("text").alias("print")), "print")
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert single_partition == multi_partition
    assert (
        single_partition[0] == single_partition[1]
        and single_partition[3] == single_partition[7]
    )
    assert len(set(single_partition)) == len(texts) - 2
    assert values(
        docs.limit(2).withColumn("found", extract_phrases("text")), "found"
    ) == [[], []]


def test_jaccard_estimate_approximates_exact_phrase_similarity(spark):
    text = generate_text(2_000, 4)
    variants = [
        text[: len(text) * n // 10] + generate_text(2_000 - 200 * n, 5)
        for n in range(11)
    ]
    docs = documents(spark, [*variants, ""]).withColumn(
        "names", extract_phrases("text")["name"]
    )
    docs = docs.withColumn(
        "near", estimate_jaccard(fingerprint("text"), fingerprint(F.lit(text)))
    )
    hash_sets = [set(hashes) for hashes in values(docs, "names")]
    estimates = values(docs, "near")
    exact = [
        len(hashes & hash_sets[10]) / len(hashes | hash_sets[10])
        for hashes in hash_sets
    ]
    assert np.abs(np.subtract(estimates, exact)).max() < 0.2
    assert estimates[10:] == [1, 0]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        documents(spark, [])
        .select(fingerprint("text"), extract_phrases("text"))
        .collect()
        == []
    )
