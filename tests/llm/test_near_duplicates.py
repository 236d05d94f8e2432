"""Tests for MinHash signatures against weighted Jaccard, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from callhouse.llm import near_duplicates
from callhouse.llm.bag_minhash import Bags, shingle_bags, compute_signatures
from callhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from callhouse.operators import keys
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    values,
    with_conflicting_columns,
    words,
)


def reference_clusters(texts: list[str]) -> list[int]:
    tokenized = [text.split() for text in texts]
    bags = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))
        for w in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (i, first), (j, second) in combinations(enumerate(bags), 2):
        overlap = (first & second).total()
        if 5 * overlap >= 4 * (first.total() + second.total() - overlap):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Generate variants above and below the threshold, a transitive chain and shared passages."""
    rng, texts = random.Random(7), []
    for i in range(120):
        variant = words(100, i % 2)
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(0, 100, 7)] = rng.choice(["this", "that"])
        texts.append(" ".join(variant))
    texts += [
        " ".join(words(300, 2)[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [f"{generate_text(60, 3)} {generate_text(20, 10 + i)}" for i in range(30)]
    texts += [f"{generate_text(9, 4)} " * repeats for repeats in (3, 10, 11, 40)]
    texts += [" ".join(words(54, 5)[:length]) for length in (54, 44, 35)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([5, 1, 70], [7, 1, 100]),
        ([1] * 90, [1] * 70 + [2] * 20),
        ([10**6], [777_777]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    shingle_ids = np.tile(np.arange(len(first), dtype=np.uint64), 2)
    bags = Bags(2, np.repeat([0, 1], len(first)), shingle_ids, np.array(first + second))
    first_signature, second_signature = compute_signatures(bags, 20_000)
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch(families):
    texts = ["", "one", "echo " * 999, *families[:9]]
    batch_signatures = compute_signatures(shingle_bags(pa.array(texts * 30), 5), 160)
    for text, signature in zip(texts, batch_signatures):
        assert list(
            compute_signatures(shingle_bags(pa.array([text]), 5), 160)[0]
        ) == list(signature)


@pytest.mark.parametrize("tile_nodes", [512, 6])
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, families, tile_nodes
):
    clusters = cluster_near_duplicates(
        documents(spark, families), SimilarityConfig(tile_nodes=tile_nodes)
    )
    assert values(clusters, "class_id") == reference_clusters(families)


def test_deduplicates_large_cluster_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(keys, "HOT_KEYS", 1)
    texts = [
        generate_text(50, 8),
        *(f"{generate_text(90, 9)} {n % 100}" for n in range(300)),
        generate_text(50, 10),
    ]
    assert values(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        0,
        1,
        301,
    ]


@pytest.mark.parametrize("broadcast_keys", [keys.BROADCAST_KEYS, 0])
def test_only_texts_in_oversized_buckets_are_compared_again(
    spark, monkeypatch, broadcast_keys
):
    unsettled_spy = Mock(wraps=near_duplicates._unsettled)
    verified_links_spy = Mock(wraps=near_duplicates._verified_links)
    monkeypatch.setattr(near_duplicates, "_unsettled", unsettled_spy)
    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast_keys)
    large_cluster = [f"{generate_text(90, 9)} {n}" for n in range(20)]
    pairs = [f"{generate_text(90, 20 + n // 2)} {n}" for n in range(10)]
    edge_cases = [
        (3, large_cluster[3]),
        (21, pairs[1]),
        (30, None),
        (31, ""),
        (None, large_cluster[0]),
    ]
    docs = table(
        spark, DOCUMENTS_SCHEMA, [*enumerate(large_cluster + pairs), *edge_cases]
    )

    clusters = cluster_near_duplicates(docs, SimilarityConfig(tile_nodes=6))
    expected = [
        *enumerate(reference_clusters(large_cluster + pairs)),
        (3, 0),
        (21, 20),
        (30, 30),
        (31, 30),
    ]
    assert Counter(map(tuple, clusters.collect())) == Counter([*expected, (None, None)])
    for spy in (unsettled_spy, verified_links_spy):
        _, texts, _ = spy.call_args.args
        assert values(texts, "node") == list(range(len(large_cluster)))


def test_heavily_duplicated_row_is_verified_once(spark):
    # A single tile containing all these rows would need a 320 GB matrix.
    rows = [
        *[(1, generate_text(30, 9))] * 200_000,
        (2, generate_text(30, 9) + " more"),
        (3, generate_text(30, 10)),
    ]
    clusters = cluster_near_duplicates(table(spark, DOCUMENTS_SCHEMA, rows))
    row_counts = sorted(clusters.groupBy("doc_id", "class_id").count().collect())
    assert row_counts == [(1, 1, 200_000), (2, 1, 1), (3, 3, 1)]


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[6] + " more"]),
        (4, EDGE_CASE_TEXTS[4]),
        *[(None, "x")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "class_id node digest row rows"
    )
    cluster_ids = values(cluster_near_duplicates(docs), "class_id")
    assert cluster_ids == [0, 0, 0, 3, 4, 4, 5, 6, 3, 6, None, None]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in records(deduplicated_df)] == [
        0,
        3,
        4,
        5,
        6,
        None,
        None,
    ]


def test_empty_corpus_produces_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
