"""Test Stupid Backoff scores against a reference implementation on synthetic texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from callhouse.llm.backoff import count_ngrams, score_corpus, score_documents
from callhouse.llm.ngram_runs import pack_runs, unpack_keys, decode_varints
from callhouse.llm.texts import sizes_to_bounds
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

TEXTS = [generate_text(5 * n, n, ["a", "B", "c,"]) for n in range(40)]


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def counted(text: str | None, order: int) -> Counter:
    tokens = [""] * order + tokenize_words(text)
    ends = range(order, len(tokens) + 1)
    counts = Counter(
        tuple(tokens[end - n : end]) for end in ends for n in range(1, order + 1)
    )
    return counts + Counter({(): len(tokens) - order})


def reference_score(
    text: str | None, order: int, corpus_counts: Counter, doc_counts: Counter
) -> float:
    def score_ngram(ngram: tuple) -> float:
        ngram_count, context_count = (
            corpus_counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return max(ngram_count, 1) / max(context_count, 1)
        return (
            ngram_count / context_count if ngram_count else 0.4 * score_ngram(ngram[1:])
        )

    tokens = [""] * (order - 1) + tokenize_words(text)
    return sum(
        math.log10(score_ngram(tuple(tokens[i : i + order])))
        for i in range(len(tokens) - order + 1)
    )


@pytest.mark.parametrize(
    ("texts", "order", "block_bytes"),
    [
        (TEXTS + EDGE_CASE_TEXTS, 3, 200_000),
        (TEXTS, 5, 2_000),
        (["one text alone"], 1, 2_000),
    ],
    ids=["odd texts", "many shards", "nothing to compare with"],
)
def test_leave_one_out_scores_match_reference(spark, texts, order, block_bytes):
    docs = with_conflicting_columns(
        documents(spark, texts), "block shard words n_words log10_score"
    )
    counts_per_doc = [counted(text, order) for text in texts]
    corpus_counts = Counter()
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)

    rows = records(score_corpus(docs, order, block_bytes))
    expected = [
        reference_score(text, order, corpus_counts, doc_counts)
        for text, doc_counts in zip(texts, counts_per_doc)
    ]
    assert [row["log10_score"] for row in rows] == pytest.approx(expected)
    assert [row["n_words"] for row in rows] == [
        len(tokenize_words(text)) for text in texts
    ]
    assert all((row["perplexity"] is None) == (row["n_words"] == 0) for row in rows)


@pytest.mark.parametrize("corpus", [TEXTS, []], ids=["counts", "no counts"])
def test_scores_new_documents_with_saved_ngram_counts(spark, tmp_path, corpus):
    model = count_ngrams(documents(spark, corpus), block_bytes=4_000)
    model.rows.write.parquet(str(tmp_path / "counts"))
    loaded_model = model._replace(rows=spark.read.parquet(str(tmp_path / "counts")))

    texts = [TEXTS[9], generate_text(50, 99, ["a", "b", "d"]), "wholly unknown", None]
    rows = records(score_documents(documents(spark, texts), loaded_model))
    corpus_counts = sum((counted(text, 3) for text in corpus), Counter())
    expected = [reference_score(text, 3, corpus_counts, Counter()) for text in texts]
    assert [row["log10_score"] for row in rows] == pytest.approx(expected)
    assert (rows[2]["n_backoffs"], rows[2]["n_unknown"]) == (2, 2)


def test_duplicate_rows_count_toward_each_other_and_null_ids_are_kept(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "a b"), (1, "a b"), (None, "c")])
    actual = [(row["doc_id"], row["n_unknown"]) for row in records(score_corpus(docs))]
    assert actual == [(1, 0), (1, 0), (None, 1)]
    assert score_corpus(docs.limit(0)).collect() == []


def test_duplicate_rows_score_the_same_as_copies_with_unique_ids(spark):
    rows = [*enumerate(TEXTS), *[(7, TEXTS[7])] * 25_000, *[(None, TEXTS[3])] * 3]
    duplicate_id_scores = score_corpus(
        table(spark, DOCUMENTS_SCHEMA, rows), block_bytes=2_000
    ).collect()
    unique_id_scores = score_corpus(
        documents(spark, [text for _, text in rows])
    ).collect()
    assert Counter(row.doc_id for row in duplicate_id_scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = sorted(row.log10_score for row in unique_id_scores)
    assert sorted(row.log10_score for row in duplicate_id_scores) == pytest.approx(
        expected
    )


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted), min_size=1)
)
def test_packed_runs_round_trip(runs):
    keys = np.array(sum(runs, []), np.int64)
    bounds = sizes_to_bounds([len(run) for run in runs])
    packed = pa.table(pack_runs(keys, keys[::-1], bounds))
    assert [list(unpacked) for unpacked in unpack_keys(packed)] == [
        list(keys),
        list(bounds),
    ]
    assert list(decode_varints(packed["counts"])) == list(keys[::-1])
    assert list(unpack_keys(packed[-1:])[0]) == runs[-1]
