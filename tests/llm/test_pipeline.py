"""Tests for all five stages on a synthetic corpus with junk, duplicates and a fake card number."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from callhouse.llm.pseudonyms import SECRET_CONF_KEY
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"


@pytest.fixture(autouse=True)
def own_key(spark):
    spark.conf.set(SECRET_CONF_KEY, "a key for the tests")
    yield
    spark.conf.unset(SECRET_CONF_KEY)


def write_corpus(spark, folder, docs, labels) -> str:
    df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, docs), "kept class_id n_replaced position offset"
    )
    df.write.parquet(f"{folder}/documents.parquet")
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, f"{generate_text(60, n)} {CARD_NUMBER}", "en", "hot" if n < 90 else None)
        for n in range(120)
    ]
    clean += [
        (120, generate_text(50_000, 120), None, None),
        (None, generate_text(60, 121), None, None),
    ]
    junk = [
        (200 + n, generate_text(60, 200 + n).replace(" ", "$$$ "), "en", "hot")
        for n in range(20)
    ]
    duplicates = [
        (300, *clean[0][1:]),
        (301, clean[1][1] + " more", "en", "hot"),
        clean[2],
    ]
    labels = [(n, 1) for n in range(40)] + [(200 + n, 0) for n in range(10)]
    junk += [(400, None), (401, "")]
    folder = write_corpus(spark, tmp_path, clean + junk + duplicates, labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        outputs.append(records(docs))
    filtered, deduplicated, pseudonymized, mixed, packed = (
        Counter(r["doc_id"] for r in rows) for rows in outputs
    )

    assert all(list(rows[0]) == DOCUMENTS_SCHEMA.names for rows in outputs[:-1])
    assert filtered == Counter(row[0] for row in clean + duplicates)
    assert deduplicated == pseudonymized == Counter(row[0] for row in clean)
    assert not any(CARD_NUMBER in row["text"] for row in outputs[2] + outputs[3])
    source_counts = Counter(row["source"] for row in outputs[3])
    hot_weight = 90**0.7 / (90**0.7 + 32**0.7)
    assert (
        source_counts[None] == 32
        and abs(source_counts["hot"] - hot_weight * source_counts.total()) < 1
    )
    assert packed.keys() == mixed.keys() and packed[120] > 1


def test_training_sequences_match_packing_index(spark, tmp_path):
    docs = [
        (n, f"{generate_text(40 * n, n)} {CARD_NUMBER}", "en", "web")
        for n in range(1, 30)
    ]
    folder = write_corpus(spark, tmp_path, docs, [])
    sequences = records(corpus_pipeline.build_training_sequences(spark, folder))
    pieces = records(corpus_pipeline.run(spark, folder))
    assert {piece["doc_id"] for piece in pieces} == set(range(1, 30))
    assert sum(len(row["ids"]) for row in sequences) == 4 * sum(
        row["length"] for row in pieces
    )
    for piece in pieces:
        ids = sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :]
        assert zlib.crc32(ids[: 4 * piece["length"]]) == piece["ids_crc32"]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert pieces.collect() == [] and "sequence_id" in pieces.columns
